"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the data folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table, optionally projecting ``columns``.

    The projection is declared before any other work so that the Parquet
    reader only decodes the listed columns (``ReadSchema`` in the plan).
    """
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Parquet scan of any path or glob with an optional projection."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def stream_parquet(spark: SparkSession, folder: str, name_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the entries of ``folder`` whose names match ``name_glob``: Parquet files, or tables stored as folders of them."""
    # Braces make a pattern of a plain name too: as a pattern Spark streams a single file as well as a folder.
    path = f"{folder.rstrip('/')}/{{{name_glob}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
