"""Delimited and JSON-record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, schema: T.StructType | str | None = None, names: list[str] | None = None
) -> DataFrame:
    """Comma, tab or semicolon files, UTF-8 with quoted fields; a given schema skips inference."""
    reader = spark.read.option("sep", sep).option("header", header).option("escape", '"').option("encoding", "UTF-8")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*names) if names else df


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str, skip_first: bool = False, blank_line_separated: bool = False) -> DataFrame:
    """One JSON object per line, or indented objects separated by blank lines, parsed with a declared schema.

    ``skip_first`` drops the file's first record (a header object).
    """
    if blank_line_separated:
        raw = spark.read.option("lineSep", "\n\n").text(path)
    else:
        raw = spark.read.text(path)
    raw = raw.filter(F.trim("value") != "")
    if skip_first:
        raw = raw.withColumn("__f", F.input_file_name()).withColumn("__i", F.monotonically_increasing_id())
        firsts = raw.groupBy("__f").agg(F.min("__i").alias("__i"))
        raw = raw.join(firsts, ["__f", "__i"], "left_anti")
    return raw.select(F.from_json("value", schema).alias("r")).select("r.*")
