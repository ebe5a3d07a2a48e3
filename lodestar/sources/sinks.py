"""Writing tables: Parquet exports, catalog tables, CSV reports and clustered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.timeutil import utc_wall_clock


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet dataset at ``path``; return one row with its row count.

    The count is read back from the written files (a metadata-only scan),
    so it reports what was stored rather than recomputing the input.
    """
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))


def replace_table(df: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """Create the database if missing, drop and recreate a typed table, insert all rows.

    The table is an external Parquet table at ``location``; its schema is
    declared from ``df``'s schema before the insert, and the table as read
    back is returned.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{location}'")
    df.write.mode("overwrite").insertInto(f"{database}.{table}", overwrite=True)
    return spark.table(f"{database}.{table}")


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Materialise a query as a catalog table (overwriting) and return it."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def publish_csv_report(df: DataFrame, root: str, name: str, month: str) -> str:
    """Write a CSV report with a header under ``root/<name>_<yyyyMM>``.

    The path is a function of the report and month only, so a rerun
    replaces the same report instead of creating a new copy.
    """
    path = f"{root.rstrip('/')}/{name}_{month}"
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def write_clustered(
    df: DataFrame,
    path: str,
    date_col: str,
    sort_keys: Sequence[str],
    hash_col: str | None = None,
) -> None:
    """Store ``df`` partitioned by month of ``date_col`` and sorted within files.

    Rows are range-partitioned on (month, sort keys) so each task writes
    few month folders with contiguous key ranges; inside a file rows are
    sorted by the keys and a hash of ``hash_col``. Parquet row-group min/max
    statistics on the sort keys then let a filtered read skip row groups,
    and a month predicate prunes whole folders.
    """
    month = F.date_format(utc_wall_clock(F.col(date_col).cast("timestamp")), "yyyyMM")
    keyed = df.withColumn("month", month)
    order = [F.col("month")] + [F.col(k) for k in sort_keys]
    if hash_col:
        keyed = keyed.withColumn("__h", F.xxhash64(F.col(hash_col)))
        order.append(F.col("__h"))
    out = keyed.repartitionByRange(*order[: 1 + len(sort_keys)]).sortWithinPartitions(*order)
    if hash_col:
        out = out.drop("__h")
    out.write.mode("overwrite").partitionBy("month").parquet(path)
