"""Column selection, renaming and layout unification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    positions: Sequence[int] | None = None,
    dtypes: Sequence[str] | None = None,
    drop: bool = False,
) -> DataFrame:
    """Keep (or with ``drop`` remove) columns by name, position or type name.

    Positions may be negative, counting from the end. Selection is a pure
    projection, so it reaches the Parquet scan as a narrower ``ReadSchema``.
    """
    fields = df.schema.fields
    chosen: list[str] = []
    if names:
        chosen += list(names)
    if positions:
        chosen += [fields[p].name for p in positions]
    if dtypes:
        chosen += [f.name for f in fields if f.dataType.simpleString() in dtypes]
    if drop:
        return df.drop(*chosen)
    return df.select(*[F.col(f"`{c}`") for c in dict.fromkeys(chosen)])


def rename_columns(df: DataFrame, mapping: dict[str, str] | Sequence[str]) -> DataFrame:
    """Rename some columns by a mapping, or all of them by position."""
    if isinstance(mapping, dict):
        return df.withColumnsRenamed(mapping)
    return df.toDF(*mapping)


TRIP_SCHEMA_COLUMNS = [
    "layout", "archive_key", "ride_id", "started_at", "ended_at", "start_station_id", "start_station_name",
    "end_station_id", "end_station_name", "start_lat", "start_lng", "end_lat", "end_lng", "user_type",
    "gender", "birth_year",
]


def _station_id_text(c: str) -> F.Column:
    """A numeric station id written as a whole number without a decimal part."""
    return F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%.0f", F.col(c))
    )


def project_v13(rides: DataFrame) -> DataFrame:
    """13-column trips onto the unified trip schema."""
    return rides.select(
        F.lit("v13").alias("layout"),
        "archive_key",
        "ride_id",
        "started_at",
        "ended_at",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        F.col("member_casual").alias("user_type"),
        F.lit(None).cast(T.LongType()).alias("gender"),
        F.lit(None).cast(T.LongType()).alias("birth_year"),
    )


def project_v15(legacy: DataFrame) -> DataFrame:
    """15-column trips onto the unified trip schema."""
    return legacy.select(
        F.lit("v15").alias("layout"),
        "archive_key",
        F.lit(None).cast("string").alias("ride_id"),
        F.col("starttime").alias("started_at"),
        F.col("stoptime").alias("ended_at"),
        _station_id_text("start_station_id").alias("start_station_id"),
        "start_station_name",
        _station_id_text("end_station_id").alias("end_station_id"),
        "end_station_name",
        F.col("start_station_latitude").alias("start_lat"),
        F.col("start_station_longitude").alias("start_lng"),
        F.col("end_station_latitude").alias("end_lat"),
        F.col("end_station_longitude").alias("end_lng"),
        F.col("usertype").alias("user_type"),
        F.col("gender").cast("long").alias("gender"),
        F.col("birth_year").cast("long").alias("birth_year"),
    )


def unify_trip_layouts(rides: DataFrame, legacy: DataFrame) -> DataFrame:
    """Both layouts as one trip table; a union is a narrow, shuffle-free plan."""
    return project_v13(rides).unionByName(project_v15(legacy))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, filling absent columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
