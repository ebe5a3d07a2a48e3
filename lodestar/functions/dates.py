"""Date parsing, calendar fields and day ranges as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.timeutil import epoch_seconds, utc_date, utc_hour, utc_wall_clock


def expand_day_ranges(df: DataFrame, start: str, end: str, name: str = "day") -> DataFrame:
    """One row per UTC day from ``start``'s date up to, not including, ``end``'s.

    Equal, reversed or NULL bounds produce no rows. The expansion is a
    per-row ``sequence`` + ``explode`` (a generator inside the scan stage),
    so it needs no shuffle.
    """
    d0 = utc_date(start)
    d1 = utc_date(end)
    days = F.when(d0 < d1, F.sequence(d0, F.date_sub(d1, 1), F.expr("INTERVAL 1 DAY")))
    return df.withColumn(name, F.explode(days))


def calendar_features(df: DataFrame, epoch_col: str) -> DataFrame:
    """Timestamp, hour, month, day of year and ``yyyyMM`` of epoch seconds (UTC)."""
    ts = F.timestamp_seconds(F.col(epoch_col))
    wall = utc_wall_clock(ts)
    return df.select(
        "*",
        ts.alias("rated_ts"),
        utc_hour(ts).alias("hour"),
        F.month(wall).alias("month"),
        F.dayofyear(wall).alias("day_of_year"),
        F.date_format(wall, "yyyyMM").alias("year_month"),
        epoch_seconds(ts).alias("epoch_back"),
    )


_NUMERIC_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def standardize_dates(text: Column) -> tuple[Column, Column]:
    """Parse ``M/d/yyyy`` or ``yyyy-M-d`` text (unpadded allowed) after trimming.

    Returns ``(date, status)``: status is ``valid`` for a real calendar
    date, ``invalid`` for an accepted form naming an impossible date (such
    as 02/29/2023) and ``missing`` for NULL or unreadable text. Parsing
    uses ``make_date`` on the captured fields under ``try_``-style
    semantics, so bad input never fails the job.
    """
    t = F.trim(text)
    us = t.rlike(_NUMERIC_DATE)
    iso = t.rlike(_ISO_DATE)
    year = F.when(us, F.regexp_extract(t, _NUMERIC_DATE, 3)).when(iso, F.regexp_extract(t, _ISO_DATE, 1)).cast("int")
    month = F.when(us, F.regexp_extract(t, _NUMERIC_DATE, 1)).when(iso, F.regexp_extract(t, _ISO_DATE, 2)).cast("int")
    day = F.when(us, F.regexp_extract(t, _NUMERIC_DATE, 2)).when(iso, F.regexp_extract(t, _ISO_DATE, 3)).cast("int")
    # Build the date only when the fields name a real day, so no invalid
    # make_date call is ever evaluated (ANSI mode would raise on it).
    month_ok = year.between(1, 9999) & month.between(1, 12)
    first = F.make_date(F.when(month_ok, year), F.when(month_ok, month), F.lit(1))
    day_ok = month_ok & (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    parsed = F.when(day_ok, F.make_date(year, month, F.when(day_ok, day)))
    accepted = us | iso
    status = F.when(~accepted | t.isNull(), F.lit("missing")).when(parsed.isNull(), F.lit("invalid")).otherwise(F.lit("valid"))
    return F.when(accepted, parsed), status


def month_of_text_date(text: Column, fmt: str = "MM/dd/yyyy") -> Column:
    """Calendar month of a date written in ``fmt``; NULL when unreadable."""
    return F.month(F.try_to_date(text, fmt))
