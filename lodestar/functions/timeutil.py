"""UTC calendar arithmetic that does not depend on the session time zone.

Instants are reduced to epoch seconds, which are zone-free, and calendar
fields are computed from them. This keeps results identical whatever
``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant (floor for sub-second parts)."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(epoch_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0 to 23) of an instant."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant as a zone-less UTC wall-clock timestamp (``timestamp_ntz``)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def instant_from_utc_wall_clock(ntz: Column) -> Column:
    """Instant of a zone-less timestamp read as UTC wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def utc_year_month(ts: Column | str) -> Column:
    """``yyyyMM`` text of an instant's UTC month."""
    return F.date_format(utc_wall_clock(ts), "yyyyMM")
