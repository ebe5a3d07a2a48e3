"""Bike-share trip reports over the two archive layouts.

``rides`` holds trips in the 13-column layout, ``legacy_rides`` in the
older 15-column one. The daily reports group by UTC start day; a trip's
duration counts the minute boundaries it crosses.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import aggregates as agg
from lodestar.operators.reshape import unify_trip_layouts as _unify
from lodestar.operators.windows import keep_first, opening_stock
from lodestar.functions.dates import expand_day_ranges
from lodestar.functions.timeutil import utc_date
from lodestar.sources.sinks import replace_table
from lodestar.sources.tables import read_table
from lodestar.session import work_path
from lodestar.streaming.trip_reports import TripOutputs, run_trip_reports


def daily_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per UTC start day over the whole 13-column trip table."""
    rides = read_table(spark, root, "rides", ["started_at"])
    return agg.daily_counts(rides, "started_at", "trip_date", "day_count")


DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS trip_date, count(*) AS day_count
FROM rides GROUP BY 1
"""


def daily_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC start day, the mean minute boundaries crossed, rounded half to even."""
    rides = read_table(spark, root, "rides", ["started_at", "ended_at"])
    return agg.daily_mean_minutes(rides, "started_at", "ended_at", "rep_day", "time_delta_minute")


DAILY_TRIP_DURATION_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS rep_day,
       CAST(round_even(avg(floor(epoch(ended_at) / 60) - floor(epoch(started_at) / 60)), 0) AS DOUBLE) AS time_delta_minute
FROM rides GROUP BY 1
"""


def trips_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Trip count per gender code of the 15-column layout."""
    legacy = read_table(spark, root, "legacy_rides", ["gender"])
    return legacy.groupBy("gender").agg(F.count(F.lit(1)).alias("count_trip")).select("count_trip", "gender")


TRIPS_BY_GENDER_SQL = "SELECT count(*) AS count_trip, gender FROM legacy_rides GROUP BY gender"


def mean_daily_count(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of trips per UTC start day, over days that have trips."""
    rides = read_table(spark, root, "rides", ["started_at"])
    return agg.mean_of_daily_counts(rides, "started_at", "mean_daily_count")


MEAN_DAILY_COUNT_SQL = """
SELECT avg(n) AS mean_daily_count FROM (
  SELECT CAST(timezone('UTC', started_at) AS DATE) AS d, count(*) AS n FROM rides GROUP BY 1)
"""


def dedup_rides(spark: SparkSession, root: str) -> DataFrame:
    """One row per ride id: the earliest start, then the smallest archive key.

    Copies of a ride are promised identical, so the order only matters if
    that promise breaks. Copies are rare, so combining them map-side would
    save little; the rows are shuffled once by ride id and the first row of
    each id is kept (a sorted window over tiny groups).
    """
    rides = read_table(spark, root, "rides")
    return keep_first(rides, ["ride_id"], [F.col("started_at"), F.col("archive_key")])


DEDUP_RIDES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY started_at, archive_key) AS rn FROM rides)
WHERE rn = 1
"""


def unify_trip_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Both archive layouts projected onto one trip schema, tagged by layout."""
    return _unify(read_table(spark, root, "rides"), read_table(spark, root, "legacy_rides"))


UNIFY_TRIP_LAYOUTS_SQL = """
SELECT 'v13' AS layout, archive_key, ride_id, started_at, ended_at, start_station_id, start_station_name,
       end_station_id, end_station_name, start_lat, start_lng, end_lat, end_lng, member_casual AS user_type,
       CAST(NULL AS BIGINT) AS gender, CAST(NULL AS BIGINT) AS birth_year
FROM rides
UNION ALL
SELECT 'v15', archive_key, CAST(NULL AS VARCHAR), starttime, stoptime,
       CAST(CAST(start_station_id AS BIGINT) AS VARCHAR), start_station_name,
       CAST(CAST(end_station_id AS BIGINT) AS VARCHAR), end_station_name,
       start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
       usertype, gender, birth_year
FROM legacy_rides
"""


def trip_day_span(spark: SparkSession, root: str) -> DataFrame:
    """One row per UTC day a 15-column trip spans, its end day excluded."""
    legacy = read_table(spark, root, "legacy_rides", ["bikeid", "starttime", "stoptime"])
    return expand_day_ranges(legacy, "starttime", "stoptime", "day").select("bikeid", "starttime", "day")


TRIP_DAY_SPAN_SQL = """
SELECT bikeid, starttime, CAST(d AS DATE) AS day
FROM legacy_rides,
     unnest(generate_series(CAST(timezone('UTC', starttime) AS DATE),
                            CAST(timezone('UTC', stoptime) AS DATE) - 1, INTERVAL 1 DAY)) AS t(d)
WHERE CAST(timezone('UTC', starttime) AS DATE) < CAST(timezone('UTC', stoptime) AS DATE)
"""


def station_bike_need(spark: SparkSession, root: str) -> DataFrame:
    """Bikes that each station needs at the start of a UTC day so that every departure finds one.

    A bike that arrives can leave again from then on. Repeated trips count
    once, and an end of a trip without a station is left out.
    """
    columns = ["ride_id", "started_at", "start_station_id", "ended_at", "end_station_id"]
    trips = read_table(spark, root, "rides", columns).distinct()
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("started_at").alias("at"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("ended_at").alias("at"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals")),
    )
    events = trips.select(F.inline(ends)).where("station_id is not null").withColumn("day", utc_date("at"))
    return opening_stock(events, ["station_id", "day"], "at", "departures", "arrivals", "bikes_needed")


STATION_BIKE_NEED_SQL = """
WITH trips AS (SELECT DISTINCT ride_id, started_at, start_station_id, ended_at, end_station_id FROM rides),
events AS (
  SELECT start_station_id AS station_id, started_at AS moment, 1 AS bike FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL SELECT end_station_id, ended_at, -1 FROM trips WHERE end_station_id IS NOT NULL),
running AS (
  SELECT *, CAST(moment AT TIME ZONE 'UTC' AS DATE) AS day,
         sum(bike) OVER (PARTITION BY station_id, CAST(moment AT TIME ZONE 'UTC' AS DATE) ORDER BY moment, bike DESC
                         ROWS UNBOUNDED PRECEDING) AS away
  FROM events)
SELECT station_id, day, count(*) FILTER (bike = 1) AS departures, count(*) FILTER (bike = -1) AS arrivals,
       CAST(greatest(max(away), 0) AS BIGINT) AS bikes_needed
FROM running GROUP BY station_id, day
"""


def load_legacy_trip_table(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace a typed trip table with the 15-column rows and read it back.

    The table lives in a database of its own (created if missing) under
    ``warehouse`` (by default a folder under the shared checkpoint folder);
    each run drops and recreates it, so a rerun replaces rather than appends.
    """
    legacy = read_table(spark, root, "legacy_rides")
    location = warehouse or work_path(spark, "legacy_trip_table", root)
    # One table per location, so that loading another input leaves this one as it is.
    return replace_table(legacy, "trips_db", f"legacy_trips_{hashlib.sha1(location.encode()).hexdigest()[:12]}", location)


LOAD_LEGACY_TRIP_TABLE_SQL = "SELECT * FROM legacy_rides"


def stream_trip_reports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """For each archive announced in the storage notices, load its trips and publish its reports.

    The notices are read as a stream; the trip sources are the two layout
    tables. Outputs (typed trips, reports, CSV files, skipped keys) and the
    stream checkpoint live under ``output``.
    """
    base = output or work_path(spark, "trip_reports", root)
    out = TripOutputs(trips=f"{base}/trips", reports=f"{base}/reports", csv=f"{base}/csv", skipped=f"{base}/skipped")
    sources = [read_table(spark, root, "rides"), read_table(spark, root, "legacy_rides")]
    return run_trip_reports(spark, root, "bucket_notices.parquet", sources, out, f"{base}/checkpoint")


STREAM_TRIP_REPORTS_SQL = """
WITH b AS (SELECT body FROM bucket_notices WHERE body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'),
keys AS (
  SELECT DISTINCT url_decode(replace(json_extract_string(r, '$.s3.object.key'), '+', ' ')) AS k
  FROM (SELECT unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS r FROM b WHERE json_type(body, '$.Records') = 'ARRAY')
  UNION SELECT json_extract_string(body, '$.name') FROM b
  WHERE json_type(body, '$.Records') IS NULL AND json_extract_string(body, '$.timeCreated') IS NOT NULL),
t AS (
  SELECT archive_key, started_at AS s, ended_at AS e, CAST(NULL AS BIGINT) AS gender, 'v13' AS layout FROM rides WHERE archive_key IN (SELECT k FROM keys)
  UNION ALL
  SELECT archive_key, starttime, stoptime, gender, 'v15' FROM legacy_rides WHERE archive_key IN (SELECT k FROM keys)),
m AS (SELECT archive_key, strftime(min(s) AT TIME ZONE 'UTC', '%Y%m') AS report_month FROM t GROUP BY 1),
r AS (
  SELECT archive_key, 'rep1' AS report, CAST(s AT TIME ZONE 'UTC' AS DATE) AS day, CAST(NULL AS BIGINT) AS gender, CAST(count(*) AS DOUBLE) AS value
  FROM t GROUP BY 1, 3
  UNION ALL
  SELECT archive_key, 'rep2', CAST(s AT TIME ZONE 'UTC' AS DATE), NULL,
         CAST(round_even(avg(floor(epoch(e) / 60) - floor(epoch(s) / 60)), 0) AS DOUBLE) FROM t GROUP BY 1, 3
  UNION ALL
  SELECT archive_key, 'rep3', NULL, gender, CAST(count(*) AS DOUBLE) FROM t WHERE layout = 'v15' GROUP BY 1, 4)
SELECT r.archive_key, report, report_month, day, gender, value FROM r JOIN m USING (archive_key)
"""
