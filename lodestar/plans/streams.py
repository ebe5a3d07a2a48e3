"""Message-topic jobs over ``stream_messages``, read as a stream.

Outputs and checkpoints live in a per-input folder under the shared
checkpoint folder, so reruns resume instead of reprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import work_path
from lodestar.streaming import messages as ms

TOPIC_FILES = "stream_messages.parquet"


def _paths(spark: SparkSession, root: str, job: str) -> str:
    return work_path(spark, job, root)


def stream_value_table(spark: SparkSession, root: str) -> DataFrame:
    """The value topic typed and appended to a restartable table."""
    base = _paths(spark, root, "value_table")
    return ms.run_topic_table(spark, root, TOPIC_FILES, ms.VALUE_FEED, f"{base}/table", f"{base}/invalid", f"{base}/checkpoints")


def stream_metric_table(spark: SparkSession, root: str) -> DataFrame:
    """The metric topic typed and appended to a restartable table."""
    base = _paths(spark, root, "metric_table")
    return ms.run_topic_table(spark, root, TOPIC_FILES, ms.METRIC_FEED, f"{base}/table", f"{base}/invalid", f"{base}/checkpoints")


def _table_stream(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    return spark.readStream.schema(table.schema).parquet(path)


def stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running count and sum of all values of the value table, maintained as a stream."""
    values = stream_value_table(spark, root)
    base = _paths(spark, root, "value_table")
    out = _paths(spark, root, "value_totals")
    return ms.run_complete_rollup(_table_stream(spark, values, f"{base}/table"), ms.totals, f"{out}/result", f"{out}/checkpoint", values)


def stream_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count and sum of values per UTC hour of day, maintained as a stream."""
    values = stream_value_table(spark, root)
    base = _paths(spark, root, "value_table")
    out = _paths(spark, root, "value_hourly")
    return ms.run_complete_rollup(_table_stream(spark, values, f"{base}/table"), ms.hourly_totals, f"{out}/result", f"{out}/checkpoint", values)


def stream_metric_means(spark: SparkSession, root: str) -> DataFrame:
    """Running mean value per metric, ordered by metric."""
    metrics = stream_metric_table(spark, root)
    base = _paths(spark, root, "metric_table")
    out = _paths(spark, root, "metric_means")
    result = ms.run_complete_rollup(_table_stream(spark, metrics, f"{base}/table"), ms.metric_means, f"{out}/result", f"{out}/checkpoint", metrics)
    return result.orderBy("metric")


def stream_json_publish(spark: SparkSession, root: str) -> DataFrame:
    """Each typed value row republished as one compact JSON message keyed by offset."""
    stream_value_table(spark, root)
    base = _paths(spark, root, "value_table")
    out = _paths(spark, root, "value_publish")
    return ms.publish_messages(spark, f"{base}/table", f"{out}/topic", f"{out}/checkpoint")


_VALUE_ROWS = """
WITH v AS (
  SELECT msg_offset, json_extract_string(value, '$.uid') AS uid,
         CAST(strptime(json_extract_string(value, '$.dt'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS dt,
         TRY_CAST(json_extract_string(value, '$.val') AS FLOAT) AS val, json_extract_string(value, '$.val') AS raw_val
  FROM stream_messages
  WHERE topic = 'value_feed' AND json_valid(value) AND json_type(value, '$.uid') = 'VARCHAR'
    AND TRY_STRPTIME(json_extract_string(value, '$.dt'), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
good AS (SELECT msg_offset, uid, dt, val FROM v WHERE raw_val IS NULL OR val IS NOT NULL)
"""

STREAM_VALUE_TABLE_SQL = _VALUE_ROWS + "SELECT * FROM good"

STREAM_TOTALS_SQL = _VALUE_ROWS + "SELECT count(*) AS n, sum(CAST(val AS DOUBLE)) AS total FROM good"

STREAM_HOURLY_TOTALS_SQL = _VALUE_ROWS + """
SELECT CAST(hour(dt AT TIME ZONE 'UTC') AS INTEGER) AS h, count(*) AS n, sum(CAST(val AS DOUBLE)) AS total FROM good GROUP BY 1
"""

STREAM_METRIC_TABLE_SQL = """
SELECT msg_offset, json_extract_string(value, '$.id') AS id,
       CAST(strptime(json_extract_string(value, '$.dt'), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS dt,
       json_extract_string(value, '$.metric') AS metric, TRY_CAST(json_extract_string(value, '$.val') AS FLOAT) AS val
FROM stream_messages
WHERE topic = 'metric_feed' AND json_valid(value) AND json_type(value, '$.id') = 'VARCHAR' AND json_type(value, '$.metric') = 'VARCHAR'
  AND TRY_STRPTIME(json_extract_string(value, '$.dt'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND (json_extract_string(value, '$.val') IS NULL OR TRY_CAST(json_extract_string(value, '$.val') AS FLOAT) IS NOT NULL)
"""

STREAM_METRIC_MEANS_SQL = "SELECT metric, avg(CAST(val AS DOUBLE)) AS avg_value FROM (" + STREAM_METRIC_TABLE_SQL + ") GROUP BY metric"
