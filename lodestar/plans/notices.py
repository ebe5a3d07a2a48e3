"""Storage notifications announcing uploaded trip archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.sources import notices as nt
from lodestar.sources.tables import read_table


def file_event_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Raw notifications turned into one row per announced object."""
    return nt.file_event_manifest(read_table(spark, root, "bucket_notices", ["msg_id", "body"]))


_MANIFEST_SQL = """
WITH b AS (SELECT msg_id, sent_at, body FROM bucket_notices WHERE body <> '' AND json_valid(body)
           AND json_type(body) = 'OBJECT'),
rec AS (SELECT msg_id, sent_at, body, unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS i
        FROM b WHERE json_type(body, '$.Records') = 'ARRAY'),
m AS (
  SELECT msg_id, sent_at, CAST(i AS INTEGER) AS record_index,
         json_extract_string(body, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(body, '$.Records[' || i || '].s3.object.key'), '+', ' ')) AS object_key,
         CAST(json_extract_string(body, '$.Records[' || i || '].eventTime') AS TIMESTAMPTZ) AS event_time,
         TRY_CAST(json_extract_string(body, '$.Records[' || i || '].s3.object.size') AS BIGINT) AS object_size
  FROM rec
  UNION ALL
  SELECT msg_id, sent_at, 0, json_extract_string(body, '$.bucket'), json_extract_string(body, '$.name'),
         CAST(json_extract_string(body, '$.timeCreated') AS TIMESTAMPTZ), TRY_CAST(json_extract_string(body, '$.size') AS BIGINT)
  FROM b WHERE json_type(body, '$.Records') IS NULL AND json_extract_string(body, '$.name') IS NOT NULL
        AND json_extract_string(body, '$.timeCreated') IS NOT NULL)
"""

FILE_EVENT_MANIFEST_SQL = _MANIFEST_SQL + "SELECT msg_id, record_index, bucket, object_key, event_time, object_size FROM m"


def pending_archives(spark: SparkSession, root: str) -> DataFrame:
    """Distinct announced zip archives with first sighting and announcement count."""
    notices = read_table(spark, root, "bucket_notices", ["msg_id", "sent_at", "body"])
    return nt.pending_archives(nt.file_event_manifest(notices, keep=("sent_at",)))


PENDING_ARCHIVES_SQL = _MANIFEST_SQL + """
SELECT object_key, min(sent_at) AS first_seen, count(*) AS notices FROM m
WHERE lower(regexp_extract(object_key, '([^/]*)$', 1)) LIKE '%.zip' AND NOT starts_with(regexp_extract(object_key, '([^/]*)$', 1), '.')
GROUP BY object_key
"""
