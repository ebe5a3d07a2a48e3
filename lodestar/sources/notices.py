"""Storage-upload notifications: raw message bodies to one row per announced object.

Two envelopes arrive: S3-style ``{"Records": [...]}`` with zero or more
records, and flat objects ``{"name", "bucket", "timeCreated", ...}``.
Bodies are parsed with a declared schema; empty, truncated and test
bodies parse to nothing and produce no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.structured import STRICT_JSON, is_json_object

RECORD = T.StructType(
    [
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField(
            "s3",
            T.StructType(
                [
                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType()), T.StructField("arn", T.StringType())])),
                    T.StructField(
                        "object",
                        T.StructType(
                            [
                                T.StructField("key", T.StringType()),
                                T.StructField("size", T.StringType()),
                                T.StructField("eTag", T.StringType()),
                                T.StructField("sequencer", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

NOTIFICATION = T.StructType(
    [
        T.StructField("Records", T.ArrayType(RECORD)),
        T.StructField("name", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("timeCreated", T.StringType()),
        T.StructField("updated", T.StringType()),
        T.StructField("size", T.StringType()),
    ]
)


def _instant(text):
    return F.expr(f"try_cast({text} AS timestamp)")


def file_event_manifest(notices: DataFrame, msg_id: str = "msg_id", body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per announced object: message id, record index, bucket, key, event time, size.

    S3 keys are URL-decoded ('+' as space, percent escapes as UTF-8); flat
    objects keep their name as stored. Everything happens in the scan
    stage (``from_json`` then ``posexplode``), so no shuffle is needed.
    """
    parsed = notices.filter(is_json_object(F.col(body))).select(F.col(msg_id), *[F.col(c) for c in keep], F.from_json(F.col(body), NOTIFICATION, STRICT_JSON).alias("n"))
    records = parsed.filter(F.col("n.Records").isNotNull()).select(
        msg_id, *keep, F.posexplode("n.Records").alias("record_index", "r")
    )
    from_records = records.select(
        msg_id,
        *keep,
        F.col("record_index").cast("int").alias("record_index"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.try_url_decode(F.col("r.s3.object.key")).alias("object_key"),
        _instant("r.eventTime").alias("event_time"),
        F.expr("try_cast(r.s3.object.size AS bigint)").alias("object_size"),
    )
    flat = parsed.filter(F.col("n.Records").isNull() & F.col("n.name").isNotNull() & F.col("n.timeCreated").isNotNull()).select(
        msg_id,
        *keep,
        F.lit(0).alias("record_index"),
        F.col("n.bucket").alias("bucket"),
        F.col("n.name").alias("object_key"),
        _instant("n.timeCreated").alias("event_time"),
        F.expr("try_cast(n.size AS bigint)").alias("object_size"),
    )
    return from_records.unionByName(flat)


def is_archive_key(key) -> F.Column:
    """Keys whose last path segment ends in '.zip' (any case) and is not hidden."""
    last = F.regexp_extract(key, r"([^/]*)$", 1)
    return F.lower(last).endswith(".zip") & ~last.startswith(".")


def pending_archives(manifest: DataFrame, sent_at: str = "sent_at") -> DataFrame:
    """Distinct announced archive keys with their first sighting and number of announcements."""
    return (
        manifest.filter(is_archive_key(F.col("object_key")))
        .groupBy("object_key")
        .agg(F.min(sent_at).alias("first_seen"), F.count(F.lit(1)).alias("notices"))
    )
