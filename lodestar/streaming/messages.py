"""JSON message topics as streams: typed tables, roll-ups and republishing.

A topic arrives as message files (offset, topic, partition, broker time,
JSON value) in a landing folder. Each job is a Structured Streaming query
with its own checkpoint, run with ``trigger(availableNow=True)``: it
processes everything not yet committed and stops, and a rerun resumes
from the checkpoint without losing or repeating offsets. On a cluster the
same queries run continuously by switching the trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.structured import STRICT_JSON, is_json_object
from lodestar.functions.timeutil import instant_from_utc_wall_clock, utc_hour, utc_wall_clock
from lodestar.sources.tables import stream_parquet

DT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Declared message layouts. Numbers may arrive quoted, so val is read as
# text (JSON numbers keep their literal text) and cast afterwards.
VALUE_SCHEMA = T.StructType([T.StructField("uid", T.StringType()), T.StructField("dt", T.StringType()), T.StructField("val", T.StringType())])
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("val", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TopicLayout:
    """A topic's declared schema, its string fields and its output columns."""

    topic: str
    schema: T.StructType
    text_fields: tuple[str, ...]


VALUE_FEED = TopicLayout("value_feed", VALUE_SCHEMA, ("uid",))
METRIC_FEED = TopicLayout("metric_feed", METRIC_SCHEMA, ("id", "metric"))


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _is_json_string_field(raw: Column, name: str) -> Column:
    """The object's own field ``name`` is a string, not a number or object."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(raw), f"$.{name}", "variant")) == "STRING"


def parse_messages(df: DataFrame, layout: TopicLayout, value: str = "value") -> DataFrame:
    """Typed columns plus a ``valid`` flag for each message.

    Valid: the value is a JSON object whose text fields are strings, ``dt``
    reads as ``yyyy-MM-dd HH:mm:ss`` (UTC) and ``val`` is a number, a
    numeric string or null. Pure column expressions, so the same code
    serves batch and streaming plans.
    """
    parsed = df.withColumn("__j", F.from_json(F.col(value), layout.schema, STRICT_JSON))
    wall = F.try_to_timestamp(F.col("__j.dt"), F.lit(DT_FORMAT)).cast("timestamp_ntz")
    dt = instant_from_utc_wall_clock(wall)
    val = F.expr("try_cast(__j.val AS float)")
    ok = is_json_object(F.col(value)) & F.col("__j").isNotNull() & F.col("__j.dt").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$") & wall.isNotNull()
    ok = ok & (F.col("__j.val").isNull() | (val.isNotNull() & F.col("__j.val").rlike(NUMBER)))
    for f in layout.text_fields:
        ok = ok & F.col(f"__j.{f}").isNotNull() & _is_json_string_field(F.col(value), f)
    cols = {f: F.col(f"__j.{f}") for f in layout.text_fields}
    return parsed.withColumns({**cols, "dt": dt, "val": val, "valid": F.coalesce(ok, F.lit(False))}).drop("__j")


def topic_stream(spark: SparkSession, folder: str, file_glob: str, topic: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the message files, or folders of them, matching ``file_glob`` in ``folder`` for one topic."""
    return stream_parquet(spark, folder, file_glob, files_per_batch).filter(F.col("topic") == topic)


def _typed_columns(layout: TopicLayout) -> list[str]:
    fields = list(layout.text_fields)
    if layout is METRIC_FEED:
        return ["msg_offset", "id", "dt", "metric", "val"]
    return ["msg_offset", *fields, "dt", "val"]


def run_topic_table(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    layout: TopicLayout,
    table: str,
    quarantine: str,
    checkpoints: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append a topic's valid messages to a Parquet table and set invalid ones aside.

    Two file-sink queries share the parsed stream: valid rows go to
    ``table`` and invalid ones (offset, raw value) to ``quarantine``. File
    sinks commit through their metadata log, so a replayed micro-batch
    never duplicates rows. Redeliveries and late messages are kept.
    Returns the table as read back.
    """
    parsed = parse_messages(topic_stream(spark, folder, file_glob, layout.topic, files_per_batch), layout)
    good = parsed.filter("valid").select(*_typed_columns(layout))
    bad = parsed.filter(~F.col("valid")).select("msg_offset", "kafka_ts", "value")
    q1 = (
        good.writeStream.format("parquet").option("path", table).option("checkpointLocation", f"{checkpoints}/table")
        .outputMode("append").trigger(availableNow=True).start()
    )
    q2 = (
        bad.writeStream.format("parquet").option("path", quarantine).option("checkpointLocation", f"{checkpoints}/quarantine")
        .outputMode("append").trigger(availableNow=True).start()
    )
    q1.awaitTermination()
    q2.awaitTermination()
    return spark.read.schema(good.schema).parquet(table)


def run_complete_rollup(stream: DataFrame, aggregate, target: str, checkpoint: str, batch: DataFrame | None = None) -> DataFrame:
    """Maintain a small stateful roll-up and overwrite ``target`` with it after each batch.

    ``aggregate`` turns the stream into a grouped aggregation whose state
    is bounded by its number of groups (one, 24 hours, or one per metric).
    The complete result is written with ``foreachBatch`` in overwrite mode,
    so replaying a batch rewrites the same table.
    """
    rolled = aggregate(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    q = rolled.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
    spark = stream.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path) and batch is not None:
        # An input that never produced a micro-batch: the roll-up of no rows.
        return aggregate(batch)
    return spark.read.parquet(target)


def totals(stream: DataFrame) -> DataFrame:
    """Running count (NULL values included) and sum of non-NULL values."""
    return stream.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("val").cast("double")).alias("total"))


def hourly_totals(stream: DataFrame) -> DataFrame:
    """Count and sum by UTC hour of day, pooling all dates (not a time window)."""
    return stream.groupBy(utc_hour("dt").alias("h")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("val").cast("double")).alias("total"))


def metric_means(stream: DataFrame) -> DataFrame:
    """Mean non-NULL value per metric name."""
    return stream.groupBy("metric").agg(F.avg(F.col("val").cast("double")).alias("avg_value"))


def to_messages(df: DataFrame) -> DataFrame:
    """Each typed value row as compact JSON ``{"uid", "dt", "val"}`` keyed by its offset."""
    body = F.struct(
        F.col("uid").alias("uid"),
        F.date_format(utc_wall_clock("dt"), DT_FORMAT).alias("dt"),
        F.col("val").alias("val"),
    )
    return df.select("msg_offset", F.to_json(body, {"ignoreNullFields": "false"}).alias("message"))


def publish_messages(spark: SparkSession, table: str, target: str, checkpoint: str) -> DataFrame:
    """Stream a typed table's rows out as JSON messages to a file topic; return what was written."""
    schema = spark.read.parquet(table).schema
    out = to_messages(spark.readStream.schema(schema).parquet(table))
    q = (
        out.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.schema(out.schema).parquet(target)
