"""Archive-arrival job: storage notices in, per-archive trip reports out.

For every micro-batch of notices the job finds the announced object keys,
picks each archive's trips from the trip sources by ``archive_key`` (the
source's header tells its layout), and for those archives

* writes the trips to a typed trip table partitioned by archive,
* computes the daily count (``rep1``), daily rounded mean minute span
  (``rep2``) and, for the 15-column layout, trips per gender (``rep3``),
* publishes one CSV with a header per archive and report, named by the
  report and the ``yyyyMM`` of the archive's earliest trip,
* records announced keys with no trips as skipped.

Every output is written with dynamic partition overwrite keyed by archive,
so a redelivered notice, a replayed batch or a restart rewrites the same
partitions and changes nothing. All archives of a batch are handled by one
set of distributed jobs, not one job per archive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.timeutil import utc_date, utc_year_month
from lodestar.operators.aggregates import minute_boundaries
from lodestar.operators.reshape import project_v13, project_v15
from lodestar.session import stored
from lodestar.sources.notices import file_event_manifest
from lodestar.sources.tables import stream_parquet

REPORT_COLUMNS = ["archive_key", "report", "report_month", "day", "gender", "value"]


def route_by_header(columns: Sequence[str]) -> str | None:
    """Layout of a trip file from its header: ``ride_id`` means v13, ``tripduration`` v15."""
    if "ride_id" in columns:
        return "v13"
    if "tripduration" in columns:
        return "v15"
    return None


@dataclass(frozen=True)
class TripOutputs:
    """Folders the job writes; all keyed by archive."""

    trips: str
    reports: str
    csv: str
    skipped: str


def _dynamic_overwrite(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *[c for c in ("archive_key", "report_file") if c in df.columns]
    )
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def trip_reports(trips: DataFrame) -> DataFrame:
    """The three reports of the unified trips of some archives, one row per archive, report and group."""
    start, end = "started_at", "ended_at"
    month = trips.groupBy("archive_key").agg(utc_year_month(F.min(start)).alias("report_month"))
    day = utc_date(start)
    rep1 = trips.groupBy("archive_key", day.alias("day")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    rep2 = trips.groupBy("archive_key", day.alias("day")).agg(
        F.bround(F.avg(minute_boundaries(start, end)), 0).cast("double").alias("value")
    )
    rep3 = (
        trips.filter(F.col("layout") == "v15")
        .groupBy("archive_key", "gender")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    null_day = F.lit(None).cast("date")
    null_gender = F.lit(None).cast("long")
    reports = (
        rep1.select("archive_key", F.lit("rep1").alias("report"), "day", null_gender.alias("gender"), "value")
        .unionByName(rep2.select("archive_key", F.lit("rep2").alias("report"), "day", null_gender.alias("gender"), "value"))
        .unionByName(rep3.select("archive_key", F.lit("rep3").alias("report"), null_day.alias("day"), "gender", "value"))
    )
    return reports.join(month, "archive_key").select(*REPORT_COLUMNS)


def process_notices(notices: DataFrame, sources: Sequence[DataFrame], out: TripOutputs) -> None:
    """Handle one batch of notices end to end (the body of the streaming ``foreachBatch``)."""
    announced = file_event_manifest(notices).select(F.col("object_key").alias("archive_key")).where("archive_key is not null").distinct()
    # Stored, so that its size is known: few keys are broadcast to the sources' scans, many are joined by shuffle.
    announced = stored(announced, "announced_archives")
    projections = {"v13": project_v13, "v15": project_v15}
    layouts = [(src, route_by_header(src.columns)) for src in sources]
    unified = [projections[layout](src.join(announced, "archive_key", "left_semi")) for src, layout in layouts if layout]
    if not unified:
        return
    trips = reduce(DataFrame.unionByName, unified).persist()
    try:
        if not trips.isEmpty():
            _dynamic_overwrite(trips, out.trips)
            reports = trip_reports(trips).persist()
            _dynamic_overwrite(reports, out.reports)
            csv = reports.withColumn("report_file", F.concat_ws("_", "report", "report_month"))
            _dynamic_overwrite(
                csv.repartition("archive_key", "report_file").select("archive_key", "report_file", "day", "gender", "value"),
                out.csv,
                "csv",
                header="true",
            )
            reports.unpersist()
        skipped = announced.join(trips.select("archive_key").distinct(), "archive_key", "left_anti")
        if not skipped.isEmpty():
            _dynamic_overwrite(skipped.withColumn("reason", F.lit("no trips for key")), out.skipped)
    finally:
        trips.unpersist()


def run_trip_reports(
    spark: SparkSession, notices_folder: str, notices_glob: str, sources: Sequence[DataFrame], out: TripOutputs, checkpoint: str
) -> DataFrame:
    """Run the notice stream until it has caught up; return the reports table."""
    stream = stream_parquet(spark, notices_folder, notices_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_notices(batch, sources, out)

    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start()
    q.awaitTermination()
    schema = "report string, report_month string, day date, gender bigint, value double, archive_key string"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(out.reports)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], schema).select(*REPORT_COLUMNS)
    return spark.read.schema(schema).parquet(out.reports).select(*REPORT_COLUMNS)
