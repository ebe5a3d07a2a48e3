"""Spark session defaults for the library's jobs.

Every job works on UTC instants, relies on adaptive query execution for
shuffle sizing and skew handling, and cuts long lineages with reliable
checkpoints in the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session should carry; values are strings as Spark stores them.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "lodestar",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    On a cluster, pass ``master=None`` behaviour through ``spark-submit`` and
    size ``shuffle_partitions`` so that one shuffle partition holds roughly
    128 MB; adaptive execution then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one only if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, S3, ...)
    and is always respected. A fresh scratch folder is made only when the
    session has none, which happens in local test sessions.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="lodestar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed data, so iterative jobs stay restartable.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def for_many_passes(df: DataFrame) -> DataFrame:
    """``df`` in no more partitions than the session has cores, for jobs that read it hundreds of times.

    Each task of each pass reports to the driver, so with partitions that grow in
    number with the rows, such as those of a file scan or a shuffle, these reports would too.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A repeatable folder for a job's stored output under the shared folder.

    The base is ``spark.checkpoint.dir`` (shared storage on a cluster), so
    executors and restarted drivers see the same files. ``parts`` (for
    example the input folder) are hashed into the name so that jobs over
    different inputs never share output, and the storage layout version is
    part of the path so a changed layout never resumes an old checkpoint.
    """
    import hashlib

    from lodestar import STORAGE_LAYOUT

    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    suffix = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{base.rstrip('/')}/lodestar/v{STORAGE_LAYOUT}/{job}/{suffix}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Like a checkpoint it outlives executors; besides, its columns are read as
    needed, and the optimizer knows its true size when it chooses a join.
    """
    path = work_path(df.sparkSession, job, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
