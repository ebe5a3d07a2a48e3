"""Per-entity time-series windows: lags, running totals, gap filling, first rows.

Every window is partitioned by an entity key, so rows are shuffled by that
key and each task orders only its own entities (sort-based, spilling).
No window here runs over an unpartitioned table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.timeutil import utc_date
from lodestar.session import cut_lineage


def _ordered(keys: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def lag_delta(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str) -> DataFrame:
    """Each row's value beside the previous row's value and their difference.

    The previous row is the previous one in ``order`` within the same keys
    among the rows given; filter first to restrict the series.
    """
    w = _ordered(keys, order)
    prev = F.lag(F.col(value)).over(w)
    return df.withColumn("__prev", prev).withColumn("__delta", F.col(value) - F.col("__prev"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Cumulative sum of non-NULL values in order; NULL until a value is seen."""
    w = _ordered(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(F.col(value)).over(w))


def fill_from_neighbors(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str, method: str = "previous"
) -> DataFrame:
    """Fill NULLs from the nearest earlier value, or the mean of both neighbours.

    ``previous`` carries the last non-NULL value forward. ``mean`` fills a
    NULL lying between two non-NULL values with their mean and leaves NULLs
    at either end of the series unfilled.
    """
    w = _ordered(keys, order)
    before = F.last(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if method == "previous":
        return df.withColumn(name, before)
    if method != "mean":
        raise ValueError(f"unknown fill method {method!r}")
    after = F.first(F.col(value), ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return df.withColumn(name, F.when(F.col(value).isNotNull(), F.col(value)).otherwise((before + after) / 2))


def number_sessions(df: DataFrame, key: str, time: str, gap_seconds: int, name: str = "session") -> DataFrame:
    """Number each key's sessions from 1: a new one starts after more than ``gap_seconds`` without a row.

    Rows are compared within a key's UTC day, and the days are then joined up
    from their first and last times. So no task holds more than one day of a
    key, even if that key has a third of all rows. ``key`` and ``time`` are
    never NULL.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    in_day = Window.partitionBy(key, "__day").orderBy("__at")
    timed = df.withColumns({"__day": utc_date(time), "__at": F.unix_micros(F.col(time))})
    marked = timed.withColumn("__new", F.coalesce(F.col("__at") - F.lag("__at").over(in_day) > gap, F.lit(False)).cast("long"))
    days = marked.groupBy(key, "__day").agg(F.min("__at").alias("__first"), F.max("__at").alias("__last"), F.sum("__new").alias("__breaks"))
    by_day = Window.partitionBy(key).orderBy("__day")
    opens = F.coalesce(F.col("__first") - F.lag("__last").over(by_day) > gap, F.lit(True)).cast("long")
    days = days.withColumn("__opens", opens).select(
        key, "__day", (F.sum(F.col("__opens") + F.col("__breaks")).over(by_day) - F.col("__breaks")).alias("__number")
    )
    # Rows of equal time share one number, as a range frame ends at the last of them.
    within = F.sum("__new").over(in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = marked.withColumn("__within", within).join(days, [key, "__day"])
    return numbered.withColumn(name, F.col("__number") + F.col("__within")).drop("__day", "__at", "__new", "__within", "__number")


def opening_stock(events: DataFrame, keys: Sequence[str], time: str, taken: str, returned: str, name: str = "needed") -> DataFrame:
    """Per key, units taken and returned, and the fewest that must be there at first so that none is ever missing.

    At one moment units are taken before others are returned. Events of the
    same moment are added up before anything is sorted.
    """
    moments = events.groupBy(*keys, time).agg(F.sum(taken).alias(taken), F.sum(returned).alias(returned))
    w = Window.partitionBy(*keys).orderBy(time)
    earlier = F.coalesce(F.sum(returned).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    short = F.sum(taken).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - earlier
    return moments.withColumn(name, short).groupBy(*keys).agg(F.sum(taken).alias(taken), F.sum(returned).alias(returned), F.max(name).alias(name))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (break ties in ``order``)."""
    w = _ordered(keys, order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def prefix_sums(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
    descending: bool = False,
    buckets: int = 64,
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_col`` order, per ``keys``.

    A running sum over a whole table would need one task to see every row.
    Instead the order column is cut into ``buckets`` value ranges (bounds
    from an approximate quantile sketch); per-range totals give each range
    its starting offset through a window over the few range rows, and rows
    are summed within their own ``(keys, range)`` partition. Rows with
    equal ``order_col`` must be pre-aggregated by the caller or ordered by
    ``tiebreak`` columns (ties would otherwise be split arbitrarily).
    """
    keys = list(keys)
    sign = -1.0 if descending else 1.0
    work = df.withColumn("__o", F.col(order_col).cast("double") * F.lit(sign))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in work.approxQuantile("__o", probs, 0.001) if b is not None)) if buckets > 1 else []
    bucket = F.lit(0)
    for i, b in enumerate(bounds):
        bucket = F.when(F.col("__o") > F.lit(b), F.lit(i + 1)).otherwise(bucket)
    work = work.withColumn("__b", bucket)
    totals = work.groupBy(*keys, "__b").agg(*[F.sum(c).alias(f"__t_{c}") for c in value_cols])
    kw = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    offsets = totals.select(
        *keys,
        "__b",
        *[
            F.coalesce(
                F.sum(f"__t_{c}").over(kw.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias(f"__off_{c}")
            for c in value_cols
        ],
    )
    joined = work.join(offsets, keys + ["__b"])
    w = Window.partitionBy(*keys, "__b").orderBy("__o", *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in value_cols:
        joined = joined.withColumn(f"cum_{c}", F.col(f"__off_{c}") + F.sum(c).over(w))
    return joined.drop("__o", "__b", *[f"__off_{c}" for c in value_cols])


def bucketed_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, lo: float, hi: float, buckets: int = 256, name: str = "pos"
) -> DataFrame:
    """Row number (from 0) within ``keys`` by ``order_col``, which lies in ``[lo, hi)``.

    Meant for an order column that is spread evenly over a known range,
    such as a hash: equal-width ranges of it split each key group into
    ``buckets`` partitions, so even a group holding most rows is numbered
    by many tasks. Ties in ``order_col`` must be broken by the caller.
    """
    keys = list(keys)
    width = (hi - lo) / buckets
    work = df.withColumn("__b", F.least(F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int"))
    totals = work.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    kw = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    offsets = totals.select(
        *keys, "__b", F.coalesce(F.sum("__n").over(kw.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off")
    )
    w = Window.partitionBy(*keys, "__b").orderBy(order_col)
    return (
        work.join(offsets, keys + ["__b"])
        .withColumn(name, F.col("__off") + F.row_number().over(w) - 1)
        .drop("__b", "__off")
    )


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, robust to hot groups.

    Rows are first ranked within (group, salt) where the salt is a hash of
    the row, keeping ``k`` per salt, and the survivors (at most
    ``k * salt_buckets`` per group) are ranked again within the group. A
    group holding a third of the table is thus cut down by many tasks
    before any task sees it whole.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    first = salted.withColumn("__r", F.row_number().over(Window.partitionBy(*keys, "__salt").orderBy(*order))).filter(F.col("__r") <= k)
    second = first.withColumn("__r", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("__r") <= k)
    return second.drop("__salt", "__r")


def global_ordinal(df: DataFrame, col: str, name: str = "ordinal", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Dense 0-based position of each row in ``col`` order over the whole table.

    The table is range-partitioned on ``col`` (every value of partition p
    sorts before every value of partition p + 1); per-partition row counts,
    one small row per partition, give each partition its starting offset,
    and rows are numbered inside their own partition. No task sees more
    than one range. Ties in ``col`` must not occur (use distinct values).
    ``kind`` is the position's type; take ``long`` for over two billion rows.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Stored once: range bounds come from samples, so a second partitioning could differ.
    ranged = cut_lineage(df.repartitionByRange(n, F.col(col)).withColumn("__p", F.spark_partition_id()))
    sizes = ranged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__p", F.coalesce(F.sum("__n").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off")
    )
    within = ranged.withColumn("__r", F.row_number().over(Window.partitionBy("__p").orderBy(F.col(col))))
    return within.join(offsets, "__p").withColumn(name, (F.col("__off") + F.col("__r") - 1).cast(kind)).drop("__p", "__r", "__off")
