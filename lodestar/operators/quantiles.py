"""Exact interpolated quantiles computed without gathering a group in one task.

The linear-interpolation rule places quantile ``p`` of ``n`` sorted values
at position ``p * (n - 1)`` counted from 0 and interpolates between the two
neighbouring order statistics (10 and 30 have median 20).

Plan:

1. Reduce the column to distinct ``(keys, value, count)`` rows. Repeated
   values, including one value holding a third of all rows, collapse to a
   single row before any ordering happens.
2. Split the value range into ``buckets`` ranges whose bounds come from an
   approximate quantile sketch of those distinct values; per ``(keys,
   bucket)`` totals are tiny and give each bucket its starting rank through
   a window over buckets only.
3. Running sums inside each ``(keys, bucket)`` window (sort-based, spills to
   disk) give every distinct value its rank interval; the rows covering the
   target ranks are picked and interpolated.

Work is spread over ``keys x buckets`` tasks, so neither a hot group nor
the whole table passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """One row per group of ``keys`` with columns ``q_0, q_1, ...`` and ``n``.

    ``q_i`` is the interpolated quantile ``probs[i]`` of the non-NULL
    ``value`` column within the group; groups without values are absent.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    counts = (
        df.select(*keys, v.alias("__v"))
        .filter(F.col("__v").isNotNull() & ~F.isnan("__v"))
        .groupBy(*keys, "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    bounds = counts.approxQuantile("__v", [i / buckets for i in range(1, buckets)], 0.001) if buckets > 1 else []
    bounds = sorted(set(b for b in bounds if b is not None))
    if bounds:
        bucket = F.lit(0)
        for i, b in enumerate(bounds):
            bucket = F.when(F.col("__v") > F.lit(b), F.lit(i + 1)).otherwise(bucket)
        counts = counts.withColumn("__b", bucket)
    else:
        counts = counts.withColumn("__b", F.lit(0))

    per_bucket = counts.groupBy(*keys, "__b").agg(F.sum("__c").alias("__bc"))
    kw = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    per_bucket = per_bucket.select(
        *keys,
        "__b",
        (F.sum("__bc").over(kw.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
        F.sum("__bc").over(kw).alias("__n"),
    ).fillna(0, subset=["__off"])

    ranked = counts.join(per_bucket, keys + ["__b"])
    w = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("__hi", F.col("__off") + F.sum("__c").over(w) - 1)
    ranked = ranked.withColumn("__lo", F.col("__hi") - F.col("__c") + 1)

    exprs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        lo_rank = F.floor(pos)
        hi_rank = F.ceil(pos)
        covers_lo = (F.col("__lo") <= lo_rank) & (lo_rank <= F.col("__hi"))
        covers_hi = (F.col("__lo") <= hi_rank) & (hi_rank <= F.col("__hi"))
        exprs += [
            F.max(F.when(covers_lo, F.col("__v"))).alias(f"__l{i}"),
            F.max(F.when(covers_hi, F.col("__v"))).alias(f"__h{i}"),
            F.max(pos - lo_rank).alias(f"__f{i}"),
        ]
    # Only rows covering a target rank matter; the filter keeps the final
    # aggregation input to at most 2 * len(probs) rows per group.
    any_cover = None
    for p in probs:
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        c = ((F.col("__lo") <= F.floor(pos)) & (F.floor(pos) <= F.col("__hi"))) | (
            (F.col("__lo") <= F.ceil(pos)) & (F.ceil(pos) <= F.col("__hi"))
        )
        any_cover = c if any_cover is None else any_cover | c
    picked = ranked.filter(any_cover)
    agg = picked.groupBy(*keys).agg(F.max("__n").alias("n"), *exprs)
    out = [*keys, "n"]
    cols = []
    for i in range(len(probs)):
        lo, hi, frac = F.col(f"__l{i}"), F.col(f"__h{i}"), F.col(f"__f{i}")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(f"q_{i}"))
    return agg.select(*out, *cols)


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Interpolated median per group as column ``median``."""
    return exact_quantiles(df, value, [0.5], keys).withColumnRenamed("q_0", "median")
