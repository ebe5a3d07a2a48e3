"""Whole-table and grouped aggregations, profiles and reports.

All aggregations here are declarative ``groupBy``/``agg`` plans, so Spark
runs a partial (map-side) aggregate before the shuffle and a final one
after it; a hot key therefore contributes one partial row per input
partition instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.timeutil import epoch_seconds, utc_date


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aggregate_all(df: DataFrame, col: str) -> DataFrame:
    """Whole-table count, sum, mean, minimum, maximum and exact interpolated median.

    The median comes from the distributed exact-quantile plan, so no task
    ever holds all distinct values of the column.
    """
    from lodestar.operators.quantiles import exact_quantiles

    c = F.col(col)
    moments = df.agg(
        F.count(c).alias("count"), F.sum(c).alias("sum"), F.avg(c).alias("mean"), F.min(c).alias("min"), F.max(c).alias("max")
    )
    median = exact_quantiles(df, col, [0.5]).select("q_0").scalar()
    return moments.withColumn("median", median)


def group_aggregate(df: DataFrame, keys: Sequence[str], spec: dict[str, Sequence[str]]) -> DataFrame:
    """Several functions per column, named ``<col>_<fn>``.

    ``spec`` maps a column to function names understood by
    ``pyspark.sql.functions`` (``sum``, ``avg``, ``min``, ``max``, ``count``,
    ``median``, ``stddev_samp`` ...).
    """
    exprs = [getattr(F, fn)(F.col(c)).alias(f"{c}_{fn}") for c, fns in spec.items() for fn in fns]
    return df.groupBy(*keys).agg(*exprs)


def group_counts(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = ()) -> DataFrame:
    """Rows per group, and non-null values per listed column."""
    exprs = [F.count(F.lit(1)).alias("rows")] + [F.count(F.col(c)).alias(f"{c}_non_null") for c in cols]
    return df.groupBy(*keys).agg(*exprs)


def value_counts(df: DataFrame, col: str, dropna: bool = False, rank_name: str = "rank") -> DataFrame:
    """Frequencies and shares of one column's values, largest first.

    The total is a scalar subquery, so the per-value counts and the total
    come from the same scan plan without a join. ``rank`` orders by count
    descending, then by value ascending with NULL last.
    """
    src = df.select(col)
    if dropna:
        src = src.filter(F.col(col).isNotNull())
    from lodestar.operators.windows import prefix_sums

    total = src.select(F.count(F.lit(1))).scalar()
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias("n")).withColumn("__one", F.lit(1))
    # Ranks come from bucketed running counts over (n desc, value), so even a
    # high-cardinality column is ranked by many tasks, not one.
    ranked = prefix_sums(counts, "n", ["__one"], descending=True, tiebreak=[F.col(col).asc_nulls_last()])
    return ranked.select(
        F.col("cum___one").cast("int").alias(rank_name), col, "n", (F.col("n") / total).alias("share")
    )


def add_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Attach a dense 1..n position following ``order`` (a total order).

    Used on small results (group counts, top-k); the window has no
    partition key so it must never be applied to a fact table.
    """
    from pyspark.sql import Window

    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each partition
    keeps only its local top ``k`` before a single merge, so the cost is
    one scan regardless of data size.
    """
    return add_rank(df.orderBy(*order).limit(k), order, name)


def count_distinct(df: DataFrame, keys: Sequence[str], col: str | Column, name: str) -> DataFrame:
    """Exact distinct count of ``col`` per group of ``keys``."""
    return df.groupBy(*keys).agg(F.count_distinct(_col(col)).alias(name))


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str | Column, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct count per group.

    ``rsd`` = 0.01 keeps the standard error at 1%, so 5% relative error is
    a five-sigma event. HLL++ is exact for small sets (sparse mode), and
    the estimate is capped at the group's row count.
    """
    return df.groupBy(*keys).agg(
        F.least(F.approx_count_distinct(_col(col), rsd), F.count(F.lit(1))).alias(name)
    )


def per_user_average(df: DataFrame, user: str, places: int = 2) -> DataFrame:
    """Rows divided by distinct users, rounded half to even."""
    return df.agg(F.bround(F.count(F.lit(1)) / F.count_distinct(F.col(user)), places).alias("views_per_user"))


def daily_counts(df: DataFrame, ts: str, day_name: str = "day", count_name: str = "count") -> DataFrame:
    """Rows per UTC calendar day of ``ts``; days without rows are absent."""
    return df.groupBy(utc_date(ts).alias(day_name)).agg(F.count(F.lit(1)).alias(count_name))


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed between two instants.

    ``floor(end / 60) - floor(start / 60)`` over epoch seconds, so
    10:00:59 to 10:01:00 counts 1 (not the elapsed whole minutes).
    """
    return F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)


def daily_mean_minutes(df: DataFrame, start: str, end: str, day_name: str = "day", value_name: str = "minutes") -> DataFrame:
    """Per UTC start day, the mean minute span of its rows, rounded half to even."""
    return df.groupBy(utc_date(start).alias(day_name)).agg(
        F.bround(F.avg(minute_boundaries(start, end)), 0).cast("double").alias(value_name)
    )


def mean_of_daily_counts(df: DataFrame, ts: str, name: str = "mean_daily_count") -> DataFrame:
    """Mean of the per-day row counts over days that have rows."""
    return daily_counts(df, ts, "day", "n").agg(F.avg("n").alias(name))


def group_profile(df: DataFrame, key: str, value: str, accuracy: int = 100000) -> DataFrame:
    """Approximate median, mean, min, max and count per key, key descending.

    ``percentile_approx`` returns a member of the group. With the default
    accuracy its rank error is at most n / accuracy, and groups of up to
    ``accuracy`` values get the exact lower median.
    """
    v = F.col(value)
    return (
        df.groupBy(key)
        .agg(
            F.percentile_approx(v, 0.5, accuracy).alias("med_val"),
            F.avg(v).alias("avg_val"),
            F.min(v).alias("min_val"),
            F.max(v).alias("max_val"),
            F.count(v).alias("cnt_val"),
        )
        .orderBy(F.col(key).desc())
    )


def seasonal_profile(df: DataFrame, month: Column, value: str) -> DataFrame:
    """Count, mean and sample deviation per calendar month."""
    v = F.col(value)
    return df.groupBy(month.alias("month")).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean_price"), F.stddev_samp(v).alias("sd_price")
    )


def describe_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    The columns are unpivoted to (column_name, value) rows so one grouped
    aggregation and one distributed exact-quantile plan cover them all; a
    column without values gets count 0 and NULL statistics.
    """
    from lodestar.operators.quantiles import exact_quantiles

    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s")
    ).select("s.*")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    qs = exact_quantiles(long, "v", [0.25, 0.5, 0.75], keys=["column_name"])
    return moments.join(qs, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min",
        F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"), "max",
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Row count, type name and non-null count of every column, in table order."""
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    wide = df.agg(*exprs)
    items = [
        F.struct(
            F.lit(i + 1).alias("pos"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin includes max.

    The bounds are scalar subqueries; the bin index is a clamped arithmetic
    expression, and the per-bin counts are joined onto the generated bin
    list so that empty bins appear with ``n = 0``. Only ``bins`` rows are
    generated, independent of the data size, and both sides of that final
    join have at most ``bins`` rows.
    """
    spark = df.sparkSession
    src = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    lo = src.select(F.min("v")).scalar()
    hi = src.select(F.max("v")).scalar()
    width = (hi - lo) / F.lit(bins)
    idx = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))).cast("int")
    counts = src.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .filter(lo.isNotNull() & ((hi > lo) | (F.col("bin") == 1)))
    )
    return frame.join(counts, "bin", "left").select(
        "bin",
        F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("lower"),
        F.when((F.col("bin") == F.lit(bins)) | (hi == lo), hi).otherwise(lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation and sample covariance for every ordered pair.

    Each pair uses only rows where both values are present. One aggregation
    pass computes all d*(d+1)/2 pair statistics; the symmetric half and the
    diagonal are filled from them.
    """
    exprs = []
    names = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a))
            xb = F.when(both, F.col(b))
            tag = f"{a}__{b}"
            names.append((a, b, tag))
            exprs += [
                F.count(xa).alias(f"n_{tag}"),
                F.corr(xa, xb).alias(f"r_{tag}"),
                F.covar_samp(xa, xb).alias(f"c_{tag}"),
                F.stddev_pop(xa).alias(f"sa_{tag}"),
                F.stddev_pop(xb).alias(f"sb_{tag}"),
            ]
    wide = df.agg(*exprs)
    items = []
    for a, b, tag in names:
        n = F.col(f"n_{tag}")
        constant = (F.col(f"sa_{tag}") == 0) | (F.col(f"sb_{tag}") == 0)
        corr = F.when((n < 2) | constant, F.lit(None).cast("double")).otherwise(
            F.lit(1.0) if a == b else F.col(f"r_{tag}")
        )
        covar = F.when(n < 2, F.lit(None).cast("double")).otherwise(F.col(f"c_{tag}"))
        for x, y in {(a, b), (b, a)}:
            items.append(
                F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), n.alias("n"), corr.alias("corr"), covar.alias("covar"))
            )
    return wide.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def pivot_counts(df: DataFrame, index: str, column: str, values: Sequence[str], fill: int = 0) -> DataFrame:
    """Cross-tabulation of row counts with a fill value.

    The pivot values are given, so Spark needs no extra pass to discover
    them and plans a single partial/final aggregation.
    """
    return df.groupBy(index).pivot(column, list(values)).agg(F.count(F.lit(1))).fillna(fill, subset=list(values))


def pivot_means(df: DataFrame, index: str, column: str, names: dict[str, str], value: str, total: str) -> DataFrame:
    """Mean of ``value`` per ``index`` in one output column for each value of ``column`` in ``names``, and over all rows.

    The ``total`` column is the mean of the source rows, those with other
    or no values of ``column`` included. Cells without any value are NULL.
    """
    cells = [F.avg(F.when(F.col(column) == level, F.col(value))).alias(name) for level, name in names.items()]
    return df.groupBy(index).agg(*cells, F.avg(value).alias(total))


def pivot_counts_with_totals(df: DataFrame, index: str, column: str, values: Sequence[str], total_label: str = "All") -> DataFrame:
    """Count cross-tabulation with an ``All`` row and column from source rows.

    ``cube`` produces the per-cell, per-row, per-column and grand totals
    in one aggregation; ``grouping`` tells the rolled-up rows apart.
    """
    cubed = df.cube(index, column).agg(
        F.count(F.lit(1)).alias("n"), F.grouping(index).alias("gi"), F.grouping(column).alias("gc")
    )
    labelled = cubed.select(
        F.when(F.col("gi") == 1, F.lit(total_label)).otherwise(F.col(index).cast("string")).alias(index),
        F.when(F.col("gc") == 1, F.lit(total_label)).otherwise(F.col(column).cast("string")).alias(column),
        "n",
        "gi",
    )
    wide = labelled.groupBy(index, "gi").pivot(column, list(values) + [total_label]).agg(F.first("n"))
    return wide.fillna(0, subset=list(values) + [total_label]).orderBy("gi", index).drop("gi")
