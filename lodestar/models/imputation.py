"""Missing-value repair: constants, statistics, indicators, groups, donors.

Statistics are fitted on the rows given (``fit_on``), computed by
distributed aggregations, and applied with ``coalesce``; fitted values
are tiny (one number per column, or per group) and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.quantiles import exact_quantiles


def impute_constant(df: DataFrame, values: dict) -> DataFrame:
    """Fill with a constant, a sentinel such as -999 or a category such as ``other``."""
    return df.fillna(values)


def column_statistics(df: DataFrame, cols: Sequence[str], strategy: str = "median") -> dict[str, float | None]:
    """Fitted fill value per column: mean, interpolated median, mode (smallest on a tie), min or max."""
    if strategy == "median":
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s")).select("s.*")
        rows = exact_quantiles(long, "v", [0.5], keys=["k"]).collect()
        found = {r["k"]: r["q_0"] for r in rows}
        return {c: found.get(c) for c in cols}
    if strategy in ("mean", "min", "max"):
        fn = {"mean": F.avg, "min": F.min, "max": F.max}[strategy]
        row = df.agg(*[fn(F.col(c)).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    if strategy == "mode":
        row = df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    raise ValueError(f"unknown strategy {strategy!r}")


def impute_statistic(df: DataFrame, cols: Sequence[str], strategy: str = "median", fit_on: DataFrame | None = None) -> DataFrame:
    """Fill each column's gaps with its statistic over ``fit_on`` (default: ``df``)."""
    stats = column_statistics(fit_on if fit_on is not None else df, cols, strategy)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(stats[c]).cast("double")) for c in cols})


def impute_indicator(df: DataFrame, cols: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Add ``ind_<col>`` = 1 where missing, taken before filling, then fill with ``fill``."""
    flags = {f"ind_{c}": F.col(c).isNull().cast("int") for c in cols}
    return df.withColumns(flags).withColumns({c: F.coalesce(F.col(c), F.lit(fill)) for c in cols})


def impute_by_group(df: DataFrame, keys: Sequence[str], cols: Sequence[str], strategy: str = "median") -> DataFrame:
    """Fill gaps with the group's median or mean; groups without values (or NULL keys) stay NULL.

    Group statistics are one row per group and are joined back on the
    keys; medians use the distributed exact quantile plan, so a hot group
    is still spread over many tasks.
    """
    keys = list(keys)
    out = df
    for c in cols:
        if strategy == "median":
            stat = exact_quantiles(df, c, [0.5], keys=keys).select(*keys, F.col("q_0").alias(f"__fill_{c}"))
        elif strategy == "mean":
            stat = df.groupBy(*keys).agg(F.avg(c).alias(f"__fill_{c}"))
        else:
            raise ValueError(f"unknown strategy {strategy!r}")
        stat = stat.filter(F.col(f"__fill_{c}").isNotNull())
        out = out.join(stat, keys, "left").withColumn(c, F.coalesce(F.col(c), F.col(f"__fill_{c}"))).drop(f"__fill_{c}")
    return out


def impute_from_donor(df: DataFrame, key: str, cols: Sequence[str], order: str) -> DataFrame:
    """Copy ``cols`` together from the complete row with the same key and the smallest ``order``.

    Only rows missing one of ``cols`` are changed; a donor must have all of
    them. Donors are reduced to one row per key (``min_by`` over a struct)
    before the join.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    donors = (
        df.filter(complete & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c).alias(f"__d_{c}") for c in cols]), F.col(order)).alias("__d"))
    )
    joined = df.join(donors, key, "left")
    needs = ~complete & F.col("__d").isNotNull()
    return joined.withColumns({c: F.when(needs, F.col(f"__d.__d_{c}")).otherwise(F.col(c)) for c in cols}).drop("__d")
