"""Feature encoding and scaling fitted on training rows.

Fitted state is small (a vocabulary, a mean and deviation per column) and
reaches the driver; applying it is pure column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_vocabulary(df: DataFrame, col: str, max_levels: int | None = None) -> list[str] | None:
    """Sorted distinct non-NULL levels, or ``None`` when there are more than ``max_levels``.

    Only ``max_levels + 1`` levels are ever brought back, whatever the
    column's cardinality.
    """
    levels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    if max_levels is not None:
        got = [r[0] for r in levels.limit(max_levels + 1).collect()]
        if len(got) > max_levels:
            return None
        return sorted(got)
    return sorted(r[0] for r in levels.collect())


def label_encode(df: DataFrame, col: str, name: str = "code") -> DataFrame:
    """Sorted classes become 0..k-1 (by code point); NULL stays NULL.

    Codes are a distributed global ordinal over the distinct levels (range
    partitioned, offset by partition counts) joined back, so neither the
    table nor the vocabulary passes through one task.
    """
    from lodestar.operators.windows import global_ordinal

    levels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return df.join(global_ordinal(levels, col, name), col, "left")


def one_hot_long(df: DataFrame, key: str, col: str, levels: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One row per key and level with flag 1 when the value equals the level.

    The level list is a fixed array literal, exploded per row in the scan
    stage; a NULL value gives 0 for every level.
    """
    prefix = prefix if prefix is not None else f"{col}_"
    lv = F.array(*[F.lit(v) for v in levels])
    return df.select(F.col(key), F.col(col), F.explode(lv).alias("__lv")).select(
        key,
        F.concat(F.lit(prefix), F.col("__lv")).alias("column_name"),
        F.coalesce((F.col(col) == F.col("__lv")).cast("int"), F.lit(0)).alias("flag"),
    )


def fit_standardizer(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> dict[str, tuple[float | None, float | None]]:
    """Mean and deviation (population for ddof 0, sample for 1) per column."""
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[dev(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: Sequence[str], ddof: int = 0, fit_on: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Z-scores from ``fit_on`` statistics; NULL stays NULL, zero deviation gives NULL."""
    stats = fit_standardizer(fit_on if fit_on is not None else df, cols, ddof)
    out = {}
    for c in cols:
        m, s = stats[c]
        out[f"{c}{suffix}"] = (
            F.lit(None).cast("double") if m is None or not s else (F.col(c) - F.lit(m)) / F.lit(s)
        )
    return df.withColumns(out)


def polynomial_terms(a: str, b: str, bias: bool = True) -> list:
    """Named degree-2 terms of two columns: bias, a, b, a^2, a*b, b^2."""
    terms = []
    if bias:
        terms.append(F.lit(1.0).alias("bias"))
    terms += [
        F.col(a).cast("double").alias(a),
        F.col(b).cast("double").alias(b),
        (F.col(a) * F.col(a)).alias(f"{a}_sq"),
        (F.col(a) * F.col(b)).alias(f"{a}_{b}"),
        (F.col(b) * F.col(b)).alias(f"{b}_sq"),
    ]
    return terms
