"""Row filters, recodes and rule-based labels as column expressions.

Filters are plain predicates, so Catalyst pushes those on stored columns
into the Parquet scan (``PushedFilters``) and prunes row groups by their
statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_text(df: DataFrame, col: str, pattern: str, mode: str = "regex", case: bool = True, negate: bool = False) -> DataFrame:
    """Keep rows whose text matches ``pattern`` by ``like``, substring or regex."""
    c = F.col(col)
    if not case:
        c = F.lower(c)
        pattern = pattern.lower() if mode != "regex" else pattern
    if mode == "like":
        cond = c.like(pattern)
    elif mode == "contains":
        cond = c.contains(pattern)
    else:
        cond = c.rlike(("(?i)" if not case else "") + pattern)
    return df.filter(~cond if negate else cond)


def filter_above_mean(df: DataFrame, col: str) -> DataFrame:
    """Rows strictly above the column's mean over the whole table.

    The mean is a scalar subquery: Spark computes it once in its own job
    and the filter compares against the single value, with no join.
    """
    mean = df.select(F.avg(F.col(col))).scalar()
    return df.filter(F.col(col) > mean)


def filter_missing(df: DataFrame, cols: Sequence[str], keep: bool = True) -> DataFrame:
    """Keep rows missing any of ``cols`` (``keep``) or drop them."""
    missing = None
    for c in cols:
        m = F.col(c).isNull()
        missing = m if missing is None else missing | m
    return df.filter(missing if keep else ~missing)


def trim_extremes(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Keep rows whose limited values are strictly below the limit or missing."""
    cond = F.lit(True)
    for c, limit in limits.items():
        cond = cond & (F.col(c).isNull() | (F.col(c) < F.lit(limit)))
    return df.filter(cond)


def map_values(col: Column, mapping: Mapping, default=None) -> Column:
    """Dictionary recode with a default for unknown keys and NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, col), F.lit(default))


def band_values(col: Column) -> Column:
    """Rating bands: at most 2 ``low``, at most 4 ``avg``, exactly 4.5 or 5 ``high``."""
    return (
        F.when(col <= 2, F.lit("low"))
        .when(col <= 4, F.lit("avg"))
        .when(col.isin(4.5, 5.0), F.lit("high"))
        .otherwise(F.lit(None).cast("string"))
    )


def classify_rows(rules: Sequence[tuple[Column, Column]], fallback: Column) -> Column:
    """First matching rule wins; rows matching none get ``fallback``."""
    out = None
    for cond, value in rules:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return fallback if out is None else out.otherwise(fallback)


def traffic_type(source: Column, region: Column, home: str = "Russia") -> Column:
    """Search engines are ``organic``; paid is ``ad`` at home and ``other`` abroad.

    Comparisons are exact; a NULL region counts as abroad and any other
    source passes through unchanged.
    """
    return classify_rows(
        [
            (source.isin("yandex", "google"), F.lit("organic")),
            ((source == "paid") & region.eqNullSafe(F.lit(home)), F.lit("ad")),
            (source == "paid", F.lit("other")),
        ],
        source,
    )


def find_rule_violations(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """One row per key and broken rule; rows breaking none are absent.

    Each rule's flag becomes an array element and the array is exploded in
    the scan stage, so no shuffle is needed.
    """
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return df.select(F.col(key), F.explode(F.array_compact(flags)).alias("rule"))


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Comparisons, AND, OR, IN and inclusive ranges as one predicate (pushed to the scan)."""
    return df.filter(predicate)


def assign_where(df: DataFrame, cond: Column, col: str, value) -> DataFrame:
    """Set ``col`` on matching rows; other rows keep their value (NULL when the column is new)."""
    keep = F.col(col) if col in df.columns else F.lit(None)
    return df.withColumn(col, F.when(cond, value if isinstance(value, Column) else F.lit(value)).otherwise(keep))


def derive_metrics(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add arithmetic columns in one projection."""
    return df.withColumns(dict(exprs))


def roi(revenue: Column, cost: Column, places: int = 2) -> Column:
    """(revenue / cost - 1) * 100 rounded half to even; NULL when cost is 0."""
    return F.bround((F.try_divide(revenue, cost) - 1) * 100, places)


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool]) -> DataFrame:
    """Multi-key sort with mixed directions, missing values last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, ascending)])
