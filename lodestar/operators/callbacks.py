"""Caller-supplied Python functions applied with Arrow-batched pandas UDFs.

These are the slow path: prefer built-in column expressions. When a
caller's function is needed, it runs vectorised on Arrow batches inside
the executors, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_column(col: Column, fn: Callable[[pd.Series], pd.Series], dtype: str) -> Column:
    """One value in, one out: ``fn`` maps a pandas Series batch to a Series."""
    return F.pandas_udf(fn, dtype)(col)


def apply_rows(cols: Sequence[str], fn: Callable[[pd.DataFrame], pd.Series], dtype: str) -> Column:
    """Several columns of a row in, one value out: ``fn`` maps a DataFrame batch to a Series."""

    def run(frame: pd.DataFrame) -> pd.Series:
        return fn(frame)

    udf = F.pandas_udf(run, dtype)
    return udf(F.struct(*[F.col(c) for c in cols]))


def apply_expand(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One row in, several columns (or rows) out, batch by batch with ``mapInPandas``."""

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def apply_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One group in, a frame out (``applyInPandas``); each group must fit in one task's memory.

    For reductions that can be expressed as aggregates, prefer ``groupBy().agg``
    which combines map-side and never holds a whole group.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)
