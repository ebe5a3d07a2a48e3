"""Repeatable train/test splits and folds as functions of key, label and seed.

A row's position is a multiplicative (Fibonacci) hash of its key offset by
the seed: ``((key mod 2^32) * 2654435769 + seed * 2246822519) mod 2^32``
scaled to [0, 1). For consecutive integer keys this sequence is spread far
more evenly than a random hash, so the share falling below a threshold is
close to the threshold even on small tables; for any keys it depends on
the key and seed only, never on partitioning or on the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.windows import bucketed_row_number

_MOD = 2**32
_GOLDEN = 2654435769
_SEED_STEP = 2246822519


def unit_position(key: Column, seed: int) -> Column:
    """The key's position in [0, 1) for ``seed``; exact integer arithmetic in decimals."""
    k = F.pmod(key.cast("decimal(20,0)"), F.lit(_MOD).cast("decimal(20,0)"))
    offset = (seed * _SEED_STEP) % _MOD
    mixed = F.pmod(k * F.lit(_GOLDEN).cast("decimal(20,0)") + F.lit(offset).cast("decimal(20,0)"), F.lit(_MOD).cast("decimal(20,0)"))
    return (mixed.cast("double") / F.lit(float(_MOD))).cast("double")


def train_test_split(df: DataFrame, key: str, fraction: float = 0.3, seed: int = 42, name: str = "split") -> DataFrame:
    """Label each row ``test`` when its position is below ``fraction``, else ``train``."""
    return df.withColumn(name, F.when(unit_position(F.col(key), seed) < F.lit(fraction), "test").otherwise("train"))


def stratified_split(
    df: DataFrame, key: str, label: str, fraction: float = 0.3, seed: int = 42, name: str = "split"
) -> DataFrame:
    """Split keeping each label's share: its first round(fraction * size) rows by position are test.

    Rows are numbered within their label by (position, key) with a
    bucketed row number, so a class holding most of the table is still
    numbered by many tasks; class sizes come from a small aggregate.
    """
    pos = df.withColumn("__u", unit_position(F.col(key), seed))
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__size"))
    ranked = bucketed_row_number(pos, [label], "__u", 0.0, 1.0).join(sizes, label)
    cut = F.round(F.lit(fraction) * F.col("__size"))
    return ranked.withColumn(name, F.when(F.col("pos") < cut, "test").otherwise("train")).drop("__u", "__size", "pos")


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Assign folds 1..k round-robin by position within each label.

    Each fold then holds within one of a k-th of every class.
    """
    pos = df.withColumn("__u", unit_position(F.col(key), seed))
    ranked = bucketed_row_number(pos, [label], "__u", 0.0, 1.0)
    return ranked.withColumn(name, (F.pmod(F.col("pos"), F.lit(k)) + 1).cast("int")).drop("__u", "pos")
