"""Equi-joins and join-shaped jobs.

Spark chooses the physical join: a broadcast hash join when the optimizer's
size estimate of one side is under ``spark.sql.autoBroadcastJoinThreshold``
(that estimate is the size check, and adaptive execution re-checks it with
runtime statistics), otherwise a sort-merge join on the shuffled keys with
skewed partitions split by adaptive execution. No join here forces a
broadcast of a side whose size grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_many(base: DataFrame, others: Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Chain left joins on shared key columns: one column set per table, NULL where absent."""
    out = base
    for other in others:
        out = out.join(other, on, "left")
    return out


def latest_per_key_join(
    facts: DataFrame, events: DataFrame, key: str, value: str, order: Sequence[Column], name: str
) -> DataFrame:
    """Attach each key's latest event value to its facts; keys without events are dropped.

    Events are first reduced to one row per key with ``max_by`` over a
    struct of the ordering columns (the last column breaks ties), a hash
    aggregate combined map-side. The reduced side is then inner-joined to
    the facts.
    """
    latest = events.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(name))
    return facts.join(latest, key, "inner")


def join_aggregates(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join two tables already reduced to one row per key."""
    return left.join(right, key, how)


def audit_join_fanout(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row counts before and after a left join, and duplicated right keys.

    The joined row count is computed without materialising the join: each
    side is reduced to per-key counts and the products are summed, so a
    key repeated many times on both sides costs one row, not their product.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("__r"))
    joined = lc.join(rc, key, "left").agg(
        F.sum(F.col("__l")).alias("left_rows"),
        F.sum(F.col("__l") * F.greatest(F.coalesce(F.col("__r"), F.lit(1)), F.lit(1))).alias("joined_rows"),
    )
    dup = rc.filter(F.col("__r") > 1).select(F.count(F.lit(1))).scalar()
    return joined.select(
        F.coalesce(F.col("left_rows"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.col("joined_rows"), F.lit(0)).cast("long").alias("joined_rows"),
        dup.alias("duplicate_keys"),
    )


def large_join_count(spark, n_left: int, n_right: int) -> DataFrame:
    """Count the equi-join of two generated id ranges (a shuffle-join stress job).

    Both ranges are generated in parallel, with at least the session's
    default parallelism and at most about 20 million ids per partition; the
    join shuffles both on ``id`` and the count is a partial/final aggregate.
    """
    parts = max(spark.sparkContext.defaultParallelism, 1, -(-max(n_left, n_right) // 20_000_000))
    left = spark.range(0, n_left, 1, parts)
    right = spark.range(0, n_right, 1, parts)
    matches = left.join(right, "id").agg(F.count(F.lit(1)).alias("matches"))
    return matches.select(F.lit(n_left).cast("long").alias("n_left"), F.lit(n_right).cast("long").alias("n_right"), "matches")



def join_on_membership(items: DataFrame, groups: DataFrame, key: str, group: str, members: str) -> DataFrame:
    """Give each item the first group (smallest ``group``) whose ``members`` array holds its key, or NULL.

    The groups are exploded to (member, group) rows and reduced to one group
    per member before the left join, so items never multiply.
    """
    owners = groups.select(F.col(group), F.explode(F.col(members)).alias(key)).groupBy(key).agg(F.min(group).alias(group))
    return items.join(owners, key, "left")


def concat_columns(left: DataFrame, right: DataFrame, key: str, how: str = "full", suffix: str = "_right") -> DataFrame:
    """Place two tables side by side aligned on ``key``, suffixing repeated column names."""
    renamed = right.select(*[F.col(c).alias(c if c == key or c not in left.columns else f"{c}{suffix}") for c in right.columns])
    return left.join(renamed, key, how)


def pair_by_rank(left: DataFrame, right: DataFrame, left_order: str, right_order: str) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` after sorting each side.

    Positions are distributed global ordinals (range partitions plus
    partition offsets), and the pairing is an equi-join on position. The
    sort columns must be unique on each side; sides of unequal size raise.
    """
    from lodestar.operators.windows import global_ordinal

    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"cannot pair {n_left} rows with {n_right} rows")
    a = global_ordinal(left, left_order, "__pos")
    b = global_ordinal(right, right_order, "__pos")
    return a.join(b, "__pos").orderBy("__pos").drop("__pos")
