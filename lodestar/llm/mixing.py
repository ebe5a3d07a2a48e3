"""Mixing sources to target weights: how often each document enters the mix.

Every source gets a share of a token budget by its weight, but no document enters
more than ``MOST_REPEATS`` times, so what a small source can't fill goes to the
others. A source's documents then enter once for each time that the whole source
fits its target, and those of small hash once more.

The hash below which they do comes from histograms: sizes are summed by source and
hash bucket, running sums find the bucket in which the rest of the budget ends, and
only that bucket is split further. No documents are sorted, a hot source is summed
up where it lies, and a larger budget takes all that a smaller one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators.windows import global_ordinal
from lodestar.session import stored
from lodestar.sources.tables import read_table

WEIGHTS = (3, 1, 2)
BUDGET_PERCENT = 150
MOST_REPEATS = 2
# Bits of the hash that a histogram resolves, and bits in all.
STEP_BITS, HASH_BITS = 12, 60
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget_percent: int = BUDGET_PERCENT, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target of each source, for rows of ``source`` and ``source_size``.

    Sources take ``weights`` in order of their name, repeating, a null source last.
    They share ``budget_percent`` of all sizes; a target stops at ``most_repeats``
    times its source's size, and the excess is shared again until none is above. If
    all stop, the mix is smaller than the budget.
    """
    named = global_ordinal(sizes.where(F.col("source").isNotNull()), "source", "place")
    unnamed = sizes.where(F.col("source").isNull()).withColumn("place", F.lit(named.count()))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    weighed = stored(named.unionByName(unnamed).select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most")), "mixing")
    rate, full = 0.0, F.lit(False)
    while True:
        # Sources that are full at one rate stay so at the next, which is higher.
        sums = weighed.agg(F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not sums[2]:
            break
        last, rate = rate, (sums[0] * budget_percent / 100 - sums[1]) / sums[2]
        if rate <= last:
            break
        full = F.col("weight") * rate >= F.col("most")
    return weighed.select("source", "source_size", F.when(full, F.col("most")).otherwise(F.col("weight") * F.lit(rate)).cast("double").alias("target"))


def budget_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Hash below which each source's documents come nearest to its budget.

    ``sized`` has ``source``, ``size`` and ``hash`` (below 2^60) of every document,
    ``budgets`` has ``source`` and ``rest``; the result adds ``threshold``. Each round
    sums sizes by the next bits of the hash within the one bucket where the budget
    ends, until that holds a single hash.
    """
    found = budgets.select("source", "rest", F.lit(0).cast("long").alias("low"))
    for level in range(1, HASH_BITS // STEP_BITS + 1):
        shift = HASH_BITS - level * STEP_BITS
        bounds = found.select(F.col("source").alias("of"), F.col("low").alias("from"))
        inside = (F.col("source").eqNullSafe(F.col("of"))) & (F.shiftright("hash", shift + STEP_BITS) == F.shiftright("from", shift + STEP_BITS))
        summed = sized.join(bounds, inside).groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("size"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        up_to = Window.partitionBy("source").orderBy("bucket")
        running = summed.withColumn("before", F.sum("size").over(up_to) - F.col("size"))
        budget = found.select(F.col("source").alias("of"), "rest")
        # The last bucket that starts within the budget is the one in which it ends.
        ends = running.join(budget, F.col("source").eqNullSafe(F.col("of")) & (F.col("before") <= F.col("rest")))
        ends = ends.groupBy("source").agg(F.max_by(F.struct("bucket", "size", "least", "most", (F.col("rest") - F.col("before")).alias("rest")), "bucket").alias("end"))
        found = stored(ends.select("source", F.shiftleft("end.bucket", shift).alias("low"), "end.rest", "end.size", "end.least", "end.most"), "mixing")
        if not found.where("least < most").head(1):
            break
    # What is left of the budget covers a part of the last hash's documents: they enter if that is at least half.
    return found.select("source", F.when((F.col("rest") > 0) & (F.col("rest") * 2 >= F.col("size")), F.col("most") + 1).otherwise(F.col("least")).alias("threshold"))


def mixed_documents(docs: DataFrame, size: Column, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", **shares: object) -> DataFrame:
    """``id``, ``size``, ``source``, ``source_size``, ``target`` and ``repeats`` of each row of ``docs``.

    ``repeats`` is how often the document enters the mix. Rows with equal id and text
    enter together; a null ``size`` counts as 0, and a source without any size has
    the target 0. ``shares`` are those of ``source_targets``.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.col(text_column)), 64 - HASH_BITS)
    sized = stored(docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), hashed.alias("hash")), "mixing")
    targets = source_targets(stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing"), **shares)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", whole.cast("long")).withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    limits = budget_thresholds(sized, budgets).select(F.col("source").alias("of"), "threshold")
    plans = budgets.join(limits, F.col("source").eqNullSafe(F.col("of"))).select("of", "source_size", "target", "whole", "threshold")
    repeats = F.col("whole") + (F.col("hash") < F.col("threshold")).cast("long")
    return sized.join(plans, F.col("source").eqNullSafe(F.col("of"))).select("id", "size", "source", "source_size", "target", repeats.alias("repeats"))


def mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of ``documents`` a mix of all sources takes; a null text has none."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    mixed = mixed_documents(docs, F.regexp_count("text", F.lit(WORD)))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
