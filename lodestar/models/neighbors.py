"""Exact neighbour searches over cells with a bounded number of points.

Space is split where the points are: a cell with too many of them is cut at the
quantiles of its widest coordinate, again and again, so dense regions get small
cells and far outliers large ones. A query first looks at its own cell, which
bounds the distance of its k-th neighbour. It then descends to the closest cells
within that distance, whose points tighten the bound, and last to those others that
the tighter bound still reaches. Each step is an equi-join on the cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.windows import top_k_per_group
from lodestar.session import stored

# Points in a cell at most, and parts that a larger one is cut into.
CELL_POINTS, CUTS = 128, 16
ROOT = "0"


def _box_distance(at: Column, low: Column, high: Column, dims: int, farthest: bool = False) -> Column:
    """Distance from a point to the nearest or the farthest place of a box, all given as arrays."""
    sides = []
    for i in range(dims):
        x, a, b = F.get(at, F.lit(i)), F.get(low, F.lit(i)), F.get(high, F.lit(i))
        sides.append(F.greatest(F.abs(x - a), F.abs(x - b)) if farthest else F.greatest(a - x, x - b, F.lit(0.0)))
    return F.sqrt(sum(s * s for s in sides))


def _place(points: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move points of divided cells into the part they belong to; ``parent`` keeps the cell they come from."""
    told = points.join(cuts.withColumnRenamed("cell", "divided"), F.col("cell") == F.col("divided"), "left")
    part = F.size(F.filter("bounds", lambda b: b < F.get("at", F.col("axis"))))
    cell = F.when(F.col("bounds").isNull(), F.col("cell")).otherwise(F.concat_ws(".", "cell", part))
    return told.withColumn("parent", F.col("cell")).withColumn("cell", cell).drop("divided", "axis", "bounds")


def bounded_cells(points: DataFrame, dims: int, cell_points: int = CELL_POINTS) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame]]]:
    """``points`` (with their coordinates in the array ``at``) with the ``cell`` of each, and the levels of cells.

    A level has the cuts that lead to it (``cell``, ``axis``, ``bounds``) and its cells
    (``parent``, ``cell``, ``n``, the box ``low`` to ``high`` of its points, and whether the
    next level has it ``divided``); a cell that isn't divided is its own parent there. Only
    equal points stay together in larger cells.
    """
    placed, levels = stored(points.withColumn("cell", F.lit(ROOT)).withColumn("parent", F.lit(ROOT)), "cells"), []
    cuts = None
    while True:
        edge = lambda of: F.array(*(of(F.get("at", F.lit(i))) for i in range(dims)))
        widths = F.zip_with("high", "low", lambda b, a: b - a)
        cells = placed.groupBy("parent", "cell").agg(F.count("*").alias("n"), edge(F.min).alias("low"), edge(F.max).alias("high"))
        cells = stored(cells.withColumn("divided", (F.col("n") > cell_points) & (F.array_max(widths) > 0)), "cells")
        levels.append((cuts, cells))
        full = cells.where("divided").select(F.col("cell").alias("full"), "low", "high", (F.array_position(widths, F.array_max(widths)) - 1).cast("int").alias("axis"))
        if not full.head(1):
            return placed, levels
        along = placed.join(full, F.col("cell") == F.col("full")).withColumn("x", F.get("at", F.col("axis")))
        shares = F.array(*(F.lit(i / CUTS) for i in range(1, CUTS)))
        found = along.groupBy("cell", "axis").agg(F.percentile_approx("x", shares, 1000).alias("bounds"), F.min("x").alias("a"), F.max("x").alias("b"))
        # Each part must get points: no bound at the upper end, and at least one below it.
        below, middle = F.array_distinct(F.filter("bounds", lambda x: x < F.col("b"))), F.col("a") / 2 + F.col("b") / 2
        bounds = F.when(F.size(below) > 0, below).otherwise(F.array(F.when(middle < F.col("b"), middle).otherwise(F.col("a"))))
        cuts = stored(found.select("cell", "axis", bounds.alias("bounds")), "cells")
        placed = stored(_place(placed, cuts), "cells")


def _reached(asked: DataFrame, levels: list[tuple[DataFrame, DataFrame]], dims: int, beyond: Column, within: Column) -> DataFrame:
    """The rows of ``asked`` with each undivided ``cell`` whose box is farther than ``beyond``, but ``within`` reach.

    Each level is stored by itself: joined in one stage, their conditions grow too large
    to be compiled. Its rows are dealt out anew, because a few crowded places may be what
    most queries reach. Only divided cells go on to the next level.
    """
    tasks, columns = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")), asked.columns
    above, found = asked.withColumn("cell", F.lit(ROOT)), None
    for _, cells in levels[1:] or levels:
        boxes = cells.select("parent", F.col("cell").alias("box"), "low", "high", "divided")
        near = _box_distance(F.col("at"), F.col("low"), F.col("high"), dims)
        close = above.join(boxes, F.col("cell") == F.col("parent")).withColumn("near", near).where((F.col("near") <= within) & (F.col("divided") | (F.col("near") > beyond)))
        close = stored(close.select(*columns, F.col("box").alias("cell"), "divided").repartition(tasks, columns[0], "cell"), "neighbours")
        ends, above = close.where("not divided").drop("divided"), close.where("divided").drop("divided")
        found = ends if found is None else found.unionByName(ends)
    return found


def knn(queries: DataFrame, refs: DataFrame, key: str, dims: Sequence[str], k: int, exclude_self: bool = False, extra: Sequence[str] = (), cell_points: int = CELL_POINTS) -> DataFrame:
    """The ``k`` nearest references of every query (Euclidean over ``dims``), ties by smaller key.

    Returns ``q_<key>, r_<key>, dist, rank`` plus ``r_<extra>`` columns; fewer than
    ``k`` rows a query only where there are fewer references. ``key`` must be unique
    and no coordinate null.
    """
    n, least = len(dims), k + exclude_self
    at = F.array(*(F.col(d).cast("double") for d in dims)).alias("at")
    # References at one place tie, and ties go to smaller keys, so no more than these count.
    few = top_k_per_group(refs.select(F.col(key).alias(f"r_{key}"), at, *(F.col(e).alias(f"r_{e}") for e in extra)), ["at"], [F.col(f"r_{key}")], least)
    placed, levels = bounded_cells(few, n, cell_points)
    apart = lambda a, b: F.sqrt(sum((F.get(a, F.lit(i)) - F.get(b, F.lit(i))) ** 2 for i in range(n)))

    # A query's neighbours are no farther than the end of any of its cells that has enough points.
    asked = queries.select(F.col(key).alias(f"q_{key}"), at).withColumn("cell", F.lit(ROOT)).withColumn("reach", F.lit(float("inf")))
    for cuts, cells in levels:
        asked = asked if cuts is None else _place(asked, cuts).drop("parent")
        boxes = cells.select(F.col("cell").alias("box"), "n", "low", "high")
        end = F.when(F.col("n") >= least, _box_distance(F.col("at"), F.col("low"), F.col("high"), n, farthest=True))
        asked = asked.join(boxes, F.col("cell") == F.col("box")).withColumn("reach", F.least("reach", end)).drop("box", "n", "low", "high")
    points = placed.groupBy(F.col("cell").alias("own")).agg(F.collect_list("at").alias("points"))
    # With a query among the references, its own distance of 0 is one of the first k + 1.
    nearest = F.get(F.array_sort(F.transform("points", lambda p: apart(p, F.col("at")))), F.lit(least - 1))
    asked = asked.join(points, F.col("cell") == F.col("own")).select(f"q_{key}", "at", (F.least("reach", nearest) * (1 + 1e-9)).alias("reach"))

    asked = stored(asked, "neighbours")
    there = placed.withColumnRenamed("at", "there").withColumnRenamed("cell", "box").drop("parent")
    order = Window.partitionBy(f"q_{key}").orderBy("dist", f"r_{key}")
    columns = [f"q_{key}", f"r_{key}", "dist", *(f"r_{e}" for e in extra)]

    def nearest_in(cells: DataFrame) -> DataFrame:
        pairs = cells.join(there, F.col("cell") == F.col("box")).withColumn("dist", apart(F.col("at"), F.col("there"))).where(F.col("dist") <= F.col("reach"))
        return best(pairs.where(F.col(f"q_{key}") != F.col(f"r_{key}")) if exclude_self else pairs)

    def best(pairs: DataFrame) -> DataFrame:
        return pairs.select(*columns).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # The closer cells mostly have the neighbours; what they have rules out most others.
    close = F.col("reach") / 3
    closer = stored(nearest_in(_reached(asked, levels, n, F.lit(-1.0), close)), "neighbours")
    limits = closer.where(F.col("rank") == k).select(F.col(f"q_{key}").alias("of"), (F.col("dist") * (1 + 1e-9)).alias("limit"))
    limited = asked.withColumn("seen", close).join(limits, F.col(f"q_{key}") == F.col("of"), "left").withColumn("reach", F.least("reach", "limit")).drop("of", "limit")
    farther = nearest_in(_reached(limited.where("reach > seen"), levels, n, F.col("seen"), F.col("reach")))
    return best(closer.unionByName(farther)).select(f"q_{key}", f"r_{key}", "dist", "rank", *(f"r_{e}" for e in extra))
