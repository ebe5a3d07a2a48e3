"""Clustering and cluster evaluation.

Agreement scores work from the contingency table (one row per pair of
labels that co-occur), never from pairs of rows.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.session import cut_lineage, stored

_LOG_FACT_TABLE = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 4097, dtype=np.float64)))])


def log_factorial(n: np.ndarray) -> np.ndarray:
    """ln(n!) for non-negative integers: a table below 4097, Stirling's series above."""
    n = np.asarray(n, dtype=np.float64)
    out = np.empty_like(n)
    small = n < 4097
    out[small] = _LOG_FACT_TABLE[n[small].astype(np.int64)]
    x = n[~small]
    out[~small] = x * np.log(x) - x + 0.5 * np.log(2 * np.pi * x) + 1 / (12 * x) - 1 / (360 * x**3)
    return out


def _expected_mi_rows(col_sizes: list[int], total: int):
    """Per row-label contribution to the expected mutual information under the hypergeometric model."""
    b = np.asarray(col_sizes, dtype=np.float64)
    N = float(total)
    lfN = log_factorial(np.array([N]))[0]
    lf_b = log_factorial(b)
    lf_Nb = log_factorial(N - b)

    def run(batches):
        for pdf in batches:
            out = []
            for a in pdf["a"].to_numpy(dtype=np.float64):
                s = 0.0
                lf_a = log_factorial(np.array([a]))[0]
                lf_Na = log_factorial(np.array([N - a]))[0]
                for j, bj in enumerate(b):
                    lo = max(1.0, a + bj - N)
                    hi = min(a, bj)
                    if hi < lo:
                        continue
                    n = np.arange(lo, hi + 1, dtype=np.float64)
                    log_p = (
                        lf_a + lf_b[j] + lf_Na + lf_Nb[j]
                        - lfN - log_factorial(n) - log_factorial(a - n) - log_factorial(bj - n) - log_factorial(N - a - bj + n)
                    )
                    s += float(np.sum(n / N * np.log(N * n / (a * bj)) * np.exp(log_p)))
                out.append(s)
            yield pd.DataFrame({"emi": out})

    return run


def cluster_agreement(df: DataFrame, truth: str, cluster: str, max_clusters: int = 100000) -> DataFrame:
    """Adjusted Rand index, adjusted mutual information (arithmetic mean, natural log),
    homogeneity, completeness and V-measure of two labelings.

    The contingency table and its margins are grouped aggregations. The
    expected mutual information needs every (truth, cluster) size pair;
    the cluster sizes (one number per cluster, checked against
    ``max_clusters``) are shipped to the tasks and the truth sizes stay
    distributed, so the work is spread over truth labels.
    """
    cont = df.groupBy(truth, cluster).agg(F.count(F.lit(1)).alias("nij")).cache()
    a = cont.groupBy(truth).agg(F.sum("nij").alias("a"))
    b = cont.groupBy(cluster).agg(F.sum("nij").alias("b"))
    n_clusters = b.count()
    if n_clusters > max_clusters:
        raise ValueError(f"{n_clusters} clusters exceed the limit of {max_clusters}")
    col_sizes = [int(r["b"]) for r in b.collect()]
    total = int(sum(col_sizes))

    def comb2(c):
        return c * (c - 1) / 2

    s_ij = cont.select(F.sum(comb2(F.col("nij").cast("double")))).first()[0] or 0.0
    s_a = a.select(F.sum(comb2(F.col("a").cast("double")))).first()[0] or 0.0
    s_b = float(sum(comb2(x) for x in col_sizes))
    N = float(total)

    def entropy_of(sizes_df: DataFrame, c: str) -> float:
        v = sizes_df.select(F.sum(-(F.col(c) / N) * F.log(F.col(c) / N))).first()[0]
        return float(v or 0.0)

    h_truth = entropy_of(a, "a")
    h_cluster = float(-sum((x / N) * math.log(x / N) for x in col_sizes if x > 0))
    mi_rows = cont.join(a, truth).join(b, cluster)
    mi = mi_rows.select(F.sum(F.col("nij") / N * F.log(N * F.col("nij") / (F.col("a") * F.col("b"))))).first()[0] or 0.0
    emi = a.select("a").mapInPandas(_expected_mi_rows(col_sizes, total), "emi double").select(F.sum("emi")).first()[0] or 0.0
    cont.unpersist()

    expected = s_a * s_b / comb2(N) if N > 1 else 0.0
    max_index = (s_a + s_b) / 2
    ari = 1.0 if max_index == expected else (s_ij - expected) / (max_index - expected)
    mean_h = (h_truth + h_cluster) / 2
    denom = mean_h - emi
    ami = 1.0 if abs(denom) < 1e-15 and abs(mi - emi) < 1e-15 else (mi - emi) / denom
    homogeneity = 1.0 if h_truth == 0 else mi / h_truth
    completeness = 1.0 if h_cluster == 0 else mi / h_cluster
    v = 0.0 if homogeneity + completeness == 0 else 2 * homogeneity * completeness / (homogeneity + completeness)
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in ("ari", "ami", "homogeneity", "completeness", "v_measure")])
    return df.sparkSession.createDataFrame([(float(ari), float(ami), float(homogeneity), float(completeness), float(v))], schema)


def _smallest_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``label`` of each node, the smallest ``id`` that it reaches over ``links`` (``a``, ``b``, in both directions).

    Nodes take the smallest label among their neighbours and then that label's own, so
    the way covered grows with each round. Rounds are stored, not checkpointed: a
    checkpoint keeps the optimizer's estimate of its size, here a product of all earlier ones.
    """
    labels = stored(nodes.select("id", F.col("id").alias("label")), "dbscan")
    while True:
        best = links.join(labels.select(F.col("id").alias("b"), "label").hint("merge"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("best"))
        step = labels.join(best.hint("merge"), "id", "left").select("id", F.col("label").alias("old"), F.least("label", "best").alias("label"))
        own = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        moved = stored(step.join(own.hint("merge"), "label").select("id", "old", F.least("label", "further").alias("label")), "dbscan")
        labels = moved.select("id", "label")
        if not moved.where("label < old").head(1):
            return labels


def _crowded_links(sites: DataFrame, n: int, side: float, eps: float, around: Column) -> DataFrame:
    """Pairs ``a``, ``b`` of cells in which all sites are core and two sites lie within ``eps``.

    The boxes around both cells' sites decide most pairs: linked if even their farthest
    ends are close enough, apart if not even the nearest are. The others are looked at
    again in quarters, down to single sites, so crowded cells are never compared site
    by site.
    """
    corner = lambda of: F.array(*(of(F.get("at", F.lit(i))) for i in range(n)))

    def boxes(level: int, name: str) -> DataFrame:
        part = F.transform("at", lambda x: F.floor(x / (side / 4**level)))
        above = F.transform("at", lambda x: F.floor(x / (side / 4 ** max(level - 1, 0))))
        grouped = sites.groupBy("node", above.alias("above"), part.alias("part")).agg(corner(F.min).alias("low"), corner(F.max).alias("high"))
        return grouped.select(*(F.col(c).alias(f"{name}_{c}") for c in grouped.columns))

    def distance(far: bool) -> Column:
        sides = []
        for i in range(n):
            low, high, other_low, other_high = (F.get(c, F.lit(i)) for c in ("a_low", "a_high", "b_low", "b_high"))
            sides.append(F.greatest(high - other_low, other_high - low) if far else F.greatest(low - other_high, other_low - high, F.lit(0.0)))
        return F.sqrt(sum(x * x for x in sides))

    first = boxes(0, "a").withColumn("b_part", F.explode(around(F.col("a_part"))))
    pairs, found, level = first.join(boxes(0, "b").hint("merge"), "b_part").where("a_node < b_node"), None, 0
    while True:
        judged = stored(pairs.withColumn("near", distance(False)).withColumn("far", distance(True)).where(F.col("near") <= eps).select("a_node", "b_node", "a_part", "b_part", "far"), "dbscan")
        linked = judged.where(F.col("far") <= eps).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()
        found = linked if found is None else found.unionByName(linked)
        unsure = judged.join(linked.hint("merge"), (F.col("a_node") == F.col("a")) & (F.col("b_node") == F.col("b")), "left_anti").select("a_node", "b_node", F.col("a_part").alias("a_above"), F.col("b_part").alias("b_above"))
        if not unsure.head(1):
            return found
        level += 1
        pairs = unsure.join(boxes(level, "a").hint("merge"), ["a_node", "a_above"]).join(boxes(level, "b").hint("merge"), ["b_node", "b_above"])


def dbscan(points: DataFrame, key: str, dims: list[str], eps: float, min_samples: int) -> DataFrame:
    """Density clusters (Ester et al., 1996) with core, border and noise points.

    Rows at one place are a single site that counts as often as it occurs. Space is cut
    into cells so small that all sites of one lie within ``eps`` of each other. A cell
    with ``min_samples`` rows is crowded: its sites are all core, without a look at any
    pair. Only sites of the other cells, fewer than ``min_samples`` a cell, are joined
    with the sites around them, so pairs grow in line with the rows. Core sites of a
    cell share a cluster, and clusters are the connected cells. A cluster's id is its
    smallest core key; a site near a core one is border and takes the smallest id
    among them; the rest are noise with cluster -1.

    Both sides of each join grow with the rows, and cells listed with those around them
    are many times what Spark expects, so all joins shuffle: a broadcast would pass
    through the driver whole.
    """
    n = len(dims)
    side, reach = eps / math.sqrt(n) * (1 - 1e-9), math.ceil(math.sqrt(n) + 1e-6)
    steps = F.array(*(F.array(*(F.lit(x).cast("long") for x in o)) for o in itertools.product(range(-reach, reach + 1), repeat=n)))
    around = lambda cell: F.transform(steps, lambda o: F.zip_with(cell, o, lambda x, y: x + y))

    at = F.array(*(F.col(c).cast("double") for c in dims))
    sites = points.groupBy(at.alias("at")).agg(F.min(F.col(key)).alias("site"), F.count("*").alias("n"))
    sites = stored(sites.withColumn("cell", F.transform("at", lambda x: F.floor(x / side))), "dbscan")
    full = sites.groupBy(F.col("cell").alias("full")).agg(F.sum("n").alias("rows"), F.min("site").alias("node")).where(F.col("rows") >= min_samples)
    placed = stored(sites.join(full.hint("merge"), F.col("cell") == F.col("full"), "left").drop("full", "rows"), "dbscan")
    crowded, loose = placed.where("node IS NOT NULL"), placed.where("node IS NULL")

    others = placed.select(F.col("cell").alias("around"), F.col("at").alias("there"), F.col("site").alias("other"), F.col("n").alias("weight"), F.col("node").alias("other_node"))
    asked = loose.select("site", "at", F.col("cell").alias("own"), F.explode(around(F.col("cell"))).alias("around"))
    apart = F.sqrt(sum((F.get("at", F.lit(i)) - F.get("there", F.lit(i))) ** 2 for i in range(n)))
    near = stored(asked.join(others.hint("merge"), "around").where(apart <= eps).select("site", "own", "other", "weight", "other_node"), "dbscan")

    cores = near.groupBy("site", "own").agg(F.sum("weight").alias("rows")).where(F.col("rows") >= min_samples)
    named = cores.groupBy("own").agg(F.min("site").alias("node"))
    cores = stored(cores.join(named.hint("merge"), "own").select(F.col("site").alias("core"), F.col("node").alias("core_node")), "dbscan")
    # Each neighbour that is core, with its cell's node.
    beside = near.join(cores.hint("merge"), F.col("other") == F.col("core"), "left").select("site", F.coalesce("other_node", "core_node").alias("b")).where("b IS NOT NULL")
    links = beside.join(cores.hint("merge"), F.col("site") == F.col("core")).select(F.col("core_node").alias("a"), "b").where("a <> b")
    links = links.unionByName(_crowded_links(crowded, n, side, eps, around))
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "dbscan")
    members = crowded.select("site", "node").unionByName(cores.select(F.col("core").alias("site"), F.col("core_node").alias("node")))
    labels = _smallest_labels(members.select(F.col("node").alias("id")).distinct(), links)

    kinds = members.join(labels.hint("merge"), F.col("node") == F.col("id")).select("site", "label")
    border = beside.join(labels.hint("merge"), F.col("b") == F.col("id")).groupBy("site").agg(F.min("label").alias("border"))
    result = sites.select("site", F.col("at").alias("place")).join(kinds.hint("merge"), "site", "left").join(border.hint("merge"), "site", "left").select(
        "place",
        F.coalesce("label", "border", F.lit(-1)).cast("long").alias("cluster"),
        F.when(F.col("label").isNotNull(), "core").when(F.col("border").isNotNull(), "border").otherwise("noise").alias("kind"),
    )
    return points.select(F.col(key), at.alias("at")).join(result.hint("merge"), F.col("at") == F.col("place")).select(key, "cluster", "kind")


def _distance_sums(batches):
    """Summed distances of each site in ``points`` to all rows of the cluster whose ``cells`` it meets."""
    for batch in batches:
        for row in batch.to_pylist():
            x, y = (np.array([p["x"] for p in row[of]], np.float64) for of in ("points", "cells"))
            spread, weight = (np.array([c[of] for c in row["cells"]], np.float64) for of in ("spread", "n"))
            sums = np.empty(len(x))
            for at in range(0, len(x), 128):
                squares = sum((x[at : at + 128, k, None] - y[:, k]) ** 2 for k in range(x.shape[1]))
                sums[at : at + 128] = np.sqrt(squares + spread) @ weight
            sites = pa.array([p["site"] for p in row["points"]], pa.int64())
            yield pa.RecordBatch.from_pydict({"site": sites, "other_no": pa.array([row["other_no"]] * len(x), pa.int64()), "total": sums})


def silhouette(points: DataFrame, dims: list[str], cluster: str, block_sites: int = 4096, exact_sites: int = 4096, fineness: int = 16) -> DataFrame:
    """Mean silhouette of all points with Euclidean (not squared) distances; singletons score 0.

    Equal coordinates of a cluster are one site that counts as often as it occurs.
    Every site is scored, against clusters of up to ``exact_sites`` sites exactly. Larger
    clusters are summed up in cells, a ``fineness``-th of the cluster's mean distance
    from its centre wide and wider in proportion farther out, each with its rows' number,
    mean and variance. Their number doesn't grow with the rows, so neither does the work
    for a site, and a mean distance is off by far less than a cell. A site only meets its
    own cluster and those that can be the nearest: a cluster's mean distance is at least
    that of its centre, and at most the root of its mean squared distance.
    """
    n = len(dims)
    each = lambda of: F.array(*(of(i) for i in range(n)))
    x, centre = (lambda i: F.get("x", F.lit(i))), (lambda i: F.get("centre", F.lit(i)))
    length = lambda of: F.sqrt(sum(of(i) * of(i) for i in range(n)))
    away = lambda i: x(i) - centre(i)

    sites = points.groupBy(F.col(cluster).alias("cluster"), *(F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(dims))).agg(F.count(F.lit(1)).alias("n"))
    sites = cut_lineage(sites.select("cluster", "n", F.array(*(f"x{k}" for k in range(n))).alias("x"), F.monotonically_increasing_id().alias("site")))
    average = lambda of: F.sum(F.col("n") * of) / F.sum("n")
    sizes = sites.groupBy("cluster").agg(F.sum("n").alias("size"), F.count("*").alias("sites"), each(lambda i: average(x(i))).alias("centre"))
    sizes = cut_lineage(sizes.withColumn("cluster_no", F.monotonically_increasing_id()))
    placed = sites.join(sizes, "cluster").withColumn("off", length(away))
    spreads = placed.groupBy("cluster_no").agg(average(F.col("off")).alias("usual"), average(F.col("off") ** 2).alias("variance"))
    spreads = cut_lineage(spreads.withColumn("usual", F.when(F.col("usual") > 0, F.col("usual")).otherwise(1.0)))

    # Cells get wider with each doubling of the distance from the centre.
    ring = F.when(F.col("off") > F.col("usual"), F.floor(F.log2(F.col("off") / F.col("usual")))).otherwise(0).cast("long")
    cell = lambda parts: F.array("ring", *(F.floor(away(i) / (F.col("usual") * F.pow(F.lit(2.0), "ring") / parts)) for i in range(n)))
    placed = stored(
        placed.join(spreads.drop("variance"), "cluster_no").withColumn("ring", ring).select(
            "site", "n", "x", "size", "cluster_no", "centre", cell(2).alias("area"), F.when(F.col("sites") > exact_sites, cell(fineness)).otherwise(F.array("site")).alias("cell")
        ),
        "silhouette",
    )
    alone = F.count("*") == 1
    square = sum(average(away(i) ** 2) - average(away(i)) ** 2 for i in range(n))
    cells = placed.groupBy("cluster_no", "cell").agg(
        F.sum("n").alias("n"),
        each(lambda i: F.when(alone, F.min(x(i))).otherwise(average(x(i)))).alias("x"),
        # Seen from afar, only the spread across the line of sight adds to the mean distance.
        F.when(alone, 0.0).otherwise(F.greatest(square, F.lit(0.0)) * (n - 1) / n).alias("spread"),
    )
    cells = cells.groupBy(F.col("cluster_no").alias("other_no")).agg(F.collect_list(F.struct("n", "x", "spread")).alias("cells"))

    # The sites of an area look for the clusters that can be nearest to any of them.
    others = sizes.join(spreads, "cluster_no").select(F.col("cluster_no").alias("other_no"), "centre", "variance")
    areas = placed.groupBy("cluster_no", "area").agg(each(lambda i: F.min(x(i))).alias("low"), each(lambda i: F.max(x(i))).alias("high"))
    low, high = (lambda i: F.get("low", F.lit(i))), (lambda i: F.get("high", F.lit(i)))
    areas = areas.select("cluster_no", "area", each(lambda i: (low(i) + high(i)) / 2).alias("x"), (length(lambda i: high(i) - low(i)) / 2).alias("radius"))
    met = areas.crossJoin(others).where("other_no <> cluster_no").withColumn("off", length(away))
    limits = met.groupBy("cluster_no", "area").agg(F.min(F.sqrt(F.col("off") ** 2 + F.col("variance")) + F.col("radius")).alias("limit"))
    able = met.join(limits, ["cluster_no", "area"]).where((F.col("off") - F.col("radius")) * (1 - 1e-9) <= F.col("limit")).select("cluster_no", "area", "other_no")
    asked = placed.join(able, ["cluster_no", "area"]).select("site", "x", "other_no").unionByName(placed.select("site", "x", F.col("cluster_no").alias("other_no")))
    blocks = max(1, math.ceil(sites.count() / block_sites))
    asked = asked.groupBy("other_no", F.pmod(F.xxhash64("site"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("site", "x")).alias("points"))
    sums = asked.join(cells, "other_no").select("points", "cells", "other_no").mapInArrow(_distance_sums, "site long, other_no long, total double")

    totals = sums.join(sizes.select(F.col("cluster_no").alias("other_no"), F.col("size").alias("other_size")), "other_no")
    own = F.col("other_no") == F.col("cluster_no")
    scored = totals.join(placed.select("site", "n", "size", "cluster_no"), "site").groupBy("site", "n", "size").agg(
        F.max(F.when(own & (F.col("size") > 1), F.col("total") / (F.col("size") - 1))).alias("a"),
        F.coalesce(F.min(F.when(~own, F.col("total") / F.col("other_size"))), F.lit(0.0)).alias("b"),
    )
    score = F.when((F.col("size") > 1) & (F.greatest("a", "b") > 0), (F.col("b") - F.col("a")) / F.greatest("a", "b")).otherwise(0.0)
    return scored.agg((F.sum(score * F.col("n")) / F.sum("n")).alias("silhouette"))
