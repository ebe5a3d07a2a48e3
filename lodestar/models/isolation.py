"""Isolation forest (Liu, Ting and Zhou, 2008) grown and applied as Spark jobs.

Each tree is grown on its own sample of ``sample_size`` rows. Rows are
assigned to trees by a hash of (key, tree), the ``sample_size`` smallest
hashes per tree are kept with a bucketed ranking, and every tree is grown
inside ``applyInPandas`` on its own bounded group. The grown trees (a few
hundred nodes each) are collected and broadcast, and all rows are scored
in ``mapInPandas`` with vectorised NumPy traversal, one Arrow batch at a
time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.windows import bucketed_row_number


def average_path(n: float) -> float:
    """Mean unsuccessful-search path length c(n) of a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(points: np.ndarray, rng: np.random.Generator, limit: int):
    """Tree as parallel arrays: feature, split, left, right, size (leaf when feature = -1)."""
    feat, split, left, right, size = [], [], [], [], []

    def node(idx: np.ndarray, depth: int) -> int:
        me = len(feat)
        feat.append(-1)
        split.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(idx))
        if depth >= limit or len(idx) <= 1:
            return me
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        s = float(rng.uniform(lo[f], hi[f]))
        feat[me], split[me] = f, s
        go_left = sub[:, f] < s
        left[me] = node(idx[go_left], depth + 1)
        right[me] = node(idx[~go_left], depth + 1)
        return me

    node(np.arange(len(points)), 0)
    return np.array(feat), np.array(split), np.array(left), np.array(right), np.array(size)


def _path_lengths(x: np.ndarray, tree) -> np.ndarray:
    feat, split, left, right, size = tree
    cur = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[cur] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        f = feat[cur[idx]]
        go_left = x[idx, f] < split[cur[idx]]
        cur[idx] = np.where(go_left, left[cur[idx]], right[cur[idx]])
        depth[idx] += 1
        active = feat[cur] >= 0
    leaf_sizes = size[cur]
    return depth + np.array([average_path(s) for s in leaf_sizes])


def isolation_forest_scores(
    df: DataFrame, key: str, features: Sequence[str], trees: int = 100, sample_size: int = 100, seed: int = 42, threshold: float = 0.5
) -> DataFrame:
    """Anomaly score 2^(-E[h(x)] / c(sample_size)) per row and label -1 (outlier) above ``threshold``."""
    features = list(features)
    pick = df.select(F.col(key), *features)
    n = pick.count()
    # Each hash round splits [0, 1) into bands of about twice the sample
    # size; a row joins the tree of the band its hash falls in. Large tables
    # need one round (one hash per row); small ones repeat with new hashes
    # until every tree has a band.
    band = min(1.0, 2.0 * sample_size / max(n, 1))
    per_round = max(1, int(1.0 / band))
    rounds = int(math.ceil(trees / per_round))
    expanded = pick.select("*", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("__r"))
    u = F.pmod(F.xxhash64(F.col(key), F.col("__r"), F.lit(seed)), F.lit(1 << 40)).cast("double") / float(1 << 40)
    expanded = expanded.withColumn("__u", u).withColumn("tree", (F.col("__r") * per_round + F.floor(F.col("__u") / band)).cast("int"))
    candidates = expanded.filter((F.floor(F.col("__u") / band) < per_round) & (F.col("tree") < trees))
    ranked = bucketed_row_number(candidates, ["tree"], "__u", 0.0, 1.0, buckets=16)
    samples = ranked.filter(F.col("pos") < sample_size).select("tree", *features)
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed * 100003 + t)
        tree = _grow(pdf[features].to_numpy(dtype=np.float64), rng, limit)
        return pd.DataFrame(
            {"tree": [t], "feat": [tree[0].tolist()], "split": [tree[1].tolist()], "left": [tree[2].tolist()],
             "right": [tree[3].tolist()], "size": [tree[4].tolist()]}
        )

    schema = "tree int, feat array<long>, split array<double>, left array<long>, right array<long>, size array<long>"
    grown = samples.groupBy("tree").applyInPandas(grow, schema).collect()
    forest = [tuple(np.array(r[c]) for c in ("feat", "split", "left", "right", "size")) for r in grown]
    c_n = average_path(min(sample_size, n))
    bc = df.sparkSession.sparkContext.broadcast(forest)

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64)
            mean_path = np.mean([_path_lengths(x, t) for t in bc.value], axis=0) if len(x) else np.zeros(0)
            s = np.power(2.0, -mean_path / c_n) if c_n > 0 else np.zeros(len(x))
            yield pd.DataFrame({key: pdf[key], "score": s, "label": np.where(s > threshold, -1, 1).astype(np.int32)})

    key_type = dict(pick.dtypes)[key]
    return pick.mapInPandas(score, f"{key} {key_type}, score double, label int")
