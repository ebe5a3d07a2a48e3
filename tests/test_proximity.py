"""Neighbour jobs against brute-force NumPy over whole small tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from lodestar.models.neighbors import bounded_cells, knn
from lodestar.plans import proximity as px


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _points(root):
    h = pd.read_parquet(os.path.join(root, "houses.parquet")).dropna(subset=["latitude", "longitude"])
    return h.sort_values("house_id").reset_index(drop=True)


def _dist(h):
    x = h[["latitude", "longitude"]].to_numpy()
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))


def test_kth_neighbour_distance(spark, root):
    h = _points(root)
    d = _dist(h)
    np.fill_diagonal(d, np.inf)
    want = np.sort(d, axis=1)[:, 4]
    got = px.neighbor_outliers(spark, root).toPandas().set_index("house_id").loc[h.house_id, "kdist"].to_numpy()
    np.testing.assert_allclose(got, want, rtol=1e-12)


def test_dbscan_matches_brute_force(spark, root):
    h = _points(root)
    d = _dist(h)
    ids = h.house_id.to_numpy()
    near = d <= 0.002
    core = near.sum(axis=1) >= 10
    label = np.where(core, ids, -1).astype(np.int64)
    while True:
        new = label.copy()
        for i in np.flatnonzero(core):
            nb = np.flatnonzero(near[i] & core)
            new[i] = min(new[i], label[nb].min())
        if (new == label).all():
            break
        label = new
    out = []
    for i in range(len(ids)):
        if core[i]:
            out.append((label[i], "core"))
        else:
            nb = np.flatnonzero(near[i] & core)
            out.append((label[nb].min(), "border") if len(nb) else (-1, "noise"))
    got = px.dbscan_locations(spark, root).toPandas().set_index("house_id").loc[ids]
    assert list(got.cluster) == [o[0] for o in out]
    assert list(got.kind) == [o[1] for o in out]


def test_silhouette_close_to_exact(spark, root):
    h = _points(root).dropna(subset=["neighborhood"])
    d = _dist(h)
    lab = h.neighborhood.to_numpy()
    s = []
    for i in range(len(h)):
        same = lab == lab[i]
        if same.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    got = px.silhouette_neighborhoods(spark, root).first()["silhouette"]
    assert abs(got - np.mean(s)) <= 0.02


@pytest.mark.parametrize("block_sites", [1024, 100])
def test_silhouette_counts_every_point(spark, block_sites):
    from lodestar.models.clustering import silhouette

    # Large clusters with far outliers and a shared location, and a singleton.
    random = np.random.default_rng(3)
    x = np.concatenate([random.pareto(1.1, (700, 2)), random.pareto(1.1, (500, 2)) + 3, np.full((200, 2), 2.5), [[9.0, 9.0]]])
    lab = np.repeat([0, 1, 0, 2], [700, 500, 200, 1])
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    sums, sizes = np.stack([d[:, lab == c].sum(axis=1) for c in range(3)], axis=1), np.bincount(lab)
    rows, means = np.arange(len(x)), sums / sizes
    means[rows, lab] = np.inf
    a, b = sums[rows, lab] / np.maximum(sizes[lab] - 1, 1), means.min(axis=1)
    want = np.where(sizes[lab] > 1, (b - a) / np.maximum(a, b), 0).mean()
    points = spark.createDataFrame(pd.DataFrame({"x": x[:, 0], "y": x[:, 1], "c": lab}))
    assert abs(silhouette(points, ["x", "y"], "c", block_sites).first()[0] - want) < 1e-9


def test_silhouette_sums_up_large_clusters(spark, monkeypatch):
    from lodestar.models import clustering

    # Made-up clusters with far outliers; what tasks compute must not grow with the square of the rows.
    random = np.random.default_rng(5)
    x = np.concatenate([random.standard_t(2, (3000, 2)) + c for c in ([0, 0], [4, 1], [40, 40])])
    lab = np.repeat([0, 1, 2], 3000)
    means = np.stack([np.sqrt(((x[:, None] - x[lab == c][None]) ** 2).sum(axis=2)).mean(axis=1) for c in range(3)], axis=1)
    rows = np.arange(len(x))
    a = means[rows, lab] * 3000 / 2999
    means[rows, lab] = np.inf
    b = means.min(axis=1)
    want = ((b - a) / np.maximum(a, b)).mean()
    points = spark.createDataFrame(pd.DataFrame({"x": x[:, 0], "y": x[:, 1], "c": lab}))
    compared, sums = spark.sparkContext.accumulator(0), clustering._distance_sums

    def counted(batches):
        def seen():
            for batch in batches:
                compared.add(sum(len(r["points"]) * len(r["cells"]) for r in batch.to_pylist()))
                yield batch

        return sums(seen())

    monkeypatch.setattr(clustering, "_distance_sums", counted)
    got = clustering.silhouette(points, ["x", "y"], "c", exact_sites=500).first()[0]
    assert abs(got - want) < 1e-3
    assert 0 < compared.value < len(x) ** 2 / 3


def test_knn_votes_match_brute_force(spark, medium):
    acc = pd.read_parquet(os.path.join(medium, "credit_accounts.parquet")).dropna(subset=px.KNN_FEATURES)
    train = acc[acc.id % 10 < 7]
    test = acc[acc.id % 10 >= 7]
    mu, sd = train[px.KNN_FEATURES].mean(), train[px.KNN_FEATURES].std(ddof=0)
    zt = ((train[px.KNN_FEATURES] - mu) / sd).to_numpy()
    zq = ((test[px.KNN_FEATURES] - mu) / sd).to_numpy()
    d = np.sqrt(((zq[:, None, :] - zt[None, :, :]) ** 2).sum(axis=2))
    tid = train.id.to_numpy()
    want = {}
    for i, qid in enumerate(test.id):
        order = np.lexsort((tid, d[i]))[:5]
        want[qid] = int(train[px.LABEL].to_numpy()[order].sum())
    got = {r["id"]: r["votes_1"] for r in px.default_nearest_neighbors(spark, medium).collect()}
    assert got == want


def test_comparable_listings_match_brute_force(spark, root):
    rows = pd.read_parquet(os.path.join(root, "houses.parquet")).dropna(subset=["zestimate", *px.COMPARED])
    train, test = rows[rows.house_id % 10 < 7], rows[rows.house_id % 10 >= 7]
    mean, deviation = train[px.COMPARED].mean(), train[px.COMPARED].std(ddof=0)
    a, b = (((part[px.COMPARED] - mean) / deviation).to_numpy() for part in (test, train))
    d = np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))
    got = px.comparable_valuation(spark, root).toPandas().set_index("house_id")
    assert len(got) == len(test)
    for i, house in enumerate(test.house_id):
        # Standardised values may differ in their last digit, and with them the order of ties.
        assert d[i][train.house_id == got.nearest_id[house]][0] == pytest.approx(d[i].min(), abs=1e-9)
        fifth = np.sort(d[i])[4]
        sure, tied = train.zestimate[d[i] < fifth - 1e-9], train.zestimate[abs(d[i] - fifth) <= 1e-9]
        rest = np.sort(tied)
        missing = 5 - len(sure)
        assert sure.sum() + rest[:missing].sum() - 1e-3 <= 5 * got.prediction[house] <= sure.sum() + rest[len(rest) - missing :].sum() + 1e-3


def _nearest(queries: np.ndarray, refs: np.ndarray, k: int, same: bool) -> list[list[int]]:
    d = np.sqrt(sum((queries[:, None, i] - refs[None, :, i]) ** 2 for i in range(refs.shape[1])))
    if same:
        np.fill_diagonal(d, np.inf)
    return [np.lexsort((np.arange(len(refs)), row))[: min(k, len(refs) - same)].tolist() for row in d]


@pytest.mark.parametrize("same", [False, True])
@pytest.mark.parametrize("kind", ["heavy", "ties", "line", "few"])
def test_neighbours_of_uneven_points(spark, kind, same):
    random = np.random.default_rng(7)
    points = {
        "heavy": np.concatenate([random.pareto(0.7, (700, 3)), [[1e9, 0, 0], [-1e9, 1, 1]]]),
        "ties": random.integers(0, 4, (600, 2)).astype(float),  # 16 places, some 40 points each
        "line": np.stack([np.where(np.arange(500) < 480, 3.0, -1.0), np.arange(500) % 97.0], axis=1),
        "few": random.normal(size=(3, 2)),
    }[kind]
    names = [f"x{i}" for i in range(points.shape[1])]
    frame = lambda x: spark.createDataFrame(pd.DataFrame(x, columns=names).assign(id=range(len(x))))
    queries = points if same else np.concatenate([points[::9] + 0.25, np.full((1, len(names)), -50.0)])
    found = knn(frame(queries), frame(points), "id", names, 5, exclude_self=same, cell_points=16).toPandas()
    got = found.sort_values(["q_id", "rank"]).groupby("q_id").r_id.apply(list)
    assert [got[i] for i in range(len(queries))] == _nearest(queries, points, 5, same)


def test_search_stores_few_cells_a_query(spark, monkeypatch):
    from lodestar.models import neighbors

    kept, store = [], neighbors.stored

    def counted(df, job):
        kept.append((job, (out := store(df, job)).count()))
        return out

    monkeypatch.setattr(neighbors, "stored", counted)
    x = np.random.default_rng(9).normal(size=(3000, 4))
    names = [f"x{i}" for i in range(4)]
    points = spark.createDataFrame(pd.DataFrame(x, columns=names).assign(id=range(len(x))))
    found = knn(points.where("id % 10 = 0"), points, "id", names, 5, cell_points=16).toPandas()
    got = found.sort_values(["q_id", "rank"]).groupby("q_id").r_id.apply(list)
    assert got.tolist() == _nearest(x[::10], x, 5, False)
    assert sum(n for job, n in kept if job == "neighbours") < 100 * len(x[::10])


def test_cells_stay_small_and_keep_all_points(spark):
    random = np.random.default_rng(8)
    x = np.concatenate([random.pareto(0.6, (3000, 2)), np.full((50, 2), 1.0)])
    points = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "id int, at array<double>")
    placed, levels = bounded_cells(points, 2, cell_points=40)
    cells = levels[-1][1].collect()
    assert placed.count() == 3050 == sum(c["n"] for c in cells)
    assert all(c["n"] <= 40 or c["low"] == c["high"] for c in cells)


def test_dbscan_hot_location(spark):
    from lodestar.models.clustering import dbscan

    # Made-up points: 400 rows at one location, a small chain next to it, and isolated points.
    rows = [(i, 0.0, 0.0) for i in range(400)]
    rows += [(1000 + i, 0.0015 * (i + 1), 0.0) for i in range(3)]
    rows += [(2000, 1.0, 1.0), (2001, 1.0015, 1.0)]
    pts = spark.createDataFrame(rows, "id long, x double, y double")
    got = {r["id"]: (r["cluster"], r["kind"]) for r in dbscan(pts, "id", ["x", "y"], 0.002, 10).collect()}
    assert got[0] == (0, "core") and got[399] == (0, "core")
    assert got[1000] == (0, "core") and got[1001] == (0, "border")
    assert got[1002] == (-1, "noise") and got[2000] == (-1, "noise")


def test_dbscan_sends_no_table_through_the_driver(spark):
    from lodestar.models.clustering import dbscan

    # Made-up points: a crowded line that goes on sparsely, and a point far off.
    x = [i / 100 for i in range(200)] + [2 + i / 10 for i in range(20)] + [9.0]
    points = spark.createDataFrame([(i, v, 0.0) for i, v in enumerate(x)], "id long, x double, y double")
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")
    try:
        got = [(r["cluster"], r["kind"]) for r in dbscan(points, "id", ["x", "y"], 0.35, 5).orderBy("id").collect()]
    finally:
        spark.conf.set(limit, before)
    assert got == [(0, "core")] * 219 + [(0, "border"), (-1, "noise")]


def test_labels_keep_their_true_size_over_many_rounds(spark):
    from lodestar.models.clustering import _smallest_labels

    nodes = spark.range(40)
    links = spark.createDataFrame([x for i in range(39) for x in ((i, i + 1), (i + 1, i))], "a long, b long")
    labels = _smallest_labels(nodes, links)
    assert sorted(map(tuple, labels.collect())) == [(i, 0) for i in range(40)]
    # The optimizer's estimate, in bytes: products of earlier estimates would have hundreds of digits.
    assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40


@pytest.mark.parametrize("dims", [1, 2, 3])
def test_crowded_cells_match_plain_search(spark, dims):
    from lodestar.models.clustering import dbscan

    # Two crowds whose nearest points are just within or just beyond the distance, a bridge, and scattered points.
    random = np.random.default_rng(dims)
    crowd = random.uniform(0, 1, (400, dims)) ** 2
    shifted = crowd[:200] * 0.6 + np.array([2.0] + [0.0] * (dims - 1))
    x = np.round(np.concatenate([crowd, shifted, random.uniform(-3, 5, (150, dims)), crowd[:30]]), 3)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    for eps in (0.3, 1.0, 1.0005):
        near = d <= eps
        core, label = near.sum(axis=1) >= 8, np.arange(len(x))
        while (new := np.where(near & core, label, len(x)).min(axis=1, initial=len(x), where=core[None] & near))[core].tolist() != label[core].tolist():
            label = np.where(core, new, label)
        reached = np.where(near & core[None], label[None], len(x)).min(axis=1)
        want = [(label[i], "core") if core[i] else (reached[i], "border") if reached[i] < len(x) else (-1, "noise") for i in range(len(x))]
        names = [f"x{i}" for i in range(dims)]
        points = spark.createDataFrame(pd.DataFrame(x, columns=names).assign(id=range(len(x))))
        got = {r["id"]: (r["cluster"], r["kind"]) for r in dbscan(points, "id", names, eps, 8).collect()}
        assert [got[i] for i in range(len(x))] == want


def test_kth_distance_hot_location(spark, tmp_path):
    # Made-up listings: 50 at one location, three nearby, nothing else.
    rows = [(i, 37.7, -122.4) for i in range(50)] + [(100, 37.701, -122.4), (101, 37.703, -122.4), (102, 37.7, -122.41)]
    import pandas as pd

    pd.DataFrame(rows, columns=["house_id", "latitude", "longitude"]).assign(z_address="x").to_parquet(tmp_path / "houses.parquet")
    got = {r["house_id"]: r["kdist"] for r in px.neighbor_outliers(spark, str(tmp_path)).collect()}
    assert got[0] == 0.0 and got[49] == 0.0
    assert got[100] == pytest.approx(0.001)
    assert got[101] == pytest.approx(0.003)
