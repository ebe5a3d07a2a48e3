"""Valuation jobs against NumPy over the same whole tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from lodestar.models import linear as lin
from lodestar.plans import valuation as va


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def design(root: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    h = pd.read_parquet(os.path.join(root, "houses.parquet")).dropna(subset=["zestimate", *va.FEATURES])
    h = h[(h.zestimate > 0) & (h.finishedsqft > 0)]
    x = h[va.FEATURES].assign(finishedsqft=np.log(h.finishedsqft))
    return h, ((x - x.mean()) / x.std(ddof=0)).to_numpy(), np.log(h.zestimate.to_numpy())


def test_elastic_net_is_the_minimum(spark, root):
    _, z, y = design(root)
    found = {r["term"]: r["coefficient"] for r in va.elastic_net_valuation(spark, root).collect()}
    w = np.array([found[c] for c in va.FEATURES])
    assert found["intercept"] == pytest.approx(y.mean())
    slope = z.T @ (z @ w + y.mean() - y) / len(y) + 0.005 * w
    assert all(abs(s) <= 0.005 + 1e-9 if c == 0 else s == pytest.approx(-0.005 * np.sign(c), abs=1e-9) for s, c in zip(slope, w))


def test_strong_penalties_remove_coefficients():
    gram, moment = np.array([[1.0, 0.9], [0.9, 1.0]]), np.array([1.0, 0.2])
    assert lin.coordinate_descent(gram, moment, np.zeros(2), 1.5, 0.1).tolist() == [0.0, 0.0]
    w = lin.coordinate_descent(gram, moment, np.zeros(2), 0.3, 0.5)
    assert w[1] == 0.0 and w[0] == pytest.approx(0.7 / 1.5)
    with pytest.raises(ArithmeticError):
        lin.coordinate_descent(gram, moment, np.zeros(2), 0.0, max_iter=2)


def test_minibatch_epochs(spark, root):
    h, z, y = design(root)
    x, w = np.column_stack([np.ones(len(z)), z]), np.zeros(5)
    got = va.minibatch_regression(spark, root).orderBy("epoch").collect()
    for epoch in range(20):
        for b in range(20):
            part = (h.house_id % 20 == b).to_numpy()
            if part.any():
                w = w - 0.05 * x[part].T @ (x[part] @ w - y[part]) / part.sum()
        assert got[epoch]["epoch"] == epoch + 1
        assert list(got[epoch])[1:] == pytest.approx([((x @ w - y) ** 2).sum() / (2 * len(y)), *w], rel=1e-8, abs=1e-10)


def test_stacked_valuation_beats_the_mean(spark, medium):
    h, _, y = design(medium)
    truth = pd.Series(y, index=h.house_id)
    got = va.stacked_valuation(spark, medium).toPandas().set_index("house_id").prediction
    assert sorted(got.index) == sorted(h.house_id[h.house_id % 10 >= 7])
    error, test = np.log(got) - truth[got.index], truth[got.index]
    assert 1 - (error**2).sum() / ((test - test.mean()) ** 2).sum() >= 0.4
    weights = {r["model"]: r["weight"] for r in va.stacked_valuation_weights(spark, medium).collect()}
    assert list(weights) == va.BASE_MODELS and weights["neighbors"] > 0


def test_base_models_never_see_the_listing(spark, small):
    # Made-up label: one training listing is worth far more than its features say.
    rows = va.log_valuations(spark, small, va.TRAINING)
    odd_one = rows.where(va.TRAINING).first()["house_id"]
    changed = rows.selectExpr("house_id", f"if(house_id = {odd_one}, y + 100, y) as y", *va.FEATURES)
    before, after = (va.base_predictions(r).where(f"house_id = {odd_one}").first() for r in (rows, changed))
    assert [after[c] for c in va.BASE_MODELS] == pytest.approx([before[c] for c in va.BASE_MODELS])


def test_each_filling_builds_on_the_last(spark, root):
    h = pd.read_parquet(os.path.join(root, "houses.parquet"))

    def fit(rows: pd.DataFrame, target: str, by: list[str]) -> np.ndarray:
        known = rows.dropna(subset=[target, *by])
        x = np.column_stack([np.ones(len(known)), known[by]])
        size = np.abs(x).max(axis=0)
        return np.linalg.lstsq(x / size, known[target], rcond=None)[0] / size

    def fill(target: str, by: list[str], whole: bool) -> None:
        w = fit(h, target, by)
        predicted = w[0] + h[by] @ w[1:]
        h[target] = h[target].fillna(np.floor(predicted + 0.5) if whole else predicted)

    expected = []
    for step in ("none", "finishedsqft", "coordinates", "totalrooms"):
        if step == "finishedsqft":
            fill(step, ["bathrooms", "bedrooms", "lastsoldprice", "totalrooms"], False)
        if step == "coordinates":
            for c in ("latitude", "longitude"):
                h[c] = h[c].fillna(h.groupby("neighborhood")[c].transform("mean"))
        if step == "totalrooms":
            fill(step, ["bathrooms", "bedrooms", "lastsoldprice", "finishedsqft"], True)
        rows = h.dropna(subset=["zestimate", *va.SCORED])
        w, test = fit(rows[rows.house_id % 10 < 7], "zestimate", va.SCORED), rows[rows.house_id % 10 >= 7]
        error = test.zestimate - w[0] - test[va.SCORED] @ w[1:]
        expected.append((step, len(rows), pytest.approx(1 - (error**2).sum() / ((test.zestimate - test.zestimate.mean()) ** 2).sum(), abs=1e-6)))
    assert [tuple(r) for r in va.valuation_after_filling(spark, root).collect()] == expected
