"""Listing models checked against NumPy on the same whole tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import house_models as hm

FEATS = ["bedrooms", "bathrooms", "finishedsqft", "yearbuilt"]


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _houses(root):
    return pd.read_parquet(os.path.join(root, "houses.parquet"))


def _design(root):
    h = _houses(root).dropna(subset=["zestimate"] + FEATS)
    x = np.column_stack([np.ones(len(h))] + [h[c].to_numpy() for c in FEATS])
    return h, x, h["zestimate"].to_numpy()


def test_ols_coefficients(spark, root):
    _, x, y = _design(root)
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in hm.house_value_regression(spark, root).collect()}
    np.testing.assert_allclose([got[t] for t in ["intercept"] + FEATS], want, rtol=1e-6, atol=1e-6)


def test_ridge_matches_closed_form(spark, root):
    _, x, y = _design(root)
    z = (x[:, 1:] - x[:, 1:].mean(0)) / x[:, 1:].std(0)
    w = np.linalg.solve(z.T @ z + np.eye(4), z.T @ (y - y.mean()))
    got = {r["term"]: r["coefficient"] for r in hm.ridge_regression(spark, root).collect()}
    np.testing.assert_allclose([got[t] for t in FEATS], w, rtol=1e-6)
    assert got["intercept"] == pytest.approx(y.mean())


def test_lasso_path_kkt(spark, root):
    _, x, y = _design(root)
    z = (x[:, 1:] - x[:, 1:].mean(0)) / x[:, 1:].std(0)
    yc = y - y.mean()
    n = len(y)
    rows = hm.lasso_path(spark, root).toPandas()
    assert rows["step"].nunique() == 100
    first = rows[rows.step == 1]
    assert (first.coefficient == 0).all()
    for step in (10, 50, 100):
        part = rows[rows.step == step].set_index("feature").loc[FEATS]
        w = part.coefficient.to_numpy()
        alpha = part.alpha.iloc[0]
        grad = z.T @ (yc - z @ w) / n
        for j in range(4):
            if w[j] != 0:
                assert grad[j] == pytest.approx(alpha * np.sign(w[j]), rel=1e-5, abs=1e-6 * alpha)
            else:
                assert abs(grad[j]) <= alpha * (1 + 1e-6)


def test_coefficient_significance_standard_errors(spark, root):
    _, x, y = _design(root)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    res = y - x @ beta
    sigma2 = res @ res / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    got = hm.coefficient_significance(spark, root).toPandas().set_index("term").loc[["intercept"] + FEATS]
    np.testing.assert_allclose(got.std_error, se, rtol=1e-6)
    assert ((got.p_value >= 0) & (got.p_value <= 1)).all()


def test_p_values_of_a_known_line(spark):
    from lodestar.models.linear import ols_inference

    # The two-sided tail of Student's t with 2 degrees of freedom is 1 - t / sqrt(2 + t^2).
    rows = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 5.0)], "x double, y double")
    (_, _, _, _, _), (_, slope, _, t, p) = ols_inference(rows, ["x"], "y")
    assert slope == pytest.approx(1.1) and p == pytest.approx(1 - t / np.sqrt(2 + t * t))


def test_gradient_regression_batch_rule(spark, root):
    h = _houses(root).dropna(subset=["zestimate", "finishedsqft", "bedrooms"])
    x = np.column_stack([np.ones(len(h)), h.finishedsqft / 1000, h.bedrooms])
    y = h.zestimate.to_numpy() / 1e6
    w = np.zeros(3)
    for _ in range(50):
        w = w - 0.05 * x.T @ (x @ w - y) / len(y)
    last = hm.gradient_regression(spark, root).orderBy("epoch").toPandas().iloc[-1]
    np.testing.assert_allclose([last.w0, last.w1, last.w2], w, rtol=1e-9)
    assert last.cost == pytest.approx(((x @ w - y) ** 2).sum() / (2 * len(y)))


def test_principal_components(spark, root):
    cols = ["bedrooms", "bathrooms", "finishedsqft", "totalrooms"]
    h = _houses(root).dropna(subset=cols)
    z = (h[cols] - h[cols].mean()) / h[cols].std(ddof=0)
    vals, vecs = np.linalg.eigh(np.cov(z.T.to_numpy()))
    vecs = vecs[:, np.argsort(vals)[::-1]]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    want = pd.DataFrame(z.to_numpy() @ vecs[:, :2], index=h.house_id, columns=["pc1", "pc2"])
    got = hm.principal_components(spark, root).toPandas().set_index("house_id").loc[want.index]
    np.testing.assert_allclose(got.to_numpy(), want.to_numpy(), rtol=1e-6, atol=1e-9)


def test_impute_low_rank_keeps_known_cells(spark, root):
    cols = hm.LOW_RANK_COLUMNS
    h = _houses(root).set_index("house_id")[cols]
    x = h.fillna(h.mean()).to_numpy()
    miss = h.isna().to_numpy()
    for _ in range(10):
        vals, vecs = np.linalg.eigh(x.T @ x)
        v = vecs[:, np.argsort(vals)[::-1][:3]]
        x = np.where(miss, x @ v @ v.T, x)
    got = hm.impute_low_rank(spark, root).toPandas().set_index("house_id").loc[h.index, cols]
    np.testing.assert_allclose(got.to_numpy(), x, rtol=1e-6)


def test_holdout_scores_shape(spark, small):
    out = hm.holdout_scores(spark, small).toPandas()
    assert len(out) == 10 and set(out.feature_set) == {"base", "full"}
    assert (out.n_train > out.n_test).all()
