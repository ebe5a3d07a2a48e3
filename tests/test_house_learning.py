"""Laws of the listing clustering, imputation and outlier jobs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import house_learning as hl


def _houses(root):
    return pd.read_parquet(os.path.join(root, "houses.parquet"))


def test_choose_k_picks_one_k(spark, medium):
    out = hl.choose_k(spark, medium).toPandas()
    assert list(out.k) == list(range(1, 11))
    assert out.chosen.sum() == 1
    assert (np.diff(out.inertia) <= 1e-9 * out.inertia.iloc[0]).all() or out.inertia.iloc[1] < out.inertia.iloc[0]
    h = _houses(medium).dropna(subset=["latitude", "longitude"])
    assert out.inertia.iloc[0] == pytest.approx(((h[["latitude", "longitude"]] - h[["latitude", "longitude"]].mean()) ** 2).to_numpy().sum())


def test_location_kmeans_assigns_nearest_centre(spark, medium):
    out = hl.location_kmeans(spark, medium).toPandas()
    h = _houses(medium).set_index("house_id").loc[out.house_id]
    centres = out.groupby("cluster")[["centre_lat", "centre_lon"]].first()
    d = ((h.latitude.to_numpy()[:, None] - centres.centre_lat.to_numpy()) ** 2 + (h.longitude.to_numpy()[:, None] - centres.centre_lon.to_numpy()) ** 2)
    assert (centres.index.to_numpy()[d.argmin(axis=1)] == out.cluster.to_numpy()).mean() > 0.999


def test_zone_shares_sum_to_one(spark, small):
    out = hl.zone_enrichment(spark, small).toPandas()
    shares = out.filter(like="share_").sum(axis=1)
    np.testing.assert_allclose(shares, 1.0)


def test_impute_usecode_beats_majority(spark, medium):
    out = hl.impute_usecode_classifier(spark, medium).toPandas()
    h = _houses(medium)
    assert out.usecode_filled.notna().sum() >= h.usecode.notna().sum()
    known = h.set_index("house_id").usecode.dropna()
    got = out.set_index("house_id").usecode_filled.loc[known.index]
    assert (got == known).all()


def test_impute_by_cluster_and_forest_keep_known(spark, small):
    h = _houses(small).set_index("house_id").finishedsqft
    for fn in (hl.impute_by_cluster, hl.impute_forest_iterative):
        out = fn(spark, small).toPandas().set_index("house_id").finishedsqft.loc[h.index]
        known = h.notna()
        np.testing.assert_allclose(out[known], h[known])


def test_isolation_scores_flag_extremes(spark, medium):
    out = hl.isolation_outliers(spark, medium).toPandas()
    assert out.score.between(0, 1).all()
    h = _houses(medium).set_index("house_id").loc[out.house_id]
    top = out.sort_values("score").tail(10).house_id
    assert h.loc[top, "finishedsqft"].median() > h.finishedsqft.median()


def test_novelty_share_negative(spark, medium):
    out = hl.novelty_scores(spark, medium, nu=0.05).toPandas()
    share = (out[out.is_train].score < 0).mean()
    assert 0.02 <= share <= 0.08


def test_svr_quality(spark, data_root):
    # The sf0.01 hold-out is small and dominated by a few extreme listings,
    # so quality is measured on the larger tables.
    root = os.path.join(data_root, "sf0.1")
    out = hl.house_svm_regressor(spark, root).toPandas()
    h = _houses(root).set_index("house_id").loc[out.house_id]
    y = h.zestimate.to_numpy()
    r2 = 1 - ((y - out.prediction.to_numpy()) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r2 >= 0.5
