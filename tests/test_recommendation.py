"""Recommendations against all predictions of the same model, and on tastes made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from lodestar.models import recommendation as rec


def test_best_unrated_is_the_top_of_all_predictions(spark, monkeypatch):
    # Made-up ratings; small blocks make every user meet several blocks of films.
    monkeypatch.setattr(rec, "USERS", 4)
    monkeypatch.setattr(rec, "ITEMS", 7)
    ratings = spark.createDataFrame([(u, m, float((u * m) % 5 + 1)) for u in range(11) for m in range(30) if (u + m) % 3], "user_id long, movie_id long, rating double")
    offered = spark.range(0, 40).withColumnRenamed("id", "movie_id").where("movie_id <> 5")
    tastes = rec.fit_tastes(ratings)
    got = tastes.best_unrated(ratings, offered, 6).toPandas().sort_values(["user_id", "rank"])

    rated = {(r.user_id, r.movie_id) for r in ratings.collect()}
    unrated = [(u, m) for u in range(11) for m in range(30) if m != 5 and (u, m) not in rated]
    every = tastes.predict(spark.createDataFrame(unrated, "user_id long, movie_id long")).toPandas()
    want = every.sort_values(["user_id", "predicted", "movie_id"], ascending=[True, False, True]).groupby("user_id").head(6)
    assert got.user_id.tolist() == want.user_id.tolist()
    assert got["rank"].tolist() == (want.groupby("user_id").cumcount() + 1).tolist()
    # Sums of equal numbers in another order may differ in the last digit, and so may near ties.
    pd.testing.assert_series_equal(got.predicted.reset_index(drop=True), want.predicted.reset_index(drop=True), rtol=1e-9)


def test_shared_tastes_are_learnt(spark):
    # Two made-up groups of users, each fond of the films that the other dislikes.
    rows = [(u, m, 5.0 if u % 2 == m % 2 else 1.0) for u in range(40) for m in range(40) if (u // 2 + m // 2) % 4]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    unseen = spark.createDataFrame([(u, m, 5.0 if u % 2 == m % 2 else 1.0) for u in range(40) for m in range(40) if (u // 2 + m // 2) % 4 == 0], ratings.schema)
    tastes = rec.fit_tastes(ratings)
    errors = tastes.errors(unseen).first()
    assert errors.rmse < 0.5 * errors.rmse_of_mean
    best = tastes.best_unrated(ratings, ratings.select("movie_id"), 3).collect()
    assert len(best) == 120 and all(r.user_id % 2 == r.movie_id % 2 for r in best)


def test_scoring_a_block_holds_few_scores_at_a_time():
    # Made-up factors; all scores of these users and films would take 67 MB.
    random = np.random.default_rng(1)
    factors = lambda n: {"bias": random.normal(size=n), "factors": list(random.normal(size=(n, 8)))}
    users = pd.DataFrame({"user_id": np.arange(2048), "seen": [None] * 2048} | factors(2048))
    items = pd.DataFrame({"movie_id": np.arange(4096)} | factors(4096))
    tracemalloc.start()
    best = rec.best_of_block(3.0, 10)(users, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 20480 and peak < 30e6
