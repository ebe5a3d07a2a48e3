"""Sessions, opening stock and the classifier contest on cases with known answers."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lodestar.models.contest import kinds
from lodestar.operators.windows import number_sessions, opening_stock
from lodestar.plans import ads, credit_models


def test_sessions_cross_midnight_and_end_after_the_gap(spark):
    times = ["2024-03-01 23:20:00", "2024-03-01 23:50:00", "2024-03-01 23:50:00", "2024-03-02 00:20:00", "2024-03-02 00:50:00.000001", "2024-03-05 00:00:00"]
    rows = spark.createDataFrame([("a", t) for t in times] + [("b", times[0])], "who string, at string").withColumn("at", F.to_timestamp("at"))
    got = sorted((r.who, str(r["at"]), r.session) for r in number_sessions(rows, "who", "at", 1800).collect())
    assert [s for _, _, s in got] == [1, 1, 1, 1, 2, 3, 1]


def test_opening_stock_counts_departures_before_arrivals(spark):
    # key a: out, in, out needs one; key b: in and out at once needs one; key c: only returns.
    events = [("a", 8, 1, 0), ("a", 8, 0, 0), ("a", 9, 0, 1), ("a", 10, 1, 0), ("b", 8, 0, 1), ("b", 8, 1, 0), ("c", 1, 0, 1)]
    out = opening_stock(spark.createDataFrame(events, "k string, at int, taken int, returned int"), ["k"], "at", "taken", "returned")
    assert sorted(map(tuple, out.collect())) == [("a", 2, 1, 1), ("b", 1, 1, 1), ("c", 0, 1, 0)]


def test_regional_demand_resolves_forms_and_order(spark, tmp_path):
    # Made-up words: "loms" is a form of the city "lom"; "kar" and "lom" lie in regions of different order.
    spark.createDataFrame(
        [("lom", "lom", "West", 2), ("loms", "lom", None, None), ("kar", "kar", "East", 1), ("bir", "bir", "Alone", None)],
        "form string, lemma string, region string, region_order int",
    ).write.parquet(str(tmp_path / "word_forms.parquet"))
    phrases = [("Loms, hotel", 5), ("Loms, hotel", 5), ("kar-loms loms", 7), ("bir lom", 2), ("BIR", 1), ("lomski", 3), ("", 4)]
    spark.createDataFrame([(i, p, s) for i, (p, s) in enumerate(phrases)], "ad_id long, phrase string, shows long").write.parquet(str(tmp_path / "ad_phrases.parquet"))
    got = {r.region: (r.ads, r.shows) for r in ads.regional_demand(spark, str(tmp_path)).collect()}
    assert got == {"West": (3, 12), "East": (1, 7), "Alone": (1, 1), "undefined": (2, 7)}


def test_draws_repeat_and_stay_in_range():
    for name, kind in kinds("label").items():
        drawn = kind.draws(name, 50, 42)
        assert drawn == kind.draws(name, 50, 42) != kind.draws(name, 50, 43)
        assert all(kind.ranges[p].low <= v <= kind.ranges[p].high for one in drawn for p, v in one.items())


def test_contest_picks_one_draw_of_each_kind(spark, medium, tmp_path):
    out = credit_models.default_model_contest(spark, medium, str(tmp_path / "winner"), draws=2).toPandas()
    assert len(out) == 10 and set(out.kind) == {"logistic", "tree", "forest", "boosting", "svm"}
    for _, one in out.groupby("kind"):
        best = one[one.chosen]
        assert len(best) == 1 and best.draw.iloc[0] == one.sort_values(["mean_auc", "draw"], ascending=[False, True]).draw.iloc[0]
        assert one[~one.chosen].test_auc.isna().all() and best.test_auc.iloc[0] >= 0.72
    assert all(json.loads(p) for p in out.parameters)

    # The stored model ranks the held-out accounts as reported: its AUC, by ranks, is the highest of the kinds.
    _, test = credit_models._split(spark, medium)
    scored = PipelineModel.load(str(tmp_path / "winner")).transform(test)
    column = "probability" if "probability" in scored.columns else "rawPrediction"
    rows = pd.DataFrame([(r[credit_models.LABEL], r[column][1]) for r in scored.collect()], columns=["label", "score"])
    ranks, ones = rows.score.rank(), rows.label == 1
    auc = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert abs(auc - out.test_auc.max()) < 1e-9
