"""Quality laws: held-out classifier accuracy, sketch error bounds, split properties."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from lodestar.plans import credit, house_learning, web


def test_usecode_classifier_beats_majority_on_holdout(spark, medium, tmp_path):
    h = spark.read.parquet(os.path.join(medium, "houses.parquet"))
    hidden = F.col("usecode").isNotNull() & (F.col("house_id") % 5 == 0)
    root = str(tmp_path)
    h.withColumn("usecode", F.when(hidden, F.lit(None).cast("string")).otherwise(F.col("usecode"))).write.parquet(
        os.path.join(root, "houses.parquet")
    )
    truth = h.filter(hidden).select("house_id", "usecode").toPandas().set_index("house_id").usecode
    got = house_learning.impute_usecode_classifier(spark, root).toPandas().set_index("house_id").usecode_filled
    pred = got.reindex(truth.index)
    # Rows missing a predictor keep a NULL code by definition; the bar applies
    # to the rows the model can score.
    scored = pred.notna()
    train_codes = h.filter(F.col("usecode").isNotNull() & ~hidden).toPandas().usecode
    majority = (truth[scored] == train_codes.mode()[0]).mean()
    assert (pred[scored] == truth[scored]).mean() >= majority


def test_approx_users_error_bounds(spark, medium):
    exact = {r["event_date"]: r["unique_users_exact"] for r in web.distinct_users_per_day(spark, medium).collect()}
    approx = {r["event_date"]: r["unique_users_approx"] for r in web.approx_users_per_day(spark, medium).collect()}
    rows = pd.read_parquet(os.path.join(medium, "hits.parquet")).groupby("event_date").size()
    assert set(exact) == set(approx)
    within5 = 0
    for d, e in exact.items():
        a = approx[d]
        assert a <= rows[d]
        if e <= 100:
            assert a == e
        assert abs(a - e) <= 0.10 * e
        within5 += abs(a - e) <= 0.05 * e
    assert within5 >= 0.95 * len(exact)


def test_split_laws(spark, medium):
    full = credit.train_test_split(spark, medium).toPandas().set_index("id").split
    assert abs((full == "test").mean() - 0.3) <= 0.01
    subset = credit.train_test_split(spark, medium)
    sub_ids = full.index[full.index % 3 == 0]
    acc = spark.read.parquet(os.path.join(medium, "credit_accounts.parquet")).filter(F.col("id") % 3 == 0).select("id")
    from lodestar.models.splits import train_test_split

    part = train_test_split(acc, "id", 0.3, 42).toPandas().set_index("id").split
    assert (part.loc[sub_ids] == full.loc[sub_ids]).all()
    other = credit.train_test_split(spark, medium, seed=7).toPandas().set_index("id").split
    assert (other != full.loc[other.index]).any()
    strat = credit.stratified_split(spark, medium).toPandas().merge(
        pd.read_parquet(os.path.join(medium, "credit_accounts.parquet"))[["id", "default_payment_next_month"]], on="id"
    )
    for _, g in strat.groupby("default_payment_next_month"):
        assert abs((g.split == "test").sum() - round(0.3 * len(g))) <= 1
    assert subset.count() == len(full)
