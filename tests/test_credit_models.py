"""Quality and consistency of the card-default models on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel

from lodestar.models.evaluation import auc_of
from lodestar.models import supervised as sv
from lodestar.plans import credit_models as cm


@pytest.fixture(scope="module")
def labels(spark, medium):
    acc = spark.read.parquet(os.path.join(medium, "credit_accounts.parquet")).select("id", cm.LABEL)
    return acc


def _auc(df, labels, score):
    return auc_of(df.join(labels, "id").withColumnRenamed(cm.LABEL, "label"), "label", score)


def _majority(labels, ids):
    lab = labels.join(ids, "id").toPandas()[cm.LABEL]
    return max(lab.mean(), 1 - lab.mean())


def test_logistic_quality(spark, medium, labels):
    out = cm.default_logistic_regression(spark, medium)
    assert _auc(out, labels, "probability") >= 0.75
    joined = out.join(labels, "id").toPandas()
    acc = (joined.prediction == joined[cm.LABEL]).mean()
    assert acc >= _majority(labels, out.select("id")) - 1e-9


def test_forest_and_boosting_quality(spark, medium, labels):
    assert _auc(cm.default_random_forest(spark, medium), labels, "probability") >= 0.75
    tree_auc = _auc(cm.default_decision_tree(spark, medium), labels, "probability")
    gbt_auc = _auc(cm.default_boosted_trees(spark, medium), labels, "probability")
    assert gbt_auc >= 0.75 and gbt_auc >= tree_auc - 0.02


def test_svm_margin_quality(spark, medium, labels):
    assert _auc(cm.default_svm(spark, medium), labels, "margin") >= 0.72


def test_saved_model_scores_match(spark, medium, tmp_path):
    path = str(tmp_path / "model")
    reloaded = cm.save_and_score(spark, medium, path).toPandas().set_index("id").sort_index()
    train, test = cm._split(spark, medium)
    fitted = sv.logistic_pipeline(cm.FEATURES, cm.LABEL, 1.0, train.count()).fit(train)
    in_memory = cm._scored(fitted, test).toPandas().set_index("id").sort_index()
    assert (reloaded.probability - in_memory.probability).abs().max() <= 1e-9


def test_cross_validation_folds(spark, medium):
    out = cm.default_cross_validate(spark, medium).toPandas().set_index("fold")
    folds = out.loc[[str(i) for i in range(1, 6)], "auc"]
    assert (folds >= 0.72).all()
    assert folds.min() <= out.loc["mean", "auc"] <= folds.max()


def test_tree_importances_rank_pay_0_first(spark, medium):
    out = cm.tree_importances(spark, medium).toPandas()
    assert out.loc[out["rank"] == 1, "feature"].item() == "pay_0"
    assert out.importance.sum() == pytest.approx(1.0)


def test_bagging_out_of_bag(spark, medium, labels):
    out = cm.bagging_out_of_bag(spark, medium).join(labels, "id").toPandas()
    have = out.dropna(subset=["oob_prediction"])
    assert len(have) >= 0.99 * len(out)
    acc = (have.oob_prediction == have[cm.LABEL]).mean()
    assert acc >= max(out[cm.LABEL].mean(), 1 - out[cm.LABEL].mean()) - 1e-9


def test_decision_tree_accuracy_and_rules(spark, medium, labels, tmp_path):
    store = str(tmp_path / "tree")
    out = cm.default_decision_tree(spark, medium, store).join(labels, "id").toPandas()
    acc = (out.prediction == out[cm.LABEL]).mean()
    assert acc >= _majority(labels, spark.createDataFrame(out[["id"]])) + 0.03
    stored = spark.read.json(store).first()
    assert "If (" in stored["rules"] and "pay_0" in stored["importances"]


def test_parameter_search_picks_one_best(spark, medium, tmp_path):
    out = cm.default_parameter_search(spark, medium, str(tmp_path / "best")).toPandas()
    assert len(out) == 6 and out.best.sum() == 1
    best = out[out.best].iloc[0]
    assert best.mean_auc == out.mean_auc.max() and best.mean_auc >= 0.75
    assert PipelineModel.load(str(tmp_path / "best")) is not None


def test_folds_have_no_more_partitions_than_cores(spark, small):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "40")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        folds = cm._folds(spark, small)
        assert folds.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        folds.unpersist()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
