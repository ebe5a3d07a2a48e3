"""Card-default models: training, scoring, validation, ensembles and model storage.

Accounts with ``id % 10 < 7`` train and the rest are held out; rows with a
NULL feature are left out. Fitted models and their readable rules are
stored under the shared checkpoint folder.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.models import supervised as sv
from lodestar.models.contest import hold_contest
from lodestar.models.evaluation import auc_of
from lodestar.models.splits import stratified_folds
from lodestar.session import cut_lineage, for_many_passes, work_path
from lodestar.sources.tables import read_table

LABEL = "default_payment_next_month"
FEATURES = [
    "limit_balance", "age", "pay_0", "pay_2", "pay_3",
    "bill_amt1", "bill_amt2", "bill_amt3", "pay_amt1", "pay_amt2", "pay_amt3",
]


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    acc = read_table(spark, root, "credit_accounts", ["id", LABEL] + FEATURES)
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return acc.filter(cond).withColumn(LABEL, F.col(LABEL).cast("double")).withColumns(
        {c: F.col(c).cast("double") for c in FEATURES}
    )


def _split(spark: SparkSession, root: str):
    acc = _accounts(spark, root)
    return acc.filter(F.col("id") % 10 < 7), acc.filter(F.col("id") % 10 >= 7)


def _scored(model, df: DataFrame, threshold_ge: bool = True) -> DataFrame:
    p = vector_to_array(F.col("probability"))[1]
    pred = (p >= 0.5) if threshold_ge else (p > 0.5)
    return model.transform(df).select("id", p.alias("probability"), pred.cast("int").alias("prediction"))


def default_logistic_regression(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """L2 logistic model (C = 1) on training-standardised features; held-out probabilities."""
    train, test = _split(spark, root)
    model = sv.logistic_pipeline(FEATURES, LABEL, c, train.count()).fit(train)
    return _scored(model, test)


def save_and_score(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fit scaler and logistic model together, store them, reload in a new session and score."""
    train, _ = _split(spark, root)
    model = sv.logistic_pipeline(FEATURES, LABEL, 1.0, train.count()).fit(train)
    target = path or work_path(spark, "default_logistic_model", root)
    model.write().overwrite().save(target)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(target)
    return _scored(reloaded, _split(fresh, root)[1])


def default_decision_tree(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Gini tree (depth 5, 20 rows per leaf); leaf shares as probabilities; rules and importances stored."""
    train, test = _split(spark, root)
    model = sv.decision_tree(FEATURES, LABEL).fit(train)
    tree = model.stages[-1]
    target = store or work_path(spark, "default_tree", root)
    rules = tree.toDebugString
    for i, name in enumerate(FEATURES):
        rules = rules.replace(f"feature {i} ", f"{name} ")
    importances = {name: float(v) for name, v in zip(FEATURES, tree.featureImportances.toArray())}
    spark.createDataFrame([(rules, json.dumps(importances))], "rules string, importances string").write.mode("overwrite").json(target)
    return _scored(model, test, threshold_ge=False)


def default_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest: 10 trees, depth 5, 20 rows per leaf, half the features per split."""
    train, test = _split(spark, root)
    return _scored(sv.random_forest(FEATURES, LABEL).fit(train), test)


def default_boosted_trees(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Gradient-boosted trees of depth 3 with learning rate 0.3."""
    train, test = _split(spark, root)
    model = sv.boosted_trees(FEATURES, LABEL, rounds).fit(train)
    return _scored(model, test, threshold_ge=False)


def default_svm(spark: SparkSession, root: str, components: int = 64, gamma: float = 0.05, reg: float = 1e-3) -> DataFrame:
    """Hinge-loss classifier on an approximate RBF kernel map (random Fourier features).

    Features are standardised with training statistics, mapped to
    ``components`` random Fourier features approximating
    exp(-gamma |x - y|^2), and separated by a linear SVM; the margin is
    the signed score.
    """
    train, test = _split(spark, root)
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    z = [(F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0) for c in FEATURES]
    w, b = sv.rff_weights(len(FEATURES), components, gamma, seed=17)
    mapped = array_to_vector(sv.rff_map(z, w, b)).alias("features")
    mapped_train = train.select(mapped, LABEL).cache()
    model = sv.linear_svc(LABEL, reg).fit(mapped_train)
    mapped_train.unpersist()
    scored = model.transform(test.select("id", mapped))
    margin = vector_to_array(F.col("rawPrediction"))[1]
    return scored.select("id", margin.alias("margin"), (margin > 0).cast("int").alias("prediction"))


def _folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    return for_many_passes(stratified_folds(_accounts(spark, root), "id", LABEL, k, seed)).cache()


def _evaluator() -> BinaryClassificationEvaluator:
    """Exact ROC AUC (no score binning), computed by MLlib's distributed sort over scores."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=LABEL, metricName="areaUnderROC", numBins=0)


def _cv_aucs(data: DataFrame, c: float, penalty: str, k: int = 5) -> list[float]:
    out = []
    for fold in range(1, k + 1):
        train = data.filter(F.col("fold") != fold)
        test = data.filter(F.col("fold") == fold)
        model = sv.logistic_pipeline(FEATURES, LABEL, c, train.count(), penalty).fit(train)
        out.append(_evaluator().evaluate(model.transform(test)))
    return out


def default_cross_validate(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per-fold and mean AUC of the logistic model under stratified five-fold cross-validation."""
    data = _folds(spark, root, k)
    aucs = _cv_aucs(data, 1.0, "l2", k)
    data.unpersist()
    rows = [(str(i + 1), float(a)) for i, a in enumerate(aucs)] + [("mean", float(np.mean(aucs)))]
    return spark.createDataFrame(rows, "fold string, auc double")


SEARCH_GRID = [("l2", 0.01), ("l2", 0.1), ("l2", 1.0), ("l2", 10.0), ("l1", 0.1), ("l1", 1.0)]


def default_parameter_search(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Grid search of penalty and C by cross-validated AUC; the best model is refitted on all rows and stored."""
    data = _folds(spark, root)
    scores = [(pen, c, float(np.mean(_cv_aucs(data, c, pen)))) for pen, c in SEARCH_GRID]
    best = sorted(scores, key=lambda s: (-s[2], s[1], s[0] != "l2"))[0]
    model = sv.logistic_pipeline(FEATURES, LABEL, best[1], data.count(), best[0]).fit(data)
    model.write().overwrite().save(store or work_path(spark, "default_best_logistic", root))
    data.unpersist()
    rows = [(pen, c, auc, (pen, c) == (best[0], best[1])) for pen, c, auc in scores]
    return spark.createDataFrame(rows, "penalty string, c double, mean_auc double, best boolean")


def default_model_contest(spark: SparkSession, root: str, store: str | None = None, draws: int = 4) -> DataFrame:
    """Five kinds of classifier, each tuned by random search over the same three folds, then compared on held-out accounts.

    Held-out accounts play no part in the search. The model that does best on them is stored.
    """
    train, test = _split(spark, root)
    folded = stratified_folds(train, "id", LABEL, 3).withColumn("fold", F.col("fold") - 1)
    results = hold_contest(cut_lineage(folded), test, FEATURES, LABEL, "fold", 3, draws)
    winner = max(results, key=lambda r: r.test_auc)
    winner.model.write().overwrite().save(store or work_path(spark, "default_contest_winner", root))
    rows = [
        (r.kind, i + 1, json.dumps(drawn), float(auc), i == r.chosen, float(r.test_auc) if i == r.chosen else None)
        for r in results
        for i, (drawn, auc) in enumerate(zip(r.draws, r.aucs))
    ]
    return spark.createDataFrame(rows, "kind string, draw int, parameters string, mean_auc double, chosen boolean, test_auc double")


def tree_importances(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest impurity importances (mean over trees) with their spread across trees."""
    model = sv.random_forest(FEATURES, LABEL).fit(_accounts(spark, root))
    forest = model.stages[-1]
    mean = forest.featureImportances.toArray()
    per_tree = np.array([t.featureImportances.toArray() for t in forest.trees])
    std = per_tree.std(axis=0)
    order = np.argsort(-mean, kind="stable")
    rank = np.empty(len(FEATURES), dtype=int)
    rank[order] = np.arange(1, len(FEATURES) + 1)
    rows = [(FEATURES[i], float(mean[i]), float(std[i]), int(rank[i])) for i in range(len(FEATURES))]
    return spark.createDataFrame(rows, "feature string, importance double, std double, rank int")


def bagging_out_of_bag(spark: SparkSession, root: str, trees: int = 20, depth: int = 5) -> DataFrame:
    """Bagged trees on Poisson bootstrap samples with out-of-bag majority votes.

    Each replicate's multiplicity per account is a hash-derived Poisson(1)
    draw used as the tree's instance weight, so samples need no shuffle.
    A row's out-of-bag vote uses only trees whose sample excludes it; ties
    go to the smaller class, and rows inside every sample get NULL.
    """
    acc = _accounts(spark, root)
    acc = acc.withColumns({f"__w{t}": sv.bootstrap_weight(F.col("id"), t).cast("double") for t in range(trees)})
    acc = cut_lineage(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(acc))
    from pyspark.ml.classification import DecisionTreeClassifier

    scored = acc
    for t in range(trees):
        tree = DecisionTreeClassifier(
            featuresCol="features", labelCol=LABEL, maxDepth=depth, weightCol=f"__w{t}", maxBins=64, seed=t,
            predictionCol=f"__p{t}", probabilityCol=f"__prob{t}", rawPredictionCol=f"__raw{t}",
        ).fit(acc.filter(F.col(f"__w{t}") > 0))
        scored = tree.transform(scored).drop(f"__prob{t}", f"__raw{t}")
    votes = sum((F.col(f"__w{t}") == 0).cast("int") for t in range(trees))
    ones = sum(((F.col(f"__w{t}") == 0) & (F.col(f"__p{t}") == 1.0)).cast("int") for t in range(trees))
    out = scored.select(
        "id",
        votes.alias("oob_votes"),
        F.when(votes == 0, F.lit(None)).when(ones * 2 > votes, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("oob_prediction"),
    )
    return out


def stacking(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Logistic final model on out-of-fold probabilities of three base models; its weights.

    Base models (logistic, tree, forest) are fitted per fold and score the
    held-out fold; the final model learns from those out-of-fold scores,
    and the bases are then refitted on all rows. Also reports the held-out
    AUC of each base and of the stack on the out-of-fold scores.
    """
    data = _folds(spark, root, k)
    n = data.count()
    bases = {
        "logistic": lambda tr: sv.logistic_pipeline(FEATURES, LABEL, 1.0, tr.count()),
        "tree": lambda tr: sv.decision_tree(FEATURES, LABEL),
        "forest": lambda tr: sv.random_forest(FEATURES, LABEL),
    }
    parts = []
    for fold in range(1, k + 1):
        train = data.filter(F.col("fold") != fold)
        test = data.filter(F.col("fold") == fold)
        cur = test.select("id", LABEL)
        for name, make in bases.items():
            m = make(train).fit(train)
            s = m.transform(test).select("id", vector_to_array("probability")[1].alias(name))
            cur = cur.join(s, "id")
        parts.append(cur)
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    oof = VectorAssembler(inputCols=list(bases), outputCol="features").transform(oof).cache()
    final = LogisticRegression(featuresCol="features", labelCol=LABEL, regParam=1.0 / n, maxIter=200).fit(oof)
    stacked = final.transform(oof).select(F.col(LABEL).alias("label"), vector_to_array("probability")[1].alias("score"))
    rows = [("intercept", float(final.intercept), None)]
    for name, w in zip(bases, final.coefficients.toArray()):
        rows.append((name, float(w), auc_of(oof.select(F.col(LABEL).alias("label"), F.col(name).alias("score")), "label", "score")))
    rows.append(("stack", None, auc_of(stacked, "label", "score")))
    base_store = work_path(spark, "stacking_bases", root)
    for name, make in bases.items():
        make(data).fit(data).write().overwrite().save(f"{base_store}/{name}")
    oof.unpersist()
    data.unpersist()
    return spark.createDataFrame(rows, "term string, weight double, oof_auc double")
