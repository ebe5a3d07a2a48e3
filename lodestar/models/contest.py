"""Random search over classifiers of several kinds, judged on shared folds.

Each kind has ranges for its parameters. Draws depend on the seed and the
kind's name alone, so a rerun, or a contest of fewer kinds, tries the same ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Range:
    """Values from ``low`` to ``high``: whole numbers, or real ones drawn evenly by their logarithm."""

    low: float
    high: float
    whole: bool = False

    def draw(self, random: np.random.Generator) -> float | int:
        if self.whole:
            return int(random.integers(self.low, self.high + 1))
        return float(math.exp(random.uniform(math.log(self.low), math.log(self.high))))


@dataclass(frozen=True)
class Kind:
    """A classifier, the stages that prepare ``features`` for it, and the ranges of its parameters."""

    stages: list
    ranges: dict[str, Range]
    score: str = "probability"

    def draws(self, name: str, n: int, seed: int) -> list[dict[str, float | int]]:
        random = np.random.default_rng([seed, zlib.crc32(name.encode())])
        return [{parameter: r.draw(random) for parameter, r in self.ranges.items()} for _ in range(n)]


def kinds(label: str) -> dict[str, Kind]:
    """Logistic, tree, forest, boosting and support vector classifiers of a 0/1 ``label``."""
    scaled = lambda column, out: StandardScaler(inputCol=column, outputCol=out, withMean=True)
    trees = {"labelCol": label, "maxBins": 64, "seed": 7}
    # Products of pairs of features stand in for a polynomial kernel of degree 2.
    curved = [scaled("features", "even"), PolynomialExpansion(inputCol="even", outputCol="products", degree=2), scaled("products", "inputs")]
    return {
        "logistic": Kind(
            [scaled("features", "inputs"), LogisticRegression(featuresCol="inputs", labelCol=label, standardization=False)],
            {"regParam": Range(1e-5, 1e-1), "elasticNetParam": Range(1e-3, 1.0)},
        ),
        "tree": Kind([DecisionTreeClassifier(**trees)], {"maxDepth": Range(3, 6, True), "minInstancesPerNode": Range(10, 60, True)}),
        "forest": Kind(
            [RandomForestClassifier(featureSubsetStrategy="0.5", **trees)],
            {"numTrees": Range(10, 30, True), "maxDepth": Range(3, 7, True), "minInstancesPerNode": Range(5, 40, True)},
        ),
        "boosting": Kind(
            [GBTClassifier(minInstancesPerNode=10, **trees)],
            {"stepSize": Range(0.05, 0.4), "maxDepth": Range(2, 3, True), "maxIter": Range(8, 16, True)},
        ),
        "svm": Kind(
            [*curved, LinearSVC(featuresCol="inputs", labelCol=label, standardization=False, maxIter=50)],
            {"regParam": Range(1e-3, 1e-1)},
            "rawPrediction",
        ),
    }


@dataclass(frozen=True)
class Result:
    """One kind's draws with their mean AUC, the best one's position, and its model with its AUC on the test rows."""

    kind: str
    draws: list[dict[str, float | int]]
    aucs: list[float]
    chosen: int
    model: PipelineModel
    test_auc: float


def hold_contest(
    train: DataFrame, test: DataFrame, features: Sequence[str], label: str, fold: str, folds: int, draws: int = 4, seed: int = 42, parallel: int = 4
) -> list[Result]:
    """Search each kind's parameters on ``train``, whose column ``fold`` counts from 0, and score the winners on ``test``.

    Of equally good draws the earlier is chosen. The winner is fitted again on all of ``train``.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train, test = (assembler.transform(df).cache() for df in (train, test))
    results = []
    for name, kind in kinds(label).items():
        tried = kind.draws(name, draws, seed)
        classifier = kind.stages[-1]
        judge = BinaryClassificationEvaluator(rawPredictionCol=kind.score, labelCol=label, numBins=0)
        search = CrossValidator(
            estimator=Pipeline(stages=kind.stages),
            estimatorParamMaps=[{classifier.getParam(p): value for p, value in one.items()} for one in tried],
            evaluator=judge, numFolds=folds, foldCol=fold, parallelism=parallel,
        ).fit(train)
        best = PipelineModel([assembler, *search.bestModel.stages])
        results.append(Result(name, tried, search.avgMetrics, int(np.argmax(search.avgMetrics)), best, judge.evaluate(search.bestModel.transform(test))))
    train.unpersist()
    test.unpersist()
    return results
