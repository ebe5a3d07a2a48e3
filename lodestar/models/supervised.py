"""Supervised learners on MLlib and on distributed gradient aggregations.

MLlib trains from partitioned data (tree learners aggregate split
statistics per partition, linear learners aggregate gradients), so
training never gathers the table. Kernel methods use an explicit random
Fourier feature map (Rahimi and Recht, 2007), which approximates an RBF
kernel with a linear model instead of an n x n kernel matrix.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def logistic_pipeline(features: Sequence[str], label: str, c: float, n_train: int, penalty: str = "l2") -> Pipeline:
    """Scaler plus logistic model with penalty strength ``1 / (C n)`` on the mean log loss.

    That is the same optimum as minimising ``|w|^2 / 2 + C * sum(log loss)``
    (L2) or ``|w|_1 + C * sum(log loss)`` (L1).
    """
    reg = 1.0 / (c * max(n_train, 1))
    lr = LogisticRegression(
        featuresCol="scaled",
        labelCol=label,
        regParam=reg,
        elasticNetParam=1.0 if penalty == "l1" else 0.0,
        standardization=False,
        maxIter=100,
        tol=1e-7,
    )
    return Pipeline(stages=[assemble(features, "raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True), lr])


def decision_tree(features: Sequence[str], label: str, depth: int = 5, min_leaf: int = 20, weight: str | None = None, seed: int = 7):
    tree = DecisionTreeClassifier(
        featuresCol="features", labelCol=label, impurity="gini", maxDepth=depth, minInstancesPerNode=min_leaf, maxBins=64, seed=seed
    )
    if weight:
        tree = tree.setWeightCol(weight)
    return Pipeline(stages=[assemble(features), tree])


def random_forest(features: Sequence[str], label: str, trees: int = 10, depth: int = 5, min_leaf: int = 20, seed: int = 7) -> Pipeline:
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="0.5",
        maxBins=64,
        seed=seed,
    )
    return Pipeline(stages=[assemble(features), rf])


def boosted_trees(features: Sequence[str], label: str, rounds: int = 10, depth: int = 3, rate: float = 0.3, seed: int = 7) -> Pipeline:
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=depth, stepSize=rate, maxBins=64, seed=seed)
    return Pipeline(stages=[assemble(features), gbt])


def rff_weights(d: int, components: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random Fourier features for the RBF kernel exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, d))
    b = rng.uniform(0.0, 2 * math.pi, size=components)
    return w, b


def rff_map(cols: Sequence[Column], w: np.ndarray, b: np.ndarray) -> Column:
    """sqrt(2/D) cos(W x + b) as an array column (pure expressions, no Python UDF)."""
    scale = math.sqrt(2.0 / w.shape[0])
    feats = []
    for j in range(w.shape[0]):
        e = F.lit(float(b[j]))
        for i, c in enumerate(cols):
            e = e + c * F.lit(float(w[j, i]))
        feats.append(F.cos(e) * F.lit(scale))
    return F.array(*feats)


def linear_svc(label: str, reg: float = 0.01) -> LinearSVC:
    return LinearSVC(featuresCol="features", labelCol=label, regParam=reg, maxIter=60, tol=1e-5, standardization=False)


def bootstrap_weight(key: Column, replicate: int, seed: int = 11) -> Column:
    """Poisson(1) bootstrap multiplicity of a row in replicate ``replicate``.

    A hash of (key, replicate, seed) gives a uniform number that is mapped
    through the Poisson(1) inverse CDF, so every row's multiplicity is
    fixed by its key and needs no sampling pass or shuffle.
    """
    u = F.pmod(F.xxhash64(key, F.lit(replicate), F.lit(seed)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    cdf, k, p = [], 0, math.exp(-1.0)
    total = 0.0
    while total < 1 - 1e-12 and k < 20:
        total += p
        cdf.append(total)
        k += 1
        p = p / k
    out = F.lit(len(cdf))
    for i in reversed(range(len(cdf))):
        out = F.when(u < F.lit(cdf[i]), F.lit(i)).otherwise(out)
    return out


def epsilon_svr(
    data: DataFrame, features: Sequence[str], label: str, epsilon: float = 0.1, reg: float = 1e-6, iterations: int = 100, tol: float = 1e-5
) -> tuple[np.ndarray, float, np.ndarray, np.ndarray, float, float]:
    """Linear epsilon-insensitive regression with an L2 penalty, by iteratively reweighted least squares.

    Features are standardised with the rows' means and population
    deviations; the label is centred on its median and scaled by its
    interquartile range, so ``epsilon`` is measured in a unit that a few
    extreme labels cannot inflate. A residual's loss is half its distances to
    both edges of the epsilon tube, less epsilon; each iteration bounds these
    distances by parabolas, which never raises the loss, and solves the
    weighted ridge problem. The weighted Gram matrix is one
    aggregation of (d + 1)(d + 2) / 2 + d + 1 sums, so an iteration is a
    single pass that never moves rows. Returns weights and intercept on the
    standardised scale with the scaling used.
    """
    stats = data.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in features],
    ).first()
    mu = np.array([stats[f"m_{c}"] for c in features])
    sd = np.array([stats[f"s_{c}"] or 1.0 for c in features])
    q1, my, q3 = data.approxQuantile(label, [0.25, 0.5, 0.75], 1e-4)
    sy = (q3 - q1) or 1.0
    d = len(features)
    cols = [F.lit(1.0)] + [((F.col(c) - F.lit(float(mu[i]))) / F.lit(float(sd[i]))) for i, c in enumerate(features)]
    z = data.select(*[c.alias(f"z{i}") for i, c in enumerate(cols)], ((F.col(label) - F.lit(my)) / F.lit(sy)).alias("y")).cache()
    beta = np.zeros(d + 1)
    for it in range(iterations):
        r = F.col("y")
        for i in range(d + 1):
            r = r - F.col(f"z{i}") * F.lit(float(beta[i]))
        upper, lower = (F.lit(0.5) if it == 0 else 0.5 / F.greatest(F.abs(r + edge), F.lit(1e-6)) for edge in (-epsilon, epsilon))
        wt, pull = upper + lower, (upper + lower) * F.col("y") - (upper - lower) * epsilon
        exprs = [F.sum(F.col(f"z{i}") * pull).alias(f"b{i}") for i in range(d + 1)]
        exprs += [F.sum(wt * F.col(f"z{i}") * F.col(f"z{j}")).alias(f"a{i}_{j}") for i in range(d + 1) for j in range(i, d + 1)]
        row = z.agg(*exprs).first()
        a = np.zeros((d + 1, d + 1))
        for i in range(d + 1):
            for j in range(i, d + 1):
                a[i, j] = a[j, i] = row[f"a{i}_{j}"]
        penalty = reg * np.eye(d + 1)
        penalty[0, 0] = 0.0
        new = np.linalg.solve(a + penalty, np.array([row[f"b{i}"] for i in range(d + 1)]))
        done = np.max(np.abs(new - beta)) < tol
        beta = new
        if done:
            break
    else:
        warnings.warn(f"weights of the epsilon-insensitive fit still moved after {iterations} steps", stacklevel=2)
    z.unpersist()
    return beta[1:], float(beta[0]), mu, sd, my, sy
