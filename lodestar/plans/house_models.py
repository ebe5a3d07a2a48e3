"""Valuation models and matrix methods over the listings.

Every job here fits from one distributed aggregation (a Gram matrix and
moments) and applies the fit as column expressions, so the listings are
scanned a fixed number of times whatever the model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.models import linear as lin
from lodestar.models.splits import unit_position
from lodestar.operators import aggregates as agg
from lodestar.session import cut_lineage
from lodestar.sources.tables import read_table

VALUE_FEATURES = ["bedrooms", "bathrooms", "finishedsqft", "yearbuilt"]
LABEL = "zestimate"


def _houses(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "houses", cols)


def _value_rows(spark: SparkSession, root: str) -> DataFrame:
    h = _houses(spark, root, ["house_id", LABEL] + VALUE_FEATURES)
    return lin.complete_rows(h, [LABEL] + VALUE_FEATURES)


def _terms(degree: int):
    if degree == 1:
        return VALUE_FEATURES, list(VALUE_FEATURES)
    if degree != 2:
        raise ValueError("degree must be 1 or 2")
    cols, names = [], []
    for i, a in enumerate(VALUE_FEATURES):
        cols.append(F.col(a))
        names.append(a)
    for i, a in enumerate(VALUE_FEATURES):
        for b in VALUE_FEATURES[i:]:
            cols.append(F.col(a) * F.col(b))
            names.append(f"{a}_sq" if a == b else f"{a}_{b}")
    return cols, names


def _coefficient_table(spark: SparkSession, names, values, extra: dict | None = None) -> DataFrame:
    rows = [(n, float(v)) for n, v in zip(names, values)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def house_value_regression(spark: SparkSession, root: str, degree: int = 1) -> DataFrame:
    """Ordinary least squares of the valuation on listing attributes: one row per term."""
    cols, names = _terms(degree)
    m = lin.moments(_value_rows(spark, root), cols, LABEL, names)
    return _coefficient_table(spark, m.names, lin.ols(m))


def coefficient_significance(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients with classical standard errors, t statistics and two-sided p-values."""
    rows = lin.ols_inference(_value_rows(spark, root), VALUE_FEATURES, LABEL)
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_value double, p_value double")


def ridge_regression(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients on population-standardised attributes, intercept unpenalised."""
    m = lin.moments(_value_rows(spark, root), VALUE_FEATURES, LABEL)
    b0, w = lin.ridge_standardized(m, alpha)
    return _coefficient_table(spark, ["intercept"] + VALUE_FEATURES, [b0, *w])


def lasso_path(spark: SparkSession, root: str, n_alphas: int = 100) -> DataFrame:
    """Lasso coefficients over a log-spaced path of 100 penalties, from all-zero down a thousandfold."""
    m = lin.moments(_value_rows(spark, root), VALUE_FEATURES, LABEL)
    rows = []
    for step, (alpha, w) in enumerate(lin.lasso_path(m, n_alphas), start=1):
        rows += [(step, alpha, f, float(c)) for f, c in zip(VALUE_FEATURES, w)]
    return spark.createDataFrame(rows, "step int, alpha double, feature string, coefficient double")


def gradient_regression(spark: SparkSession, root: str, rule: str = "batch", rate: float = 0.05, epochs: int = 50) -> DataFrame:
    """Valuation (millions) on floor area (thousands) and bedrooms by full-batch gradient steps.

    The Gram matrix of the rows is computed once; each epoch's gradient and
    cost are exact functions of it, so no epoch rereads the data.
    """
    h = _houses(spark, root, [LABEL, "finishedsqft", "bedrooms"])
    h = lin.complete_rows(h, [LABEL, "finishedsqft", "bedrooms"])
    m = lin.moments(h, [F.col("finishedsqft") / 1000.0, F.col("bedrooms")], F.col(LABEL) / 1e6, ["x1", "x2"])
    rows = [(e, c, float(w[0]), float(w[1]), float(w[2])) for e, c, w in lin.gradient_descent(m, rule, rate, epochs)]
    return spark.createDataFrame(rows, "epoch int, cost double, w0 double, w1 double, w2 double")


def residual_outliers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` listings with the largest absolute residual of the valuation regression."""
    rows = _value_rows(spark, root)
    m = lin.moments(rows, VALUE_FEATURES, LABEL)
    fitted = lin.predict(lin.ols(m), VALUE_FEATURES)
    res = rows.select("house_id", (F.col(LABEL) - fitted).alias("residual"))
    top = agg.top_k(res, [F.abs("residual").desc(), F.col("house_id").asc()], k)
    return top.select("rank", "house_id", "residual")


def holdout_scores(spark: SparkSession, root: str, seeds: tuple[int, ...] = (1, 2, 3, 4, 5), test_fraction: float = 0.3) -> DataFrame:
    """Train and test R-squared of the valuation regression per feature set and seed.

    Each split is a function of ``house_id`` and the seed; fitting needs
    one aggregation over the training rows and scoring one over all rows.
    """
    sets = {
        "base": ["bedrooms", "bathrooms", "finishedsqft"],
        "full": ["bedrooms", "bathrooms", "finishedsqft", "yearbuilt", "latitude", "longitude"],
    }
    h = _houses(spark, root, ["house_id", LABEL] + sets["full"]).cache()
    out = []
    for name, feats in sets.items():
        rows = lin.complete_rows(h, [LABEL] + feats)
        for seed in seeds:
            split = rows.withColumn("__test", unit_position(F.col("house_id"), seed) < test_fraction)
            m = lin.moments(split.filter(~F.col("__test")), feats, LABEL)
            pred = lin.predict(lin.ols(m), feats)
            scored = split.withColumn("__p", pred)
            stats = scored.groupBy("__test").agg(
                F.count(F.lit(1)).alias("n"),
                F.sum((F.col(LABEL) - F.col("__p")) ** 2).alias("ss_res"),
                (F.var_pop(LABEL) * F.count(F.lit(1))).alias("ss_tot"),
            ).collect()
            by = {r["__test"]: r for r in stats}
            tr, te = by.get(False), by.get(True)

            def r2(r):
                return None if r is None or not r["ss_tot"] else 1 - r["ss_res"] / r["ss_tot"]

            out.append((name, seed, tr["n"] if tr else 0, te["n"] if te else 0, r2(tr), r2(te)))
    h.unpersist()
    schema = "feature_set string, seed int, n_train bigint, n_test bigint, r2_train double, r2_test double"
    return spark.createDataFrame(out, schema)


PCA_FEATURES = ["bedrooms", "bathrooms", "finishedsqft", "totalrooms"]


def principal_components(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """Scores on the two leading principal components of the standardised attributes.

    Means, population deviations and the covariance come from one
    aggregation; the eigenvectors (signed so the largest loading is
    positive) turn into column expressions for the projection.
    """
    rows = lin.complete_rows(_houses(spark, root, ["house_id"] + PCA_FEATURES), PCA_FEATURES)
    m = lin.moments(rows, PCA_FEATURES, F.lit(0.0))
    mu = m.x_mean[1:]
    g = m.xtx[1:, 1:] / m.n - np.outer(mu, mu)
    sd = np.sqrt(np.diag(g))
    corr = g / np.outer(sd, sd)
    _, vecs = lin.principal_axes(corr)
    z = [(F.col(c) - F.lit(float(mu[i]))) / F.lit(float(sd[i])) for i, c in enumerate(PCA_FEATURES)]
    scores = []
    for j in range(k):
        e = F.lit(0.0)
        for i in range(len(PCA_FEATURES)):
            e = e + z[i] * F.lit(float(vecs[i, j]))
        scores.append(e.alias(f"pc{j + 1}"))
    return rows.select("house_id", *scores)


def impute_rooms_regression(spark: SparkSession, root: str) -> DataFrame:
    """Missing total rooms predicted by least squares on bedrooms and bathrooms."""
    h = _houses(spark, root, ["house_id", "totalrooms", "bedrooms", "bathrooms"])
    m = lin.moments(lin.complete_rows(h, ["totalrooms", "bedrooms", "bathrooms"]), ["bedrooms", "bathrooms"], "totalrooms")
    fitted = lin.predict(lin.ols(m), ["bedrooms", "bathrooms"])
    use_fit = F.col("totalrooms").isNull() & F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull()
    return h.select(
        "house_id",
        F.when(F.col("totalrooms").isNotNull(), F.col("totalrooms")).when(use_fit, fitted).alias("totalrooms_filled"),
        use_fit.cast("int").alias("is_imputed"),
    )


LOW_RANK_COLUMNS = ["bathrooms", "bedrooms", "finishedsqft", "totalrooms", "yearbuilt", "lastsoldprice"]


def impute_low_rank(spark: SparkSession, root: str, rank: int = 3, rounds: int = 10) -> DataFrame:
    """Fill numeric gaps by repeated uncentred rank-``rank`` reconstruction.

    Each round computes the 6 x 6 uncentred Gram matrix of the current
    matrix in one aggregation; its leading eigenvectors V give the best
    rank-k approximation X V V', which replaces only the originally
    missing cells. The round's result is checkpointed to cut lineage.
    """
    cols = LOW_RANK_COLUMNS
    h = _houses(spark, root, ["house_id"] + cols)
    means = h.agg(*[F.avg(c).alias(c) for c in cols]).first()
    cur = h.select(
        "house_id",
        *[F.col(c).isNull().alias(f"__m_{c}") for c in cols],
        *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in cols],
    )
    cur = cut_lineage(cur)
    d = len(cols)
    for _ in range(rounds):
        exprs = [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"g{i}_{j}") for i in range(d) for j in range(i, d)]
        row = cur.agg(*exprs).first()
        g = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                g[i, j] = g[j, i] = row[f"g{i}_{j}"]
        vals, vecs = np.linalg.eigh(g)
        v = vecs[:, np.argsort(vals)[::-1][:rank]]
        proj = v @ v.T
        recon = {}
        for j, c in enumerate(cols):
            e = F.lit(0.0)
            for i, src in enumerate(cols):
                e = e + F.col(src) * F.lit(float(proj[i, j]))
            recon[c] = F.when(F.col(f"__m_{c}"), e).otherwise(F.col(c))
        cur = cut_lineage(cur.withColumns(recon))
    return cur.select("house_id", *cols)

