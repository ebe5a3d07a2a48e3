"""Valuing listings on a logarithmic scale: penalised and stochastic fits, a stacked model, and the use of filled gaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.models import linear as lin
from lodestar.models.neighbors import knn
from lodestar.models.splits import unit_position
from lodestar.models.supervised import epsilon_svr
from lodestar.session import stored
from lodestar.sources.tables import read_table

FEATURES = ["bedrooms", "bathrooms", "finishedsqft", "yearbuilt"]
ALPHA, L1_SHARE = 0.01, 0.5
TRAINING = "house_id % 10 < 7"
HELD_OUT = "house_id % 10 >= 7"


def log_valuations(spark: SparkSession, root: str, fitted_on: str | None = None) -> DataFrame:
    """``house_id``, label ``y`` and standardised ``FEATURES`` of listings that have all of them.

    Valuation and floor area are taken as natural logarithms, so listings where one
    of them isn't positive are left out. Means and population deviations are those of
    the rows that ``fitted_on`` selects, by default all.
    """
    rows = lin.complete_rows(read_table(spark, root, "houses", ["house_id", "zestimate"] + FEATURES), ["zestimate"] + FEATURES)
    rows = rows.where((F.col("zestimate") > 0) & (F.col("finishedsqft") > 0)).withColumn("finishedsqft", F.log("finishedsqft"))
    base = rows if fitted_on is None else rows.where(fitted_on)
    stats = base.agg(*(F.avg(c).alias(f"m_{c}") for c in FEATURES), *(F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES)).first()
    return rows.select("house_id", F.log("zestimate").alias("y"), *(((F.col(c) - stats[f"m_{c}"]) / (stats[f"s_{c}"] or 1.0)).alias(c) for c in FEATURES))


def elastic_net_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the valuation under a mixed absolute and squared penalty, one row per term."""
    intercept, w = lin.elastic_net(lin.moments(log_valuations(spark, root), FEATURES, "y"), ALPHA, L1_SHARE)
    return spark.createDataFrame([(t, float(c)) for t, c in zip(["intercept", *FEATURES], [intercept, *w])], "term string, coefficient double")


def minibatch_regression(spark: SparkSession, root: str, rate: float = 0.05, epochs: int = 20, batches: int = 20) -> DataFrame:
    """Valuation fitted by stochastic gradient steps, with cost and weights after each epoch.

    A listing's batch is its ``house_id`` modulo ``batches``; empty batches are skipped.
    """
    parts = lin.moments_by(log_valuations(spark, root), F.pmod("house_id", F.lit(batches)), FEATURES, "y")
    steps = lin.minibatch_descent(list(parts.values()), rate, epochs) if parts else ()
    columns = ", ".join(f"{c} double" for c in ["cost", "intercept", *FEATURES])
    return spark.createDataFrame([(epoch, cost, *map(float, w)) for epoch, cost, w in steps], f"epoch int, {columns}")


BASE_MODELS = ["least_squares", "elastic_net", "neighbors"]


def base_predictions(rows: DataFrame, folds: int = 5, k: int = 5) -> DataFrame:
    """``house_id``, ``y`` and each base model's prediction of it, for rows of ``log_valuations``.

    No model has seen the listing that it values here: held-out listings get models of
    all training rows. A training listing gets linear models of the other folds, whose
    moments are the whole's without its own fold's, and the mean of its neighbours
    without itself.
    """
    fold = F.floor(unit_position(F.col("house_id"), seed=5) * folds).cast("int")
    parts = lin.moments_by(rows.where(TRAINING), fold, FEATURES, "y")
    seen = {f: lin.total_moments(m for g, m in parts.items() if g != f) for f in parts if len(parts) > 1} | {-1: lin.total_moments(parts.values())}

    def fitted(coefficients: dict[int, np.ndarray]) -> Column:
        return F.coalesce(*(F.when(F.col("model") == f, lin.predict(w, FEATURES)) for f, w in coefficients.items()))

    def penalised(m: lin.Moments) -> np.ndarray:
        _, _, mean, deviation = lin.standardized_problem(m)
        intercept, w = lin.elastic_net(m, ALPHA, L1_SHARE)
        return np.array([intercept - (w / deviation) @ mean, *(w / deviation)])

    near = knn(rows, rows.where(TRAINING), "house_id", FEATURES, k, exclude_self=True, extra=["y"])
    means = near.groupBy(F.col("q_house_id").alias("house_id")).agg(F.avg("r_y").alias("neighbors"))
    modelled = rows.withColumn("model", F.when(F.expr(TRAINING), fold).otherwise(-1))
    linear = modelled.select("house_id", "y", fitted({f: lin.ols(m) for f, m in seen.items()}).alias("least_squares"), fitted({f: penalised(m) for f, m in seen.items()}).alias("elastic_net"))
    return stored(linear.join(means, "house_id"), "stacked_valuation")


def _stacked(spark: SparkSession, root: str) -> tuple[DataFrame, np.ndarray, float]:
    """Base predictions, and the final model's weights and intercept on them."""
    based = base_predictions(stored(log_valuations(spark, root, TRAINING), "stacked_valuation"))
    training = based.where(TRAINING)
    # The linear models nearly agree, so a penalty in proportion to the rows settles their shares.
    w, b, mean, deviation, middle, spread = epsilon_svr(training, BASE_MODELS, "y", reg=0.01 * training.count())
    weights = w * spread / deviation
    return based, weights, float(middle + spread * b - weights @ mean)


def stacked_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Value held-out listings by a robust linear model over the predictions of three base models."""
    based, weights, intercept = _stacked(spark, root)
    return based.where(HELD_OUT).select("house_id", F.exp(lin.predict([intercept, *weights], BASE_MODELS)).alias("prediction"))


def stacked_valuation_weights(spark: SparkSession, root: str) -> DataFrame:
    """How much the stacked valuation relies on each of its base models."""
    _, weights, _ = _stacked(spark, root)
    return spark.createDataFrame([(name, float(w)) for name, w in zip(BASE_MODELS, weights)], "model string, weight double")


SCORED = ["bathrooms", "bedrooms", "finishedsqft", "lastsoldprice", "latitude", "longitude", "totalrooms", "yearbuilt"]


def filled_by_regression(df: DataFrame, target: str, predictors: list[str], whole: bool = False) -> DataFrame:
    """``df`` with gaps of ``target`` predicted by least squares; a gap stays where a predictor is null."""
    fit = lin.moments(lin.complete_rows(df, [target, *predictors]), predictors, target)
    if not fit.n:
        return df
    predicted = lin.predict(lin.ols(fit), predictors)
    return df.withColumn(target, F.coalesce(target, F.round(predicted) if whole else predicted))


def filled_by_group_mean(df: DataFrame, columns: list[str], group: str) -> DataFrame:
    """``df`` with gaps of ``columns`` filled by the group's mean of known values; a gap stays where there is none."""
    means = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("of")).agg(*(F.avg(c).alias(f"mean_{c}") for c in columns))
    return df.join(means, F.col(group) == F.col("of"), "left").withColumns({c: F.coalesce(c, f"mean_{c}") for c in columns}).drop("of", *(f"mean_{c}" for c in columns))


def valuation_after_filling(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows and hold-out R-squared of the valuation model after each step of filling gaps.

    Each step fills on the result of the one before: floor area from other attributes,
    coordinates from the neighbourhood, total rooms from other attributes. ``r2_test``
    is null where the rows can't be fitted or scored.
    """
    steps = {
        "none": lambda h: h,
        "finishedsqft": lambda h: filled_by_regression(h, "finishedsqft", ["bathrooms", "bedrooms", "lastsoldprice", "totalrooms"]),
        "coordinates": lambda h: filled_by_group_mean(h, ["latitude", "longitude"], "neighborhood"),
        "totalrooms": lambda h: filled_by_regression(h, "totalrooms", ["bathrooms", "bedrooms", "lastsoldprice", "finishedsqft"], whole=True),
    }
    houses, found = read_table(spark, root, "houses", ["house_id", "neighborhood", "zestimate", *SCORED]), []
    for name, fill in steps.items():
        houses = stored(fill(houses), "valuation_after_filling")
        rows = lin.complete_rows(houses, ["zestimate", *SCORED])
        fit = lin.moments(rows.where(TRAINING), SCORED, "zestimate")
        error = F.col("zestimate") - (lin.predict(lin.ols(fit), SCORED) if fit.n > len(SCORED) else F.lit(None))
        test = F.when(F.expr(HELD_OUT), F.col("zestimate"))
        score = rows.agg(F.count("*"), (1 - F.sum(F.when(F.expr(HELD_OUT), error * error)) / F.nullif(F.var_pop(test) * F.count(test), F.lit(0.0)))).first()
        found.append((name, *score))
    return spark.createDataFrame(found, "step string, n_rows long, r2_test double")
