"""Neighbour-based jobs: k-th neighbour distances, density clusters, k-NN votes, silhouettes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.models.clustering import dbscan, silhouette
from lodestar.models.linear import complete_rows
from lodestar.models.neighbors import knn
from lodestar.sources.tables import read_table

COORDS = ["latitude", "longitude"]


def _located(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    h = read_table(spark, root, "houses", ["house_id"] + COORDS + (extra or []))
    return complete_rows(h, COORDS)


def neighbor_outliers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Distance of each located listing to its k-th nearest other listing (NULL with fewer than k others).

    Identical coordinates are collapsed to one site with its multiplicity,
    so a location shared by many listings is one row in the neighbour join.
    Other listings at the same site are at distance 0; beyond them, the k
    nearest other sites always hold the k nearest other listings, and their
    multiplicities are accumulated in distance order.
    """
    pts = _located(spark, root)
    sites = pts.groupBy(*COORDS).agg(F.min("house_id").alias("site"), F.count(F.lit(1)).alias("mult"))
    near = knn(sites, sites, "site", COORDS, k, exclude_self=True, extra=["mult"])
    order = Window.partitionBy("q_site").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("__cum", F.sum("r_mult").over(order))
    own = sites.select(F.col("site").alias("q_site"), (F.lit(k) - (F.col("mult") - 1)).alias("__need"))
    reach = near.join(own, "q_site").filter(F.col("__cum") >= F.col("__need")).groupBy("q_site").agg(F.min("dist").alias("__d"))
    per_site = sites.join(own.withColumnRenamed("q_site", "site"), "site").join(reach.withColumnRenamed("q_site", "site"), "site", "left")
    kdist = F.when(F.col("__need") <= 0, F.lit(0.0)).otherwise(F.col("__d"))
    return pts.join(per_site.select(*COORDS, kdist.alias("kdist")), COORDS).select("house_id", "kdist")


def dbscan_locations(spark: SparkSession, root: str, eps: float = 0.002, min_samples: int = 10) -> DataFrame:
    """Density clusters of listing coordinates with core, border and noise points."""
    return dbscan(_located(spark, root), "house_id", COORDS, eps, min_samples)


def silhouette_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of neighbourhoods taken as clusters of listing coordinates."""
    pts = _located(spark, root, ["neighborhood"]).filter(F.col("neighborhood").isNotNull())
    return silhouette(pts, COORDS, "neighborhood")


KNN_FEATURES = ["limit_balance", "pay_0", "pay_2", "bill_amt1", "pay_amt1"]
LABEL = "default_payment_next_month"


def _scaled_by(rows: DataFrame, train: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with ``features`` standardised by the mean and population deviation of ``train``."""
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    return rows.withColumns({c: (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"] or 1.0) for c in features})


def default_nearest_neighbors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Majority vote of the five nearest training accounts (standardised features, ties by smaller id)."""
    acc = complete_rows(read_table(spark, root, "credit_accounts", ["id", LABEL] + KNN_FEATURES), KNN_FEATURES)
    training = F.col("id") % 10 < 7
    scaled = _scaled_by(acc, acc.filter(training), KNN_FEATURES)
    near = knn(scaled.filter(~training), scaled.filter(training), "id", KNN_FEATURES, k, extra=[LABEL])
    votes = near.groupBy(F.col("q_id").alias("id")).agg(F.sum(F.col(f"r_{LABEL}")).cast("int").alias("votes_1"))
    return votes.select("id", "votes_1", (F.col("votes_1") >= (k + 1) // 2).cast("int").alias("prediction"))


COMPARED = ["bedrooms", "finishedsqft", "latitude", "longitude"]


def comparable_valuation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Value held-out listings by the mean valuation of their five most similar training listings.

    Similar means near in standardised bedrooms, floor area and location; equally
    near listings count by smaller ``house_id``.
    """
    rows = complete_rows(read_table(spark, root, "houses", ["house_id", "zestimate"] + COMPARED), ["zestimate"] + COMPARED)
    training = F.col("house_id") % 10 < 7
    scaled = _scaled_by(rows, rows.filter(training), COMPARED)
    near = knn(scaled.filter(~training), scaled.filter(training), "house_id", COMPARED, k, extra=["zestimate"])
    return near.groupBy(F.col("q_house_id").alias("house_id")).agg(
        F.avg("r_zestimate").alias("prediction"),
        F.max(F.when(F.col("rank") == 1, F.col("r_house_id"))).alias("nearest_id"),
    )
