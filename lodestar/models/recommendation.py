"""Ratings predicted from the tastes that users share, and each user's best unrated items.

A prediction is the mean rating, plus how far the item and the user usually lie
from it, plus the product of their factors, which alternating least squares learns
from what remains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import stored

PULL = 20  # ratings at the mean that each user and item is taken to have besides its own
USERS, ITEMS = 2048, 4096  # that meet in a task
SCORED = 64  # users whose scores of all these items are held at a time


@dataclass(frozen=True)
class Tastes:
    """A fitted model: the mean, and a ``bias`` and ``factors`` for each user and item."""

    mean: float
    users: DataFrame
    items: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of user_id and movie_id with ``predicted``; an unknown user or item counts as an average one."""
        users = self.users.select("user_id", F.col("bias").alias("user_bias"), F.col("factors").alias("user_factors"))
        known = pairs.join(users, "user_id", "left").join(self.items, "movie_id", "left")
        product = F.aggregate(F.zip_with("user_factors", "factors", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
        parts = [F.coalesce(c, F.lit(0.0)) for c in (F.col("user_bias"), F.col("bias"), product)]
        return known.select(*pairs.columns, (F.lit(self.mean) + sum(parts[1:], parts[0])).alias("predicted"))

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Root mean squared errors over ``ratings`` of the model and of always predicting its mean."""
        off = lambda guess: F.sqrt(F.avg((F.col("rating") - guess) ** 2))
        return self.predict(ratings).agg(F.count("*").alias("ratings"), off(F.col("predicted")).alias("rmse"), off(F.lit(self.mean)).alias("rmse_of_mean"))

    def best_unrated(self, ratings: DataFrame, items: DataFrame, k: int) -> DataFrame:
        """Each user's ``k`` highest predictions among the rated ``items`` that are new to them, ranked; ties to the smaller id.

        Blocks of users meet blocks of items, so a task holds one of each
        however many there are, and only ``k`` rows a user leave a block.
        """
        offered = self.items.join(items.distinct(), "movie_id", "left_semi")
        user_blocks, item_blocks = (max(1, -(-df.count() // size)) for df, size in ((self.users, USERS), (offered, ITEMS)))
        block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        seen = ratings.groupBy("user_id", block("movie_id", item_blocks).alias("ib")).agg(F.collect_list("movie_id").alias("seen"))
        left = self.users.withColumns({"ub": block("user_id", user_blocks), "ib": every(item_blocks)}).join(seen, ["user_id", "ib"], "left")
        right = offered.withColumns({"ib": block("movie_id", item_blocks), "ub": every(user_blocks)})
        scored = left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInPandas(
            best_of_block(self.mean, k), "user_id long, movie_id long, predicted double"
        )
        order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), "movie_id")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_of_block(mean: float, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Function giving the ``k`` best unseen items of one block for each user of another."""

    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": [], "movie_id": [], "predicted": []})
        items = items.sort_values("movie_id")
        ids, factors, bias = items.movie_id.to_numpy(), np.stack(items.factors).astype(float).T, items.bias.to_numpy()
        found = []
        for at in range(0, len(users), SCORED):
            some = users.iloc[at : at + SCORED]
            scores = np.stack(some.factors).astype(float) @ factors
            scores += mean + some.bias.to_numpy()[:, None] + bias
            for row, seen in zip(scores, some.seen):
                if seen is not None:
                    row[np.isin(ids, seen)] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            highest = np.take_along_axis(scores, top, 1)
            row, column = np.nonzero(np.isfinite(highest))
            found.append(pd.DataFrame({"user_id": some.user_id.to_numpy()[row], "movie_id": ids[top[row, column]], "predicted": highest[row, column]}))
        return pd.concat(found)

    return best


def fit_tastes(ratings: DataFrame, rank: int = 8, penalty: float = 0.3, steps: int = 10, seed: int = 7) -> Tastes:
    """Fit biases and factors to ``ratings`` (user_id, movie_id, rating), one row per user and item.

    Ids must fit into 32 bits, as MLlib's factorisation requires.
    """
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    usual = lambda df, key: df.groupBy(key).agg((F.sum("rest") / (F.count("*") + PULL)).alias("bias"))
    rest = ratings.select("user_id", "movie_id", (F.col("rating") - mean).alias("rest"))
    items = stored(usual(rest, "movie_id"), "item_biases")
    rest = rest.join(items, "movie_id").select("user_id", "movie_id", (F.col("rest") - F.col("bias")).alias("rest"))
    users = stored(usual(rest, "user_id"), "user_biases")
    rest = rest.join(users, "user_id").select("user_id", "movie_id", (F.col("rest") - F.col("bias")).alias("rest"))
    model = ALS(userCol="user_id", itemCol="movie_id", ratingCol="rest", rank=rank, regParam=penalty, maxIter=steps, seed=seed).fit(rest)
    factors = lambda df, key: df.select(F.col("id").cast("long").alias(key), F.col("features").alias("factors"))
    return Tastes(
        mean,
        stored(users.join(factors(model.userFactors, "user_id"), "user_id"), "user_tastes"),
        stored(items.join(factors(model.itemFactors, "movie_id"), "movie_id"), "item_tastes"),
    )
