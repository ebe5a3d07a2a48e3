"""Toxic and worthless texts by a chain of linear classifiers.

Categories are predicted one after another, and each model also sees the earlier
categories' probabilities (Read et al. 2009). In training these come from models
that haven't seen the document, so a later model doesn't learn to rely on
overfitted scores. Texts are read as the sets of their words and word beginnings,
which carry over to inflected and compound forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.decontamination import normalised_words
from lodestar.llm.quality_rules import let
from lodestar.sources.tables import read_table

FEATURES = 1 << 18
BEGINNING = 6
# At most so many labelled documents train the models: those of smallest hashed id.
LABELLED = 10_000
FOLDS = 3


def text_features(text: Column) -> Column:
    """Distinct hashed features of a text: its words and their first letters."""
    hashed = lambda x, kind: F.pmod(F.xxhash64(F.lit(kind), x), F.lit(FEATURES)).cast("int")
    both = lambda w: F.concat(F.transform(w, lambda x: hashed(x, 0)), F.transform(w, lambda x: hashed(F.left(x, F.lit(BEGINNING)), 1)))
    return let(F.array_distinct(normalised_words(text)), lambda w: F.array_distinct(both(w)))


@dataclass(frozen=True)
class LinearModel:
    """Logistic model over present features and the chain's earlier log odds."""

    weights: np.ndarray
    bias: float
    chained: np.ndarray

    def log_odds(self, features: np.ndarray, starts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Of documents whose features lie one after another, from ``starts`` on; each has a closing entry of 0."""
        return np.add.reduceat(self.weights[features], starts) + self.bias + earlier @ self.chained


def fit_linear(features: np.ndarray, starts: np.ndarray, earlier: np.ndarray, labels: np.ndarray, rounds: int = 60) -> LinearModel:
    """Logistic regression on features scaled by their log-count ratio (Wang and Manning 2012)."""
    sizes = np.diff([*starts, len(features)])
    label_of = np.repeat(labels, sizes)
    positive = np.bincount(features[label_of == 1], minlength=FEATURES + 1)
    negative = np.bincount(features[label_of == 0], minlength=FEATURES + 1)
    scale = np.log((positive + 1) / (labels.sum() + 2)) - np.log((negative + 1) / ((1 - labels).sum() + 2))
    scale[(positive + negative < 4) | (np.abs(scale) < 1)] = 0
    scale[FEATURES] = 0
    useful = scale[features] != 0
    rows, columns = np.repeat(np.arange(len(labels)), sizes)[useful], features[useful]
    values = scale[columns]
    weights, bias, chained = np.zeros(FEATURES + 1), 0.0, np.zeros(earlier.shape[1])
    seen = [np.full(FEATURES + 1, 1e-6), 1e-6, np.full(earlier.shape[1], 1e-6)]
    for _ in range(rounds):  # AdaGrad over all rows
        odds = np.bincount(rows, weights[columns] * values, len(labels)) + bias + earlier @ chained
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
        slopes = [np.bincount(columns, error[rows] * values, FEATURES + 1) + 1e-5 * weights, error.sum(), earlier.T @ error + 1e-4 * chained]
        seen = [s + g * g for s, g in zip(seen, slopes)]
        steps = [0.3 * g / np.sqrt(s) for s, g in zip(seen, slopes)]
        weights, bias, chained = weights - steps[0], bias - steps[1], chained - steps[2]
    return LinearModel((weights * scale).astype(np.float32), float(bias), chained)


def fit_chain(labelled: DataFrame, categories: list[str]) -> list[LinearModel]:
    """One model per category, in order, from rows of ``id``, ``features`` and the categories' 0/1 labels.

    Rows without all labels are left out. Training reads at most ``LABELLED`` rows,
    which is all the driver holds.
    """
    rows = labelled.dropna(subset=categories).orderBy(F.xxhash64("id"), "id").limit(LABELLED).select("features", *categories).toArrow()
    features, starts = flat(rows.column("features").combine_chunks())
    labels = [rows.column(c).to_numpy().astype(float) for c in categories]
    fold = np.arange(len(rows)) % FOLDS
    earlier, models = np.zeros((len(rows), 0)), []
    sizes = np.diff([*starts, len(features)])
    for label in labels:
        if len(rows) == 0 or label.min() == label.max():
            models.append(LinearModel(np.zeros(FEATURES + 1, np.float32), 8.0 if len(rows) and label[0] else -8.0, np.zeros(earlier.shape[1])))
            unseen = np.full(len(rows), models[-1].bias)
        else:
            unseen = np.empty(len(rows))
            for k in range(FOLDS):
                part = lambda inside: (features[np.repeat(inside, sizes)], np.cumsum([0, *sizes[inside][:-1]]), earlier[inside])
                unseen[fold == k] = fit_linear(*part(fold != k), label[fold != k]).log_odds(*part(fold == k))
            models.append(fit_linear(features, starts, earlier, label))
        earlier = np.column_stack([earlier, np.clip(unseen, -8, 8)])
    return models


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All features in one array and where each document's start; a closing entry keeps empty ones in place."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    return np.insert(values[ends[0] : ends[-1]], ends[1:] - ends[0], FEATURES), ends[:-1] - ends[0] + np.arange(len(ends) - 1)


def chain_probabilities(features: str | Column, models: list[LinearModel]) -> Column:
    """Column with the probability of each of the chain's categories. The models are of fixed size, a megabyte each."""

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            earlier = np.zeros((len(batch), 0))
            for model in models if len(batch) else ():
                earlier = np.column_stack([earlier, np.clip(model.log_odds(*flat(batch), earlier), -8, 8)])
            yield pa.array(list(1 / (1 + np.exp(-earlier))), pa.list_(pa.float64()))

    return predict(features)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probabilities of being worthless and toxic, and whether it counts as toxic.

    One row per row of ``documents``; a null text has no features and gets the base rates.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "quality", "toxic"]).withColumn("worthless", 1 - F.col("quality")).dropna()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    labelled = docs.join(chosen, "doc_id").select(F.col("doc_id").alias("id"), text_features(F.col("text")).alias("features"), "worthless", "toxic")
    models = fit_chain(labelled, ["worthless", "toxic"])
    scored = docs.select("doc_id", chain_probabilities(text_features(F.col("text")), models).alias("p"))
    return scored.select("doc_id", F.get("p", F.lit(0)).alias("p_worthless"), F.get("p", F.lit(1)).alias("p_toxic"), (F.get("p", F.lit(1)) >= 0.5).alias("toxic"))
