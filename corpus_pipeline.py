"""From raw documents to token ids for training, stage by stage.

Each stage takes what the one before kept, stored as Parquet, and all but the last
return the columns of ``documents``, so stages can be rerun, left out or reordered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.decontamination import drop_contaminated
from lodestar.llm.near_duplicates import drop_near_duplicates
from lodestar.llm.personal_data import mask_personal_data
from lodestar.llm.piece_encoding import decode_pieces, encode_pieces
from lodestar.llm.quality_rules import keep_good_documents
from lodestar.llm.workers import tokenizer_file
from lodestar.session import work_path
from lodestar.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = docs.select("doc_id", "lang", "source", "text", encode_pieces("text", model).alias("ids"))
    exact = decode_pieces("ids", model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("piece encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result in the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_path(spark, "corpus_pipeline", sf_dir, uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
