"""Texts, vectors and stored web pages: mentions, sentences, margins and table cells."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lodestar.functions.structured import extract_mentions, matrix_margins
from lodestar.functions.text import sentences
from lodestar.sources.html_tables import extract_html_tables as _extract
from lodestar.sources.tables import read_table

# No digit may stand directly before or after a match.
MENTIONS = {
    "phone": r"(?<![0-9])\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}(?![0-9])",
    "ipv4": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
}


def extract_html_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table cell of every stored page as page, table, row, column and text."""
    return _extract(read_table(spark, root, "pages", ["page_id", "html"]))


def text_mentions(spark: SparkSession, root: str, patterns: Mapping[str, str] = MENTIONS) -> DataFrame:
    """Every phone number and network address that a document's text mentions, in order."""
    return extract_mentions(read_table(spark, root, "documents", ["doc_id", "text"]), "doc_id", "text", patterns)


def document_sentences(spark: SparkSession, root: str) -> DataFrame:
    """The sentences of every document, one row each."""
    return sentences(read_table(spark, root, "documents", ["doc_id", "text"]), "doc_id", "text")


DOCUMENT_SENTENCES_SQL = r"""
WITH pieces AS (
  SELECT doc_id, list_filter(list_transform(string_split_regex(text, '[.!?]+[ \t\n\r]'), lambda s: trim(s, ' ' || chr(9) || chr(10) || chr(13))), lambda s: s <> '') AS found
  FROM documents WHERE text IS NOT NULL)
SELECT doc_id, unnest(range(1, len(found) + 1))::INT AS sentence_no, unnest(found) AS sentence FROM pieces
"""


def vector_margins(spark: SparkSession, root: str) -> DataFrame:
    """Row, column and grand totals of the embedding matrix, marking the largest on each axis."""
    return matrix_margins(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")


VECTOR_MARGINS_SQL = """
WITH elements AS (
  SELECT vec_id, unnest(range(1, len(embedding) + 1)) AS place, unnest(embedding)::DOUBLE AS x FROM embeddings),
margins AS (
  SELECT 'row' AS axis, vec_id::BIGINT AS position, sum(x) AS total, avg(x) AS mean FROM elements WHERE x IS NOT NULL GROUP BY vec_id
  UNION ALL SELECT 'column', place::BIGINT, sum(x), avg(x) FROM elements WHERE x IS NOT NULL GROUP BY place
  UNION ALL SELECT 'all', NULL, sum(x), avg(x) FROM elements HAVING count(x) > 0)
SELECT axis, position, total, mean, total = max(total) OVER (PARTITION BY axis) AS is_largest FROM margins
"""
