"""Benchmark decontamination: find passages of benchmark items in training documents.

Every run of ten words of an item is a window (a shorter item is one window). The
distinct windows' hashes are broadcast, all windows of all documents are looked up
in them, and a hit counts only if the words themselves are equal. Documents are
never shuffled for the search: only hits are.

The broadcast is bounded: a benchmark larger than ``BROADCAST_BYTES`` is searched in
as many blocks, each a pass over the documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.quality_rules import let
from lodestar.sources.tables import read_table

WINDOW = 10
# Words are made of a to z, digits and everything beyond ASCII; all else of ASCII parts them.
BETWEEN_WORDS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
BROADCAST_BYTES = 64 << 20


def normalised_words(text: Column) -> Column:
    """Words of a text with A to Z in lower case; a null text has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    spaced = F.translate(text, string.ascii_uppercase + BETWEEN_WORDS, string.ascii_lowercase + " " * len(BETWEEN_WORDS))
    return F.regexp_extract_all(spaced, F.lit("[^ ]+"), F.lit(0))


def windows_of(hashes: Column, n: int) -> Column:
    """Hash, first word and length of every run of ``n`` words, given the words' hashes."""
    first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
    return F.transform(first, lambda _, i: F.struct(F.xxhash64(*(F.get(hashes, i + k) for k in range(n))).alias("h"), i.alias("i"), F.lit(n).alias("n")))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def item_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct windows of all items: ``h``, ``n``, their ``run`` of words and the ``items`` that have them."""
    words = benchmark.select(F.col(id_column).cast("string").alias("item"), normalised_words(F.col(text_column)).alias("words"))
    sized = words.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(WINDOW)))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1), lambda i: F.slice("words", i, F.col("n")))
    runs = sized.select("item", "n", F.explode(runs).alias("run"))
    whole = let(word_hashes(F.col("run")), lambda h: F.coalesce(*(F.when(F.size(h) == n, F.get(windows_of(h, n), F.lit(0)).getField("h")) for n in range(1, WINDOW + 1))))
    return runs.groupBy("n", "run").agg(F.collect_set("item").alias("items")).withColumn("h", whole)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Benchmark passages in ``docs``, one row per document that has any.

    ``id`` and ``text_hash`` name the document, ``spans`` lists the windows hit as
    (first word, end), ``n_hit`` counts their words once and ``items`` lists the
    items whose windows occur, as sorted strings. Items with a null id are searched
    for but not listed; null texts hold and match nothing.
    """
    windows = item_windows(benchmark)
    sizes = windows.groupBy("n").agg(F.sum(100 + 32 * F.size("run") + F.length(F.array_join("run", "")) * 4 + 40 * F.size("items"))).collect()
    blocks = max(1, -(-sum(row[1] for row in sizes) // BROADCAST_BYTES))
    read = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), normalised_words(F.col(text_column)).alias("words"))
    lengths = [row["n"] for row in sizes]
    looked_up = read.withColumn("found", let(word_hashes(F.col("words")), lambda h: F.concat(*(windows_of(h, n) for n in lengths)) if lengths else F.array().cast("array<struct<h:long,i:int,n:int>>")))
    looked_up = looked_up.select("id", "text_hash", "words", F.explode_outer("found").alias("w"))
    hits = None
    for block in range(blocks):
        part = windows.where(F.pmod("h", F.lit(blocks)) == block).withColumnRenamed("n", "size")
        same = (F.col("w.h") == F.col("h")) & (F.col("w.n") == F.col("size")) & (F.slice("words", F.col("w.i") + 1, F.col("w.n")) == F.col("run"))
        found = looked_up.join(F.broadcast(part), same).select("id", "text_hash", F.col("w.i").alias("first"), (F.col("w.i") + F.col("w.n")).alias("end"), "items")
        hits = found if hits is None else hits.unionByName(found)
    grouped = hits.groupBy("id", "text_hash").agg(F.collect_set(F.struct("first", "end")).alias("all"), F.collect_set("items").alias("items"))

    def covered(state: Column, span: Column) -> Column:
        new = F.greatest(span.getField("end") - F.greatest(span.getField("first"), state.getField("end")), F.lit(0))
        return F.struct((state.getField("n") + new).alias("n"), F.greatest(state.getField("end"), span.getField("end")).alias("end"))

    return grouped.select(
        "id",
        "text_hash",
        F.array_sort("all").alias("spans"),
        F.aggregate(F.array_sort("all"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), covered, lambda s: s.getField("n")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` that hold no benchmark passage; their columns stay as they are."""
    hits = benchmark_hits(docs, benchmark, id_column, text_column)
    same = docs[id_column].eqNullSafe(hits["id"]) & (F.xxhash64(docs[text_column]) == hits["text_hash"])
    return docs.join(hits, same, "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many lie in benchmark passages, and from how many items.

    One row per row of ``documents``, repeated rows included; a null text has no
    words. ``items_sha256`` is the digest of the items' sorted ids joined by commas.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    hits = benchmark_hits(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    counted = docs.select("doc_id", F.xxhash64("text").alias("hashed"), F.size(normalised_words(F.col("text"))).alias("n_words"))
    joined = counted.join(hits, counted["doc_id"].eqNullSafe(hits["id"]) & (F.col("hashed") == F.col("text_hash")), "left")
    return joined.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", F.array().cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
