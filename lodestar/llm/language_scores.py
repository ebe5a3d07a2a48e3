"""How usual a text's word sequences are: n-gram scores with stupid backoff.

A word's score is the share of its context's occurrences that it follows. If the
rest of the corpus never has it there, the context loses its first word and the
score a factor ``BACKOFF`` (Brants et al. 2007). Each document is scored against all
others: its own n-grams don't count, or every unusual text would look certain.

The n-grams of all texts are far more rows than the texts have, so they travel packed:

1. Texts are dealt into parts of a bounded size. Each part counts its n-grams, which
   leaves a frequent one once a part, and sends them to buckets by their hash.
2. Each bucket is a piece of the count table. It adds up its n-grams and answers
   every part with the other parts' counts of those that the part sent.
3. Each part joins the answers to its n-grams and sums the scores per document.

An n-gram is known by its bucket and 40 more bits of its hash. Buckets have about
equally many n-grams at any size of the corpus, so two share a hash once in some
hundred thousand times, whatever the size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
# Bytes of text in a part; there are at least as many buckets as parts.
PART_BYTES = 6 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def word_positions(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts one after another, 0 before each text, and each position's text.

    Words are parted by ASCII white space and compared with A to Z in lower case.
    """
    import xxhash

    whole = pc.fill_null(texts, "").cast(pa.large_string()).combine_chunks()
    led = pc.binary_join_element_wise(pa.scalar("", whole.type), whole, pa.scalar(" ", whole.type))  # so an empty word comes first
    words = pc.ascii_split_whitespace(pc.ascii_lower(led))
    coded = pc.dictionary_encode(words.values)
    codes = coded.indices.to_numpy()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))[codes]
    starts = words.offsets.to_numpy()
    text_of = np.repeat(np.arange(len(whole), dtype=np.int32), np.diff(starts))
    stay = hashes != 0
    stay[starts[:-1]] = True
    return hashes[stay], text_of[stay]


def ngram_hashes(words: np.ndarray, order: int, bits: int) -> Iterator[np.ndarray]:
    """Hashes of the n-grams that end at each position, first of no word, then of one, up to ``order``.

    At a text's start stands the context that its first word has.
    """
    hashes, start = np.zeros(len(words), np.uint64), words == 0
    yield hashes
    for k in range(1, order + 1):
        hashes = np.concatenate([hashes[:1], mixed(hashes[:-1] * np.uint64(3) + words[1:] + np.uint64(k))])
        hashes[start] = mixed(np.array([k], np.uint64))
        yield hashes >> np.uint64(24 - bits)


def packed(values: np.ndarray) -> bytes:
    """Compressed integers, all first bytes before all second ones: the upper ones are mostly alike."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(piece: pa.Scalar, size: int) -> np.ndarray:
    """The ``size`` integers of a packed piece."""
    planes = pa.decompress(piece.as_buffer(), decompressed_size=8 * size, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def count_part(part: pa.Table, order: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of a part's texts with their counts, one row per length and bucket; sorted hashes are stored as steps."""
    words, number = word_positions(part["text"])[0], part["part"][0].as_py()
    for length, found in enumerate(ngram_hashes(words, order, bits)):
        hashes, counts = np.unique(found, return_counts=True)
        buckets, starts = np.unique(hashes >> np.uint64(40), return_index=True)
        pieces = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(hashes)])]
        inside = hashes & np.uint64((1 << 40) - 1)
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array([number] * len(pieces), pa.int32()),
                "length": pa.array([length] * len(pieces), pa.int32()),
                "bucket": pa.array(buckets.astype(np.int32)),
                "size": pa.array([p.stop - p.start for p in pieces], pa.int32()),
                "hashes": pa.array([packed(np.diff(inside[p], prepend=np.uint64(0))) for p in pieces], pa.binary()),
                "counts": pa.array([packed(counts[p]) for p in pieces], pa.binary()),
            }
        )


def add_up_bucket(bucket: pa.Table) -> pa.Table:
    """How often each part's n-grams of one length and bucket occur in the other parts, in the part's order."""
    sizes = bucket["size"].to_pylist()
    counts = np.concatenate([unpacked(x, n) for x, n in zip(bucket["counts"], sizes)])
    _, place = np.unique(np.concatenate([np.cumsum(unpacked(x, n)) for x, n in zip(bucket["hashes"], sizes)]), return_inverse=True)
    others = np.bincount(place, counts)[place].astype(np.int64) - counts
    ends = np.cumsum(sizes)
    return bucket.select(["part", "length", "bucket", "size"]).append_column("others", pa.array([packed(others[a:b]) for a, b in zip([0, *ends], ends)], pa.binary()))


def differs_from_last(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    found = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=found[1:])
    return found


def counts_elsewhere(hashes: np.ndarray, text_of: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How often the n-gram at each position occurs in other texts; ``others`` has the other parts' share for each distinct hash in order."""
    by_hash = np.argsort(hashes, kind="stable")  # equal n-grams of one text stay side by side
    new = differs_from_last(hashes[by_hash])
    runs = np.flatnonzero(new | differs_from_last(text_of[by_hash]))
    own = np.diff(runs, append=len(hashes))
    here = np.diff(np.flatnonzero(new), append=len(hashes))
    found = np.empty(len(hashes), np.int64)
    found[by_hash] = np.repeat(others + here, here) - np.repeat(own, own)
    return found


def score_part(part: pa.Table, answers: pa.Table, order: int, bits: int) -> pa.Table:
    """Words and summed log scores of each text of a part, one length of n-grams after another."""
    words, text_of = word_positions(part["text"])
    at, answers = np.flatnonzero(words), answers.sort_by([("length", "ascending"), ("bucket", "ascending")])
    for k, hashes in enumerate(ngram_hashes(words, order, bits)):
        told = answers.filter(pc.equal(answers["length"], k))
        counts = counts_elsewhere(hashes, text_of, np.concatenate([unpacked(x, n) for x, n in zip(told["others"], told["size"].to_pylist())]))
        if k == 0:
            # A word that no other text has scores as if seen once, one step further back.
            scores = (order * np.log(BACKOFF)) - np.log(np.maximum(counts[at], 1))
        else:
            seen = counts[at] > 0
            scores[seen] = (order - k) * np.log(BACKOFF) + np.log(counts[at[seen]] / contexts[at[seen] - 1])
        contexts = counts
    return pa.table(
        {
            "id": part["id"],
            "n_words": pa.array(np.bincount(text_of[at], minlength=len(part))),
            "log_score": pa.array(np.bincount(text_of[at], scores, len(part)), pa.float64()),
        }
    )


def language_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER) -> DataFrame:
    """``id``, ``n_words`` and ``log_score`` of each row of ``docs``, scored against all other rows.

    ``log_score`` is the sum of the words' natural log scores. A null or empty text
    has no words and the score 0; a repeated row counts as another text.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0] or 0
    parts = size // PART_BYTES + 1
    bits = (parts - 1).bit_length()
    read = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    dealt = read.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))
    counted = dealt.groupBy("part").applyInArrow(lambda part: pa.Table.from_batches(count_part(part, order, bits)), "part int, length int, bucket int, size int, hashes binary, counts binary")
    answers = counted.groupBy("length", "bucket").applyInArrow(add_up_bucket, "part int, length int, bucket int, size int, others binary")
    kind = read.schema["id"].dataType.simpleString()
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda part, answers: score_part(part, answers, order, bits), f"id {kind}, n_words long, log_score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's summed log score and its mean per word, null where there are no words."""
    scored = language_scores(read_table(spark, root, "documents", ["doc_id", "text"]))
    return scored.select(F.col("id").alias("doc_id"), "n_words", "log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))
