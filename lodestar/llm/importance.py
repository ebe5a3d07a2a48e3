"""Importance resampling: draw the documents that look most like a target set.

Texts are bags of hashed word runs. A bucket's gain is how much more frequent it is
in the target texts than in the corpus, on a log scale, and a document's weight sums
the gains of its runs (Xie et al. 2023). Adding noise of the Gumbel distribution to
the weights and keeping the largest draws without replacement.

Weights are summed by bits: a document's counts become bit planes, one bit for each
bucket, and so do the gains. The set bits that two planes share, times both planes'
powers of two, add up to the exact weight, so no order of summation changes it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.workers import kept_by_worker
from lodestar.operators.windows import global_ordinal
from lodestar.session import stored
from lodestar.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
# Documents whose counts are held side by side, and bytes of text in a piece, unless one text is longer.
BLOCK, PIECE_BYTES = 64, 4 << 20
# Bytes of words, with A to Z in lower case; all others part words.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def shift_table(length: int) -> np.ndarray:
    """What ``length`` more bytes make of a CRC-32, for each value of each of its four bytes."""

    def make() -> np.ndarray:
        zeros = bytes(length)
        still = zlib.crc32(zeros)
        table = np.zeros((4, 256), np.uint32)
        for bit in range(32):
            place, first = divmod(bit, 8)
            table[place, 1 << first : 2 << first] = table[place, : 1 << first] ^ np.uint32(zlib.crc32(zeros, 1 << bit) ^ still)
        return table

    return kept_by_worker(("crc shift", length), make) if length < 256 else make()


def joined_crcs(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of byte strings put together, from those of their parts."""
    lengths, which = np.unique(right_sizes, return_inverse=True)
    tables = np.array([shift_table(int(n)) for n in lengths], np.uint32).reshape(-1, 4, 256)
    found = right.copy()
    for place in range(4):
        found ^= tables[which, place, left >> np.uint32(8 * place) & np.uint32(255)]
    return found


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of each run of up to three words of ``texts``, and each text's number of words.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``BUCKETS``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = LOWERED[np.frombuffer(data, np.uint8)[starts[0] : starts[-1]]] if data else np.zeros(0, np.uint8)
    starts = starts - starts[0]
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][np.diff(starts) > 0]
    begins[edges] = inside[edges]  # words end with their text
    at = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(inside)[at] - 1, np.count_nonzero(inside)).astype(np.int64)
    text_of = np.searchsorted(starts, at, "right") - 1
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    known, codes, sizes = words.dictionary.to_pylist(), words.indices.to_numpy(), np.diff(offsets)
    crcs = np.array([zlib.crc32(w) for w in known], np.uint32)[codes]
    spaced = np.array([zlib.crc32(b" " + w) for w in known], np.uint32)[codes]
    found, owners = [crcs], [text_of]
    for more in range(1, LONGEST_RUN):
        whole = text_of[more:] == text_of[:-more] if len(text_of) > more else np.zeros(0, bool)
        crcs = joined_crcs(crcs[:-1], spaced[more:], sizes[more:] + 1)
        found.append(crcs[whole])
        owners.append(text_of[more:][whole])
    return np.concatenate(found) % np.uint32(BUCKETS), np.concatenate(owners), np.bincount(text_of, minlength=len(texts))


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded text size; a long text makes one of its own."""
    first = held = 0
    for k, size in enumerate(pc.binary_length(batch.column("text")).fill_null(0).to_pylist()):
        if k > first and held + size > PIECE_BYTES:
            yield batch.slice(first, k - first)
            first, held = k, 0
        held += size
    if len(batch):
        yield batch.slice(first)


def bucket_totals(docs: DataFrame) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                totals += np.bincount(word_runs(piece.column("text"))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": totals})

    summed = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in summed.collect():  # one row for each bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray, n_planes: int) -> np.ndarray:
    """Rows of integers as 64-bit words of bits: first each row's lowest bits, then the next ones."""
    bits = np.packbits(np.stack([(values >> k & 1).astype(bool) for k in range(n_planes)], axis=-2), axis=-1)
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 8) * 8), np.uint8)
    padded[..., : bits.shape[-1]] = bits
    return padded.view(np.uint64)


def summed_gains(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Each row's sum of counts times gains, where ``gains`` are the bit planes of two's complements."""
    planes = bit_planes(counts, max(int(counts.max(initial=0)).bit_length(), 1))
    total = np.zeros(len(counts), np.int64)
    for high in range(planes.shape[1]):
        for k, gain in enumerate(gains):
            shared = np.bitwise_count(planes[:, high] & gain).sum(axis=1, dtype=np.int64)
            total += -(shared << high + k) if k == len(gains) - 1 else shared << high + k
    return total


def importance_weights(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of each row of ``docs`` towards the texts of ``target``.

    Words are runs of digits, letters a to z in either case, and characters beyond
    ASCII. Texts without words, and null ones, have no features and the weight 0.
    Repeated rows count each time.
    """
    read = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    gains = bucket_gains(bucket_totals(read), bucket_totals(target.select(F.col(text_column).cast("string").alias("text"))))
    width = int(np.abs(gains).max()).bit_length() + 1
    planes = bit_planes(gains[None] & (1 << width) - 1, width)[0]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                buckets, owners, n_words = word_runs(piece.column("text"))
                order = np.argsort(owners, kind="stable")
                buckets, owners = buckets[order], owners[order]
                weights = np.zeros(len(piece), np.int64)
                for first in range(0, len(piece), BLOCK):
                    a, b = np.searchsorted(owners, [first, first + BLOCK])
                    size = min(BLOCK, len(piece) - first)
                    counts = np.bincount((owners[a:b] - first) * BUCKETS + buckets[a:b], minlength=size * BUCKETS).reshape(size, BUCKETS)
                    weights[first : first + size] = summed_gains(counts, planes)
                yield pa.RecordBatch.from_pydict({"id": piece.column("id"), "n_words": n_words, "n_features": np.bincount(owners, minlength=len(piece)), "weight": weights})

    kind = read.schema["id"].dataType.simpleString()
    return read.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(id_column: str, seed: int = SEED) -> Column:
    """Thousandths of repeatable Gumbel noise for each id; a null id is written as nothing."""
    written = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(written, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def drawn_documents(weighed: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` with ``score`` and ``rank``: 1 for the first document drawn, null for those not drawn.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn,
    rounded down, by falling score and then rising id, null ids first. Only documents
    that may be among them are ordered, in ranges that are ranked apart.
    """
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise("id", seed)), "importance")
    eligible = F.col("n_words") >= least_words
    n = scored.where(eligible).count()
    # The quantile's error is half of its margin, so at least as many as needed lie above it.
    share = max(0.0, 1 - percent / 100 - 0.01 - 2 / max(n, 1))
    bound = scored.where(eligible).approxQuantile("score", [share], 0.005)
    near = eligible & (F.col("score") >= F.lit(bound[0] if bound else 0.0))
    ordered = global_ordinal(scored.where(near).withColumn("order", F.struct(-F.col("score"), F.col("id"))), "order", "place", kind="long").drop("order")
    ranked = ordered.withColumn("rank", F.when(F.col("place") < n * percent // 100, F.col("place") + 1)).drop("place")
    return ranked.unionByName(scored.where(~near).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of each of ``documents`` towards the benchmark's texts, and its rank if it is drawn."""
    weighed = importance_weights(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["text"]))
    return drawn_documents(weighed).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
