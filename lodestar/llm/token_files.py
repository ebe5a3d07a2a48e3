"""Token-id files: one concatenated id array with Elias-Fano document boundaries.

Documents are tokenized in ascending order of their id and stored as blocks, one
row of a Parquet file each, so that Spark's writer commits them on any file
system and a lost executor repeats only its own blocks. A block holds

* ``shard``, ``block``, ``before``: its place, and the ids before it in its shard;
* ``doc_ids``: its documents in order;
* ``ids``: their token ids, end ids included, as little-endian integers of
  ``width`` bytes;
* ``lows``, ``highs``: the documents' ends in ``ids`` as an Elias-Fano sequence
  (Elias 1974, Fano 1971), about 2 + log2(ids / documents) bits each.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.workers import kept_by_worker, tokenizer_file
from lodestar.session import work_path
from lodestar.sources.tables import read_table

# How byte-level BPE vocabularies of the common kind split a text before merging: for
# any text, and the same for texts of Latin letters, which is twice as fast.
SPLIT = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
LATIN_SPLIT = rf" ?[{LATIN}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s0-9{LATIN}]+|\s+(?!\S)|\s+"
BEYOND_LATIN = "[¹²³¼½¾ɐ-\U0010ffff]"
# Characters that split libraries disagree about; the tokenizer splits such a text itself.
UNCLEAR = "[\x1c-\x1f\x85]"
# Ids after which a block is closed; a longer document makes a block of its own.
BLOCK_IDS = 1 << 18
# A worker remembers the ids of at most twice so many split words, dropping those not met lately.
REMEMBERED = 450_000
BLOCKS = "shard int, block long, before long, n_ids long, width int, doc_ids array<long>, low_bits int, lows binary, highs binary, ids binary"


class EliasFano:
    """A rising sequence of integers in near-minimal space, with access by position.

    The ``low_bits`` lower bits of each value are packed side by side; the rest
    is written in unary, so the k-th value's upper part is the position of the
    k-th set bit less k.
    """

    SAMPLE = 64  # bytes of ``highs`` for each entry of the select directory

    def __init__(self, low_bits: int, lows: bytes, highs: bytes):
        self.low_bits, self.lows = low_bits, np.frombuffer(lows, np.uint8)
        self.highs = np.frombuffer(highs, np.uint8)
        ones = np.bitwise_count(self.highs).astype(np.int64)
        self.ones_before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), self.SAMPLE)))]) if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode rising non-negative ``values``."""
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, b"", b"")
        low_bits = max(0, int((int(values[-1]) + 1) // len(values)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        highs = np.zeros((int(values[-1]) >> low_bits) + len(values), np.uint8)
        highs[(values >> low_bits) + np.arange(len(values))] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(low_bits, pack(lows), pack(highs))

    def __len__(self) -> int:
        return int(self.ones_before[-1])

    def select(self, k: int) -> int:
        """The k-th value, from one directory entry and the few bytes below it."""
        entry = int(np.searchsorted(self.ones_before, k, "right")) - 1
        first = entry * self.SAMPLE
        bits = np.unpackbits(self.highs[first : first + self.SAMPLE], bitorder="little")
        high = first * 8 + int(np.flatnonzero(bits)[k - self.ones_before[entry]]) - k
        at = k * self.low_bits
        part = np.unpackbits(self.lows[at // 8 : (at + self.low_bits + 7) // 8], bitorder="little")
        low = part[at % 8 : at % 8 + self.low_bits].astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return (high << self.low_bits) + int(low)

    def values(self) -> np.ndarray:
        """All values."""
        count = len(self)
        high = np.flatnonzero(np.unpackbits(self.highs, bitorder="little")) - np.arange(count)
        bits = np.unpackbits(self.lows, count=count * self.low_bits, bitorder="little").reshape(count, self.low_bits)
        return (high << self.low_bits) + bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


class ByteLevelEncoder:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of split words."""

    def __init__(self, file: str):
        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.split, self.split_latin = regex.compile(SPLIT).findall, re.compile(LATIN_SPLIT).findall
        # A text that holds an added token, such as an end mark, is encoded whole as well.
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.beyond, self.unclear = re.compile(BEYOND_LATIN).search, re.compile("|".join([UNCLEAR, *added])).search
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        pack = {2: "H", 4: "I"}[self.width]
        return [array(pack, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian integers of ``width`` bytes."""
        if self.unclear(text):
            return self.encode_all([text])[0]
        words = (self.split if self.beyond(text) else self.split_latin)(text)
        found = list(map(self.words.get, words))
        missing = [k for k, ids in enumerate(found) if ids is None]
        if missing:
            ids_of = {word: self.older.get(word) for word in {words[k] for k in missing}}
            new = [word for word, ids in ids_of.items() if ids is None]
            ids_of.update(zip(new, self.encode_all(new)))
            for k in missing:
                found[k] = ids_of[words[k]]
            if len(self.words) + len(ids_of) > REMEMBERED:
                self.words, self.older = {}, self.words
            self.words.update(ids_of)
        return b"".join(found)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize ``docs`` in ascending order of id into token files under ``path``.

    Each document's ids end with ``end_id``; a null text has only that. Rows that
    share an id are kept side by side in an order of their own; null ids come first.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(("byte level", tokenizer), lambda: ByteLevelEncoder(tokenizer))
        end, shard = np.array([end_id], f"<u{encoder.width}").tobytes(), TaskContext.get().partitionId()
        block = before = size = 0
        doc_ids: list[int | None] = []
        parts: list[bytes] = []

        def close() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(x) // encoder.width for x in parts]))
            row = shard, block, before, size, encoder.width, doc_ids, ends.low_bits, ends.lows.tobytes(), ends.highs.tobytes(), b"".join(parts)
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds.types)], schema=kinds)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                parts.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id.as_py())
                size += len(parts[-1]) // encoder.width
                if size >= BLOCK_IDS:
                    yield close()
                    block, before, size, doc_ids, parts = block + 1, before + size, 0, [], []
        if parts:
            yield close()

    small, long, blob = pa.int32(), pa.int64(), pa.binary()
    kinds = pa.schema(list(zip((x.split()[0] for x in BLOCKS.split(", ")), (small, long, long, long, small, pa.list_(long), small, blob, blob, blob))))
    read = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("hash"), F.col(text_column).cast("string").alias("text"))
    # The hash parts rows that share an id, should there be many.
    ordered = read.repartitionByRange("id", "hash").sortWithinPartitions("id", "hash", "text").select("id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("parquet.block.size", 32 << 20).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files under ``path``: ``doc_id``, ``start`` (ids before it in all files) and its ``ids`` as little-endian 32-bit integers."""
    stored = spark.read.schema(BLOCKS).parquet(path)
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    # One row a shard: as many rows as the files had partitions.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, width, doc_ids, low_bits, lows, highs, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ends = EliasFano(low_bits, lows, highs).values()
                values = np.frombuffer(ids, f"<u{width}").astype("<u4")
                parts = [values[a:b].tobytes() for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "start": start + np.concatenate([[0], ends[:-1]]), "ids": pa.array(parts, pa.binary())})

    placed = stored.join(starts, "shard").select((F.col("shard_start") + F.col("before")).alias("start"), "width", "doc_ids", "low_bits", "lows", "highs", "ids")
    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")


def stored_document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and list what they hold of each document.

    One row per row of ``documents``, read back from new files in the shared work
    folder: where its ids start, how many they are with the end id, and their
    CRC-32. A null text has just the end id.
    """
    path = work_path(spark, "token_files", root, uuid.uuid4().hex)
    write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]), path, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
