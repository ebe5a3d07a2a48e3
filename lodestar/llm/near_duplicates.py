"""Near-duplicate documents: MinHash candidates, pruned sequentially, confirmed exactly.

1. Each text becomes its set of hashed 5-word shingles. Documents of equal sets
   form a class, and only its smallest id goes on.
2. ``BANDS`` keys of ``ROWS`` minhashes each bring possible duplicates together.
   Groups that share documents are joined; each document's set is then sent to its
   group once, not once a key.
3. Within a group, signatures are compared a batch of hashes at a time, and a pair
   is dropped as soon as the posterior probability that its similarity reaches the
   threshold falls below ``MISS`` (Satuluri and Parthasarathy 2012). What survives
   is confirmed on the full sets, unless the two are already known to be connected.

A group too large for one task is cut into blocks, and every pair of blocks is
compared. Only the links that connect something leave a task, so the output never
grows with the square of a group. Two documents exactly at the threshold miss each
other's keys with probability (1 - 0.85^8)^36, about 1 in 90,000.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.quality_rules import WORD, let
from lodestar.session import cut_lineage
from lodestar.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 85  # per cent of the union that the intersection must reach
BANDS, ROWS = 36, 8
MISS = 1e-4
STEP = 32  # minhashes compared at a time
# A block holds at most about so many documents, and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 2048, 2_000_000


def shingle_hashes(text: Column) -> Column:
    """64-bit hashes of a text's runs of five words, in order; fewer words give one run, none give none."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = F.transform(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def runs(w: Column) -> Column:
        first = F.slice(w, F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(0)))
        full = F.transform(first, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, SHINGLE))))
        return F.when(F.size(w) >= SHINGLE, full).when(F.size(w) > 0, F.array(F.xxhash64(F.size(w), w))).otherwise(F.array().cast("array<long>"))

    return let(words, runs)


def sets_of(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct values of each list."""
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [np.unique(values[a:b]) for a, b in zip(ends, ends[1:])]


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of non-empty sets, one row each: the low halves of 32-bit minima under random permutations."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
    found = np.empty((len(sets), BANDS * ROWS), np.uint16)
    at = 0
    while at < len(sets):
        end, size = at, 0
        while end < len(sets) and (end == at or size + len(sets[end]) <= 50_000):  # fits the processor's cache
            size += len(sets[end])
            end += 1
        values = (np.concatenate(sets[at:end]).view(np.uint64) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(s) for s in sets[at : end - 1])])
        for k, (factor, shift) in enumerate(zip(factors, shifts)):
            found[at:end, k] = np.minimum.reduceat(values * factor + shift, starts)
        at = end
    return found


def least_matches(compared: int, threshold: float = THRESHOLD / 100, miss: float = MISS) -> int:
    """Fewest equal minhashes of ``compared`` at which the similarity may still reach the threshold.

    From a uniform prior, the posterior after m matches is Beta(m + 1, compared - m + 1),
    and its mass above t is the chance of at most m successes in compared + 1 trials of t.
    """
    mass = 0.0
    for m in range(compared + 1):
        mass += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if mass >= miss:
            return m
    return compared


def surviving_pairs(left: np.ndarray, right: np.ndarray, sizes_left: np.ndarray, sizes_right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs that no batch of minhashes rules out, the most alike first.

    With ``same``, both sides are one block and each pair is taken once.
    """
    steps = [(end, least_matches(end)) for end in range(STEP, left.shape[1] + 1, STEP)]
    found = []
    for at in range(0, len(left), 64):
        part, sizes = left[at : at + 64], sizes_left[at : at + 64, None]
        able = 100 * np.minimum(sizes, sizes_right) >= THRESHOLD * np.maximum(sizes, sizes_right)
        if same:
            able &= np.arange(len(right)) > np.arange(at, at + len(part))[:, None]
        i, j = np.nonzero(able)
        matches = np.zeros(len(i), np.int32)
        for end, least in steps:
            matches += (part[i, end - STEP : end] == right[j, end - STEP : end]).sum(1, dtype=np.int32)
            stay = matches >= least
            i, j, matches = i[stay], j[stay], matches[stay]
        found.append((i + at, j, matches))
    i, j, matches = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-matches, kind="stable")
    return i[order], j[order]


def confirmed_links(ids: list[int], sets: list[np.ndarray], first_block: int) -> list[tuple[int, int]]:
    """Links of similar documents that join them into components.

    The first ``first_block`` documents are one block, the rest another, and only
    pairs across are compared; without a rest, all pairs are. An empty first block
    has no pairs across.
    """
    if len(ids) < 2 or first_block == 0:
        return []
    signatures, sizes = minhashes(sets), np.array([len(s) for s in sets])
    same = first_block == len(ids)
    rest = 0 if same else first_block
    left, right = surviving_pairs(signatures[:first_block], signatures[rest:], sizes[:first_block], sizes[rest:], same)
    root = list(range(len(ids)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for i, j in zip(left.tolist(), (right + rest).tolist()):
        a, b = top(i), top(j)
        if a != b:
            small, large = sorted((sets[i], sets[j]), key=len)
            at = np.searchsorted(large, small)
            common = int((large[np.minimum(at, len(large) - 1)] == small).sum())
            if 100 * common >= THRESHOLD * (len(small) + len(large) - common):
                root[b] = a
                links.append((ids[i], ids[j]))
    return links


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each block pair, whose rows (group, low, high, second, id, shingles) come one after another."""
    current, ids, sets, first_block = None, [], [], 0
    links: list[tuple[int, int]] = []
    batch_of = lambda: pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    for batch in batches:
        keys = zip(*(batch.column(k).to_pylist() for k in ("group", "low", "high", "second", "id")))
        for (group, low, high, second, doc), shingles in zip(keys, sets_of(batch.column("shingles"))):
            if (group, low, high) != current:
                links += confirmed_links(ids, sets, first_block)
                current, ids, sets, first_block = (group, low, high), [], [], 0
            ids.append(doc)
            sets.append(shingles)
            first_block += not second
        yield batch_of()
        links = []
    links += confirmed_links(ids, sets, first_block)
    yield batch_of()


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest of the whole set and hashed band keys of each document."""
    for batch in batches:
        sets = sets_of(batch.column("shingles"))
        full = [k for k, s in enumerate(sets) if len(s)]
        keys: list[list[int] | None] = [None] * len(sets)
        if full:
            bands = minhashes([sets[k] for k in full]).reshape(len(full), BANDS, ROWS).view(np.uint64)
            mixed = bands[:, :, 0] * np.uint64(0x9E3779B97F4A7C15) ^ (bands[:, :, 1] + np.arange(1, BANDS + 1, dtype=np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            for k, row in zip(full, (mixed ^ mixed >> np.uint64(32)).view(np.int64)):
                keys[k] = row
        yield pa.RecordBatch.from_pydict(
            {
                "id": batch.column("id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "bands": pa.array(keys, pa.list_(pa.int64())),
            }
        )


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's component of near duplicates: ``id``, ``n_shingles`` and ``component``, its smallest id.

    Documents without words are linked with nothing. Rows that share an id count as
    one document where any of them is linked; a null id is its own component.
    """
    read = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketched = read.select("id", shingle_hashes(F.col("text")).alias("shingles")).mapInArrow(sketch, "id long, n long, digest binary, bands array<long>")
    sketched = cut_lineage(sketched)
    named = sketched.where("n > 0 and id is not null")
    classes = named.groupBy("digest").agg(F.min("id").alias("first_id"))
    firsts = named.join(classes, "digest").where("id = first_id").select("id", "n", "bands")

    keys = firsts.select("id", F.explode("bands").alias("key"))
    centres = keys.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("size")).where("size > 1")
    groups = connected_components(keys.join(centres, "key").select("id", "centre"))
    groups = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    members = groups.join(firsts.select("id", "n"), "id").dropDuplicates(["id"])
    totals = members.groupBy("component").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    placed = members.join(totals, "component").select("id", F.col("component").alias("group"), blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))

    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("low"), F.greatest(k, "block").alias("high")))
    sent = read.join(placed, "id").select("group", "block", "id", shingle_hashes(F.col("text")).alias("shingles"), F.explode_outer(pairs).alias("pair"))
    sent = sent.select("group", "pair.low", "pair.high", (F.col("block") > F.col("pair.low")).alias("second"), "id", "shingles")
    dealt = sent.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "second", "id")
    components = connected_components(cut_lineage(dealt.mapInArrow(link_blocks, "a long, b long")))

    of_class = classes.join(components, classes["first_id"] == components["id"], "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    known = sketched.join(of_class, "digest", "left")
    return known.select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the document of smallest id of each component; rows with a null id stay."""
    found = near_duplicate_components(docs, id_column, text_column)
    dropped = found.where("component < id").select("id").distinct()
    return docs.join(dropped, docs[id_column] == dropped["id"], "left_anti")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's set size, component of near duplicates, and whether it is the one kept of them."""
    found = near_duplicate_components(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("component").eqNullSafe(F.col("id")).alias("kept"))
