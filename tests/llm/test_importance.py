"""Importance weights and draws against plain Python that hashes every word run by itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lodestar.llm import importance
from tests.llm.texts import ODD_TEXTS, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def runs(text: str | None) -> list[int]:
    words = words_of(text)
    return [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def expected(docs: list[tuple[int | None, str | None]], target: list[str | None]) -> list[tuple]:
    corpus, wanted = Counter(b for _, t in docs for b in runs(t)), Counter(b for t in target for b in runs(t))
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(10000)]
    rows, eligible = [], []
    for doc_id, text in docs:
        weight = sum(gain[b] for b in runs(text))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(runs(text)), weight, score))
        if len(words_of(text)) >= 20:
            eligible.append((-score, doc_id is not None, doc_id or 0))
    rank = {(-s, d): k + 1 for k, (s, _, d) in enumerate(sorted(eligible)[: 5 * len(eligible) // 100])}
    return [(*r, rank.get((r[3], r[0]))) for r in rows]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(3)
    made = [prose(k, pick.randint(1, 90)) for k in range(300)] + ["B" * 700 + " " + "ж" * 300 + " end"]
    return made + ODD_TEXTS + [made[5], made[5]]


def test_weights_scores_and_ranks_equal_plain_python(spark, texts, monkeypatch):
    monkeypatch.setattr(importance, "PIECE_BYTES", 3000)
    target = [t and t.upper() for t in texts[20:26]] + [None, ""]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, weight int, rank string").repartition(3)
    weighed = importance.importance_weights(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    found = importance.drawn_documents(weighed).select("id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, found)) == sorted(expected(list(enumerate(texts)), target), key=lambda r: r[0])
    assert sum(r["rank"] is not None for r in found) > 10


def test_sums_by_bits_equal_products():
    pick = np.random.default_rng(1)
    counts, gains = pick.integers(0, 40, (7, importance.BUCKETS)), pick.integers(-9000, 9000, importance.BUCKETS)
    counts[3, 17], counts[4] = 100_000, 0
    planes = importance.bit_planes(gains[None] & (1 << 15) - 1, 15)[0]
    assert (importance.summed_gains(counts, planes) == counts @ gains).all()


def test_repeated_rows_and_null_ids_are_ranked_apart(spark):
    rows = [(None, prose(1, 40))] * 30 + [(7, prose(2, 40))] * 30
    weighed = importance.importance_weights(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(prose(2),)], "text string"))
    found = importance.drawn_documents(weighed).collect()
    assert len(found) == 60 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.drawn_documents(importance.importance_weights(none, none)).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert importance.drawn_documents(importance.importance_weights(some, none)).first()["rank"] is None


def test_registered_report_reads_whole_tables(spark, odd):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet").collect()
    found = importance.resampled_documents(spark, odd)
    assert found.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    wanted = expected([(r["doc_id"], r["text"]) for r in read("documents")], [r["text"] for r in read("benchmark")])
    assert sorted(map(tuple, found.collect())) == sorted(wanted, key=lambda r: r[0])
