"""Benchmark hits against a version that tries every window everywhere."""

from __future__ import annotations

import re

import pytest

from lodestar.llm import decontamination
from tests.llm.texts import ODD_TEXTS, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, (text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(text: str | None, items: list[tuple[str, str | None]]) -> tuple[int, list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        wanted = words_of(passage)
        n = min(10, len(wanted))
        windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
        for k in range(len(words) - n + 1 if n else 0):
            if tuple(words[k : k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(item)
    return len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 3000])
def test_hits_equal_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    items = [("b", prose(1, 30)), ("a", prose(2, 12)), ("c", "Two, WORDS"), ("d", None), ("e", "?!"), ("f", prose(1, 30)), ("10", "one")]
    passage = " ".join(prose(1, 30).split()[4:19])
    texts = [*ODD_TEXTS, prose(1, 30), f"{prose(7, 40)} {passage.upper()} {prose(8, 40)}", f"two-words {passage} two words", prose(9), " ".join(passage.split()[:9])]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    hits = {r["id"]: (r["n_hit"], r["items"]) for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    for k, text in enumerate(texts):
        assert hits.get(k, (0, [])) == expected(text, items), text
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - set(hits)


def test_empty_benchmark_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.drop_contaminated(docs, nothing).count() == 2
