"""Near-duplicate components against all pairs compared exactly."""

from __future__ import annotations

import random
import re

import pytest

from lodestar.llm import near_duplicates
from lodestar.llm.components import connected_components
from tests.llm.texts import ODD_TEXTS, prose


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_of_component(ids: list[int], linked) -> dict[int, int]:
    component = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if component[a] > component[b] and linked(a, b):
                    component[a], changed = component[b], True
    return component


def altered(text: str, changes: int, seed: int) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_documents", [2048, 4])
def test_components_equal_brute_force(spark, monkeypatch, block_documents):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block_documents)
    texts = [*ODD_TEXTS, "ONE", "one", "a b c d e f", "A b c d e f"]
    texts += [altered(prose(base, 300), changes, changes) for base in range(3) for changes in (0, 0, 1, 3, 4, 6, 12, 40)]
    order = random.Random(2).sample(range(100, 100 + len(texts)), len(texts))
    sets = {k: shingles(t) for k, t in zip(order, texts)}
    close = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    expected = smallest_of_component(order, close)
    docs = spark.createDataFrame([(k, t, "x") for k, t in zip(order, texts)], "doc_id long, text string, component string")
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert found == {k: (len(sets[k]), expected[k]) for k in order}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({*expected.values()})


def test_long_documents_that_leave_a_block_empty(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 500)  # three texts of 300 words make two blocks
    ids = [r["id"] for r in spark.range(100).where("pmod(xxhash64(id), 2) = 1").limit(3).collect()]
    docs = spark.createDataFrame([(k, altered(prose(5, 300), n, n)) for n, k in enumerate(ids)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert 500 < sum(r["n_shingles"] for r in found) <= 1000
    assert {r["id"]: r["component"] for r in found} == dict.fromkeys(ids, min(ids))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (160, 159)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[k] for k in range(11, 61)} == {10} and {found[k] for k in range(101, 161)} == {100}


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, prose(1)), (3, prose(1)), (3, prose(1)), (4, prose(1))], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in near_duplicates.drop_near_duplicates(docs).collect()) == ["3", "3", "None"]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0
