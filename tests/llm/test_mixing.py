"""Mixing against targets worked out in plain Python, and the laws that hash thresholds keep."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lodestar.llm.mixing import mix_plan, mixed_documents

SCHEMA = "doc_id long, source string, text string, size string, hash int"


def expected_targets(sizes: dict[str | None, int], weights=(3, 1, 2), percent=150, most=2) -> dict[str | None, float]:
    names = sorted((s for s in sizes if s is not None), key=lambda s: [*map(ord, s)]) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full: set[str | None] = set()
    while True:
        rest = sum(sizes.values()) * percent / 100 - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        targets = {s: most * sizes[s] if s in full else weight[s] * rest / open_weight for s in names}
        above = {s for s in names if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(5)
    sources = ["hot"] * 6 + ["b", "é", "\U00010000", "￿", "small", None]
    made = [(k, pick.choice(sources), " \n".join(["w"] * pick.randint(0, 60)), "clash", 1) for k in range(3000)]
    made += [(3000 + k, "small", text, None, None) for k, text in enumerate([None, "", " \t "])]
    return made + [(9000, "empty", None, None, None)]


def test_targets_are_met_and_repeat(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    words = F.coalesce(F.size(F.expr("filter(split(text, '[ \\\\n\\\\t]+'), x -> x != '')")), F.lit(0))
    found = mixed_documents(docs, F.greatest(words, F.lit(0))).collect()
    sizes = Counter()
    for _, source, text, *_ in rows:
        sizes[source] += len((text or "").split())
    targets = expected_targets(sizes)
    taken = Counter()
    for r in found:
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["source_size"] == sizes[r["source"]]
        assert 0 <= r["repeats"] <= 2
        taken[r["source"]] += r["size"] * r["repeats"]
    assert len(found) == len(rows) and {r["id"]: r["size"] for r in found}[3001] == 0
    assert all(abs(taken[s] - targets[s]) <= 30 for s in targets)  # half of the longest document
    again = mixed_documents(docs.repartition(3), F.greatest(words, F.lit(0))).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_a_larger_budget_takes_all_that_a_smaller_one_does(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    repeats = [{r["id"]: r["repeats"] for r in mixed_documents(docs, F.length("text"), budget_percent=p).collect()} for p in (30, 60)]
    assert all(repeats[0][k] <= repeats[1][k] for k in repeats[0]) and repeats[0] != repeats[1]


def test_repeated_rows_enter_together(spark):
    docs = spark.createDataFrame([(None, "a", "x y")] * 4 + [(1, "a", "x y z")] * 2, "doc_id long, source string, text string")
    found = mixed_documents(docs, F.lit(2), budget_percent=50).collect()
    assert len(found) == 6 and all(len({r["repeats"] for r in found if r["id"] == k}) == 1 for k in (None, 1))


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA), F.length("text")).count() == 0


def test_mix_plan_counts_words_of_whole_texts(spark, odd):
    found = mix_plan(spark, odd)
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "double", "bigint"]
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    words = {k: len("".join(c if c not in " \t\n\v\f\r" else " " for c in t).split(" ")) - sum(not x for x in "".join(c if c not in " \t\n\v\f\r" else " " for c in t).split(" ")) for k, t in texts.items()}
    rows = found.collect()
    assert all(r["size"] == words[r["doc_id"]] and r["taken"] <= 2 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.02)
