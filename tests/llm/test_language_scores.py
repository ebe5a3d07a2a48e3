"""N-gram scores against a version that counts with dictionaries."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from lodestar.llm import language_scores as scores

TEXTS = [
    "the cat sat on the mat",
    "The cat sat on a hat",
    "the cat sat on the mat",
    "  a dog\tsat\n\non the   mat ",
    "zebra",
    "a a a a a a",
    "",
    " \n ",
    None,
    "über Äpfel und über die Wege " * 40,
    "die Wege und die Äpfel",
]


def expected(texts: list[str | None], order: int) -> list[tuple[int, float]]:
    read = [(t or "").translate({c: c + 32 for c in range(65, 91)}).split() for t in texts]

    def grams(words: list[str]) -> Counter:
        padded = ["<start>"] * order + words
        return Counter(tuple(padded[p - k + 1 : p + 1]) for p in range(order - 1, len(padded)) for k in range(order + 1))

    total = sum(map(grams, read), Counter())
    found = []
    for words in read:
        others, score = total - grams(words), 0.0
        padded = ["<start>"] * order + words
        for p in range(order, len(padded)):
            for k in range(order, 0, -1):
                gram = tuple(padded[p - k + 1 : p + 1])
                if others[gram]:
                    score += (order - k) * math.log(scores.BACKOFF) + math.log(others[gram] / others[gram[:-1]])
                    break
            else:
                score += order * math.log(scores.BACKOFF) - math.log(max(others[()], 1))
        found.append((len(words), score))
    return found


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
@pytest.mark.parametrize("order", [1, 3])
def test_scores_equal_those_of_dictionaries(spark, monkeypatch, part_bytes, order):
    monkeypatch.setattr(scores, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r["id"]: (r["n_words"], r["log_score"]) for r in scores.language_scores(docs, order=order).collect()}
    for k, (n, score) in enumerate(expected(TEXTS, order)):
        assert got[k] == (n, pytest.approx(score))


def test_repeated_rows_null_ids_and_other_columns(spark):
    rows = [(None, "a b c", 1), (7, "a b c", 2), (7, "a b c", 3)]
    found = scores.language_scores(spark.createDataFrame(rows, "doc_id long, text string, part int")).collect()
    assert sorted((str(r["id"]), r["n_words"]) for r in found) == [("7", 3), ("7", 3), ("None", 3)]
    assert len({round(r["log_score"], 9) for r in found}) == 1


def test_empty_table(spark):
    assert scores.language_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0
