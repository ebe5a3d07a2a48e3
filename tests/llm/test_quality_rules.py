"""Text counts against plain Python, and the estimated rules on planted documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from lodestar.llm.quality_rules import WORD, fit_rules, keep_good_documents, with_text_counts
from tests.llm.texts import ODD_TEXTS, prose


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    pick = random.Random(3)
    texts = [*ODD_TEXTS, *(" ".join(pick.choice("abc\n") for _ in range(40)) for _ in range(30)), prose(1)]
    found = with_text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        assert tuple(row["text_counts"])[:5] == expected_counts(row["text"]), row["text"]


def test_estimation_finds_which_rule_guesses(spark):
    pick = random.Random(5)
    vote = lambda good, right: (1 if good else -1) * (1 if pick.random() < right else -1)
    rows = [([vote(good, 0.95), vote(good, 0.9), vote(good, 0.9), vote(good, 0.5)],) for good in (pick.random() < 0.7 for _ in range(4000))]
    model = fit_rules(spark.createDataFrame(rows, "votes array<int>"), 4)
    assert abs(model.prior - 0.7) < 0.05
    assert min(model.right_on_good[:3]) > 0.85 > 0.65 > model.right_on_good[3]


def test_prose_stays_and_junk_goes(spark):
    junk = ["#### $$$$ |||| " * 40, "buy now\n" * 100, "short text", None, ""]
    rows = [(k, prose(k), "x") for k in range(60)] + [(100 + k, text, "x") for k, text in enumerate(junk)] + [(1, prose(1), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_counts string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*range(60), 1])
    assert keep_good_documents(docs.limit(0)).count() == 0
