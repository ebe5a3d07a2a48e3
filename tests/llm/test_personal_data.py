"""Personal data spans against the plain patterns, and labels learnt from planted secrets."""

from __future__ import annotations

import random
import re

from lodestar.llm.personal_data import mask_personal_data, passes_luhn, shaped_spans, with_personal_data

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def accepted(kind: int, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == 1:
        return all(int(x) <= 255 for x in found.split("."))
    return kind == 0 or (12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15)


def test_spans_equal_the_plain_patterns():
    pick = random.Random(11)
    pieces = ["a", "B", "@", "@", ".", ".", "-", "_", "+", " ", "1", "42", "255", "256", "007", "(", ")", "é", "\n", "4111 1111 1111 1111", "+49 (30) 1234-567", "x.y@b-c.de", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(0, 14)))
        expected = sorted((m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text) if accepted(kind, m[0]))
        assert shaped_spans(text) == expected, text


def test_labels_of_known_secrets_uncover_others(spark):
    # Invented keys, for this test only.
    key = lambda k: f"{k:032x}"
    rows = [(k, f'Das Ding hier. api_key = "{key(k)}" and more', "x") for k in range(20)]
    rows += [(50, "api_key = swordfish-77 stays secret", "x"), (51, "colour = greenish-grey stays", "x"), (52, None, "x"), (53, "", "x"), (None, "mail ab@cd.ef now", "x"), (50, "api_key = swordfish-77 stays secret", "x")]
    rows += [(60 + k, f"colour = shade-{k}{k} here", "x") for k in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert "swordfish" not in texts[50] and "stays secret" in texts[50]
    assert texts[51] == rows[21][1] and texts[52] is None and texts[53] == ""
    assert texts[None] == "mail [email] now"
    assert all(key(k) not in texts[k] for k in range(20))
    assert with_personal_data(docs).count() == len(rows)


def test_keys_that_contain_a_card_number_are_masked_whole(spark):
    # Invented keys, for this test only; the digits within the last two pass as card numbers.
    keys = [f"{k:040x}" for k in range(10**30, 10**30 + 9)] + ["abcdef4111111111111111abcdefabcdefabcdef", "4111111111111111abcdefabcdefabcdefabcdef"]
    docs = spark.createDataFrame([(k, f'so token = "{key}" and mail: ab@cd.ef') for k, key in enumerate(keys)], "doc_id long, text string")
    texts = [r["text"] for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert not any("abcdef" in t for t in texts) and all(t.endswith(" and mail: [email]") for t in texts)
    assert "[secret]" in texts[-2] and "[card]" not in texts[-2]


def test_words_before_known_secrets_uncover_others(spark):
    # Invented keys and numbers, for this test only.
    rows = [f"Hello, my customer number is {k * 7919 + 10**30:032x}. Thanks." for k in range(8)]
    rows += ["So my customer number is 4471-AB, and", "Is your customer number is (KX-99812)?", "my customer number is unknown to me"]
    rows += [f"We met in the year {1990 + k}-{k}{k} or so" for k in range(9)] + ["Seen in the year 4471-AB then"]
    docs = spark.createDataFrame([(k, t, [1], "x") for k, t in enumerate(rows)], "doc_id long, text string, spans array<int>, base string")
    texts = [r["text"] for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert texts[:8] == ["Hello, my customer number is [secret]. Thanks."] * 8
    assert texts[8:10] == ["So my customer number is [secret], and", "Is your customer number is ([secret])?"]
    assert texts[10:] == rows[10:]


def test_empty_table(spark):
    assert mask_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
