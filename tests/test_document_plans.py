"""Mentions, sentences, links and matrix margins on made-up rows and whole tables."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from lodestar.functions.structured import matrix_margins
from lodestar.functions.text import sentences, url_host, url_section
from lodestar.plans import documents


def test_mentions_equal_those_of_the_patterns(spark, odd):
    texts = pd.read_parquet(os.path.join(odd, "documents.parquet"))
    expected = set()
    for doc_id, text in zip(texts.doc_id, texts.text.fillna("")):
        for kind, pattern in documents.MENTIONS.items():
            expected |= {(doc_id, kind, k + 1, m) for k, m in enumerate(re.findall(pattern, text))}
    found = documents.text_mentions(spark, odd)
    assert found.dtypes == [("doc_id", "bigint"), ("kind", "string"), ("match_no", "int"), ("mention", "string")]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_mentions_have_no_further_digits(spark):
    # Made-up numbers and addresses.
    text = "+1 (555) 123-4567, +1 (555) 123-45678, 9+1 (555) 123-4567; 10.0.0.1 and 10.0.0.1234, 1.2.3.4.5, 1..2.3.4 ٣1.2.3.4"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = documents.extract_mentions(docs, "doc_id", "text", documents.MENTIONS).collect()
    assert [tuple(r)[1:] for r in rows] == [("phone", 1, "+1 (555) 123-4567"), ("ipv4", 1, "10.0.0.1"), ("ipv4", 2, "1.2.3.4"), ("ipv4", 3, "1.2.3.4")]


def test_sentences(spark):
    texts = ["So far! Come again. All of you!!!", "3.5 is\none. \t Next?! Last.\n", "... ! ? ", None, "", "No marks"]
    rows = sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "doc_id", "text").collect()
    found = [[r["sentence"] for r in rows if r["doc_id"] == k] for k in range(6)]
    assert found == [["So far", "Come again", "All of you!!!"], ["3.5 is\none", "Next", "Last"], [], [], [], ["No marks"]]


def test_hosts_and_sections(spark):
    links = {"https://News.Example/Sport/a?b": ("news.example", "Sport"), "//h?x=//y/z": ("h", ""), "/path/only": ("", ""), "http://h/": ("h", ""), "http://h/%D0%B0#c": ("h", "%D0%B0")}
    rows = spark.createDataFrame([(u,) for u in links], "u string").select("u", url_host(F.col("u")), url_section(F.col("u"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == links


def test_margins_of_ragged_rows(spark):
    rows = [(1, [1.0, None, 4.0]), (2, [5.0]), (3, None), (4, [None]), (5, []), (6, [-6.0, 6.0])]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in matrix_margins(spark.createDataFrame(rows, "id long, x array<float>"), "id", "x").collect()}
    assert found == {
        ("row", 1): (5.0, 2.5, True),
        ("row", 2): (5.0, 5.0, True),
        ("row", 6): (0.0, 0.0, False),
        ("column", 1): (0.0, 0.0, False),
        ("column", 2): (6.0, 6.0, True),
        ("column", 3): (4.0, 4.0, False),
        ("all", None): (10.0, 2.0, True),
    }
