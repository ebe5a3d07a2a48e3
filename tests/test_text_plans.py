"""Text jobs checked against plain-Python versions over whole tables, plus hand cases."""

from __future__ import annotations

import os
import re
import urllib.parse
from collections import Counter

import pandas as pd
import pytest

from lodestar.plans import ads


def _ads(root):
    return pd.read_parquet(os.path.join(root, "ad_phrases.parquet"))


def _by_key(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_collapse_repeated_words_matches_python(spark, root):
    want = {
        r.ad_id: (None if r.phrase is None else re.sub(r"\b(\w+)(?: \1\b)+", r"\1", r.phrase))
        for r in _ads(root).itertuples()
    }
    assert _by_key(ads.collapse_repeated_words(spark, root), "ad_id", "phrase_collapsed") == want


def test_title_acronyms_matches_python(spark, root):
    want = {r.ad_id: "".join(w[0].upper() for w in re.findall(r"\w+", r.title or "")) for r in _ads(root).itertuples()}
    assert _by_key(ads.title_acronyms(spark, root), "ad_id", "acronym") == want


def test_normalize_phrases_matches_python(spark, root):
    want = {r.ad_id: (None if r.phrase is None else " ".join(r.phrase.split()).lower()) for r in _ads(root).itertuples()}
    assert _by_key(ads.normalize_phrases(spark, root), "ad_id", "phrase_norm") == want


def test_ad_text_statistics_matches_python(spark, root):
    got = {r["ad_id"]: tuple(r)[1:] for r in ads.ad_text_statistics(spark, root).collect()}
    for r in _ads(root).itertuples():
        t = r.ad_text
        words = t.split()
        want = (len(t), sum(1 for ch in t if not ch.isspace()), len(words), sum(1 for w in words if w[0] in "кК"))
        assert got[r.ad_id] == want


def test_ad_text_tokens_matches_python(spark, root):
    got = sorted((r["ad_id"], r["pos"], r["token"]) for r in ads.ad_text_tokens(spark, root).collect())
    want = sorted((r.ad_id, i, w) for r in _ads(root).itertuples() for i, w in enumerate(r.ad_text.split()))
    assert got == want


def test_initial_letter_counts_matches_python(spark, root):
    vowels = set("aeiouyаеёиоуыэюя")
    v = c = 0
    for t in _ads(root).ad_text:
        for w in re.findall(r"[^\W\d_]+", t):
            ch = w[0].lower()
            if ch in vowels:
                v += 1
            elif ("a" <= ch <= "z") or ("Ѐ" <= ch <= "ӿ") or (ch.isalpha() and "LATIN" in __import__("unicodedata").name(ch, "")):
                c += 1
    row = ads.initial_letter_counts(spark, root).first()
    assert (row["vowel_words"], row["consonant_words"]) == (v, c)


def test_campaign_counts_matches_python(spark, root):
    def campaign(link):
        if link is None or "?" not in link:
            return None
        query = link.split("?", 1)[1].split("#", 1)[0]
        for pair in query.split("&"):
            k, _, val = pair.partition("=")
            if urllib.parse.unquote_plus(k) == "utm_campaign" and val != "":
                return urllib.parse.unquote_plus(val)
        return None

    want = Counter(campaign(x) for x in _ads(root).link)
    got = {r["campaign"]: r["ads"] for r in ads.campaign_counts(spark, root).collect()}
    assert got == dict(want)


def test_region_tags_first_region_wins(spark):
    from pyspark.sql import functions as F

    from lodestar.functions.text import tag_by_keywords

    # Invented regions and phrases.
    regions = {"north": ["Elmford", "oakby"], "south": ["ashton"]}
    df = spark.createDataFrame([(1, "a flat in ASHTON or Oakby"), (2, "ashton"), (3, "weather"), (4, None), (5, "elmford-west")], "ad_id long, phrase string")
    got = [r[0] for r in df.orderBy("ad_id").select(tag_by_keywords(F.col("phrase"), regions)).collect()]
    assert got == ["north", "south", "undefined", "undefined", "undefined"]


def test_lemmatized_phrases_match_python(spark, root):
    forms = pd.read_parquet(os.path.join(root, "word_forms.parquet"))
    lemma = dict(zip(forms.form, forms.lemma))
    want = {r.ad_id: " ".join(lemma.get(w, w) for w in " ".join(r.phrase.split()).lower().split(" ")) for r in _ads(root).itertuples() if r.phrase is not None}
    assert {r["ad_id"]: r["lemmatized"] for r in ads.lemmatize_phrases(spark, root).collect()} == want


def test_hand_cases(spark):
    from pyspark.sql import functions as F

    from lodestar.functions.text import collapse_repeated_words, word_count

    df = spark.createDataFrame([("да да нет",), ("red fox,900",), ("red,5",)], "t string")
    assert df.select(collapse_repeated_words(F.col("t"))).first()[0] == "да нет"
    counts = {r["word"]: r["count"] for r in word_count(df.filter(F.col("t").contains(",")), "t").collect()}
    assert counts == {"red": 2, "fox": 1}
