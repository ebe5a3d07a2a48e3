"""Text mining as JVM column expressions.

Java regular expressions treat ``\\w``, ``\\b`` and ``\\s`` as ASCII-only
unless ``(?U)`` is set; every word pattern here sets it so that Cyrillic
and other scripts count as letters, as in Python's ``re``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"(?U)\w+"
NON_SPACE = r"(?U)\S+"

# Vowels for initial-letter counts: Latin a e i o u y and Cyrillic а е ё и о у ы э ю я, both cases.
LATIN_VOWELS = "aeiouyAEIOUY"
CYRILLIC_VOWELS = "аеёиоуыэюяАЕЁИОУЫЭЮЯ"


def first_field(text: Column, sep: str = ",") -> Column:
    """Text before the first ``sep`` (the whole text if there is none)."""
    return F.substring_index(text, sep, 1)


def space_tokens(text: Column) -> Column:
    """Split on single spaces, dropping empty tokens."""
    return F.filter(F.split(text, " "), lambda t: t != F.lit(""))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Classic word count over the first comma-separated field of each text.

    Tokens are exploded in the scan stage and counted with a partial
    aggregate, so each task ships one row per distinct word it saw.
    """
    tokens = df.select(F.explode(space_tokens(first_field(F.col(text)))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def piece_count(text: Column, sep: str = " ") -> Column:
    """Number of pieces of a split on ``sep`` with empty pieces kept."""
    return F.size(F.split(text, sep, -1))


def length_distribution(df: DataFrame, text: str) -> DataFrame:
    """Texts per piece count, with their percentage of all non-NULL texts."""
    src = df.select(F.col(text)).filter(F.col(text).isNotNull())
    total = src.select(F.count(F.lit(1))).scalar()
    counts = src.groupBy(piece_count(F.col(text)).cast("int").alias("n_words")).agg(F.count(F.lit(1)).alias("phrases"))
    return counts.select("n_words", "phrases", (F.lit(100.0) * F.col("phrases") / total).alias("share"))


def text_statistics(text: Column, letter: str) -> list[Column]:
    """Characters, non-white-space characters, words, and words starting with ``letter`` (any case)."""
    import re

    initials = re.escape(letter.lower()) + re.escape(letter.upper())
    return [
        F.length(text).cast("int").alias("n_chars"),
        F.length(F.regexp_replace(text, r"(?U)\s", "")).cast("int").alias("n_nonspace"),
        F.regexp_count(text, F.lit(NON_SPACE)).cast("int").alias("n_words"),
        F.regexp_count(text, F.lit(rf"(?U)(?<!\S)[{initials}]")).cast("int").alias("n_initial"),
    ]


def normalize_text(text: Column) -> Column:
    """Lower-case, runs of white space to one space, no leading or trailing space."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def collapse_repeated_words(text: Column) -> Column:
    """Each run of equal words separated by single spaces becomes one copy (case-sensitive)."""
    return F.regexp_replace(text, r"(?U)\b(\w+)(?: \1\b)+", "$1")


def acronym(text: Column) -> Column:
    """Upper-cased first character of every word, joined."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return F.coalesce(F.array_join(F.transform(words, lambda w: F.upper(F.substring(w, 1, 1))), ""), F.lit(""))


def tag_by_keywords(text: Column, dictionary: Mapping[str, Sequence[str]], default: str = "undefined") -> Column:
    """The first key, in dictionary order, with a listed word among the text's whole tokens.

    Tokens are the lower-cased text split on white space; listed words
    are compared lower-cased. Suits dictionaries of up to a few thousand
    words; larger ones belong in a table joined on the token.
    """
    tokens = F.split(F.lower(text), r"(?U)\s+")
    out = None
    for region, words in dictionary.items():
        cond = F.arrays_overlap(tokens, F.array(*[F.lit(w.lower()) for w in words]))
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(region)) if out is None else out.when(cond, F.lit(region))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def query_param(url: Column, key: str) -> Column:
    """First non-empty decoded value of ``key`` in a URL's query string.

    Pairs split on '&', key and value at the first '='; values decode '+'
    as space and percent escapes as UTF-8. A missing key gives NULL.
    """
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    pairs = F.split(query, "&")
    matching = F.filter(pairs, lambda p: F.try_url_decode(F.regexp_extract(p, r"^([^=]*)", 1)) == F.lit(key))
    values = F.transform(matching, lambda p: F.regexp_extract(p, r"^[^=]*=(.*)$", 1))
    non_empty = F.filter(values, lambda v: v != F.lit(""))
    return F.try_url_decode(F.try_element_at(non_empty, F.lit(1)))


LINK = "//([^/?#]*)(?:/([^/?#]*))?"


def url_host(url: Column) -> Column:
    """What stands between a link's ``//`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``//``."""
    return F.lower(F.regexp_extract(url, LINK, 1))


def url_section(url: Column) -> Column:
    """First path segment of a link as written; empty if there is none."""
    return F.regexp_extract(url, LINK, 2)


WHITE_SPACE = " \t\n\r"


def sentences(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per sentence, numbered from 1: texts are parted after closing marks that white space follows.

    Marks inside a word and line breaks alone don't part sentences, and the last one
    keeps its marks unless white space follows them. Pieces without other characters
    are left out.
    """
    pieces = F.transform(F.split(F.col(text), f"[.!?]+[{WHITE_SPACE}]"), lambda s: F.trim(s, F.lit(WHITE_SPACE)))
    found = df.select(key, F.posexplode(F.filter(pieces, lambda s: s != "")).alias("place", "sentence"))
    return found.select(key, (F.col("place") + 1).alias("sentence_no"), "sentence")


def tokens_with_positions(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per maximal run of non-white-space characters, with its position from 0."""
    return df.select(F.col(key), F.posexplode(F.regexp_extract_all(F.col(text), F.lit(NON_SPACE), 0)).alias("pos", "token")).select(
        key, F.col("pos").cast("int").alias("pos"), "token"
    )


def initial_letter_counts(df: DataFrame, text: str) -> DataFrame:
    """Words (maximal runs of letters) starting with a vowel, and with another Latin or Cyrillic letter."""
    start = r"(?<!\p{L})"
    vowel = start + f"[{LATIN_VOWELS}{CYRILLIC_VOWELS}]"
    consonant = start + f"[[\\p{{IsLatin}}\\p{{IsCyrillic}}]&&\\p{{L}}&&[^{LATIN_VOWELS}{CYRILLIC_VOWELS}]]"
    return df.agg(
        F.coalesce(F.sum(F.regexp_count(F.col(text), F.lit(vowel))), F.lit(0)).cast("long").alias("vowel_words"),
        F.coalesce(F.sum(F.regexp_count(F.col(text), F.lit(consonant))), F.lit(0)).cast("long").alias("consonant_words"),
    )


EMAIL = r"[A-Za-z0-9._%+-]+@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"


def email_domain_counts(df: DataFrame, text: str) -> DataFrame:
    """Addresses per lower-cased domain (subdomains included), repeats counted."""
    domains = df.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(EMAIL), 1)).alias("domain"))
    return domains.groupBy(F.lower("domain").alias("domain")).agg(F.count(F.lit(1)).alias("addresses"))


def lemmatize(df: DataFrame, key: str, text: str, lexicon: DataFrame, form: str = "form", lemma: str = "lemma") -> DataFrame:
    """Replace each space-separated word by its lemma from a form-to-lemma table.

    Words are exploded with their positions and left-joined to the
    lexicon (unknown words stay as they are); the phrase is reassembled in
    position order. The lexicon should hold one lemma per form.
    """
    words = df.select(F.col(key), F.posexplode(F.split(F.col(text), " ")).alias("pos", "word"))
    lex = lexicon.select(F.col(form).alias("word"), F.col(lemma).alias("__lemma"))
    joined = words.join(lex, "word", "left").withColumn("__out", F.coalesce(F.col("__lemma"), F.col("word")))
    grouped = joined.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "__out"))).alias("__ws"))
    return grouped.select(key, F.array_join(F.transform("__ws", lambda s: s["__out"]), " ").alias("lemmatized"))
