"""Quality filtering by weak supervision.

Each rule votes for or against a document, or abstains. How far to trust a rule
isn't set by hand: expectation-maximisation over all documents' votes estimates how
often each rule is right about good and about bad documents (Dawid and Skene 1979)
and the share of good ones, and a document stays if its posterior probability of being
good reaches a half. One bad sign thus doesn't reject a text that all else favours.

All text work is done by Spark's own functions. Six rules have at most 3^6 vote
patterns, so the estimation runs on the patterns' counts, whatever the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import cut_lineage
from lodestar.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Very frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "der", "die", "und", "das", "den", "ist", "de", "la", "le", "et", "un", "que", "el", "en", "y", "los")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_common", "n_stops")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text has at least twice.

    Windows are compared by 64-bit hash. Only a text with equal hashes sorts them.
    """

    def covered(hashes: Column) -> Column:
        at = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda all_, k, other: F.get(all_, other).getField("h") == F.get(all_, k).getField("h")
        twice = let(at, lambda s: F.filter(s, lambda x, k: F.coalesce(same(s, k, k - 1), F.lit(False)) | F.coalesce(same(s, k, k + 1), F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda x: x.getField("i")))
        step = lambda seen, i: F.struct((seen.getField("n") + F.least(F.lit(width), i - seen.getField("last"))).alias("n"), i.alias("last"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")), step, lambda seen: seen.getField("n"))

    def counted(w: Column) -> Column:
        hashes = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return let(words, counted)


def with_text_counts(docs: DataFrame, text_column: str = "text", name: str = "text_counts") -> DataFrame:
    """Add a struct of the counts that the rules read; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in 3-word windows found twice or more.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(" \t\r\x0b\x0c"))) > 0)

    def counts(w: Column) -> Column:
        found = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": repeated_window_words(w),
            "n_lines": F.size(lines),
            "n_common": F.size(F.filter(w, lambda x: x.isin(*COMMON_WORDS))),
            "n_stops": F.regexp_count(text, F.lit(r"[.!?]")),
        }
        return F.struct(*(v.cast("long").alias(k) for k, v in found.items()))

    return docs.withColumn(name, let(words, counts))


def share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda c: c.getField(part) / F.greatest(c.getField(whole), F.lit(1))


@dataclass(frozen=True)
class Rule:
    """Votes for documents whose value lies in ``good`` (both ends included), against those in ``bad``; abstains between."""

    name: str
    value: Callable[[Column], Column]
    good: tuple[float, float]
    bad: tuple[tuple[float, float], ...]

    def vote(self, counts: Column) -> Column:
        value = self.value(counts)
        bad = F.lit(False)
        for low, high in self.bad:
            bad = bad | value.between(low, high)
        return F.when(bad, -1).when(value.between(*self.good), 1).otherwise(0)


INF = float("inf")
PRIOR_VOTES = 10
RULES = (
    Rule("symbols", share("n_symbols", "n_words"), (0, 0.02), ((0.1, INF),)),
    Rule("word length", share("word_chars", "n_words"), (3.5, 6.5), ((0, 3), (7.5, INF))),
    Rule("common words", share("n_common", "n_words"), (0.06, 0.6), ((0, 0.015),)),
    Rule("repeated passages", share("n_repeat_words", "n_words"), (0, 0.15), ((0.35, INF),)),
    Rule("repeated lines", share("n_dup_lines", "n_lines"), (0, 0.05), ((0.4, INF),)),
    Rule("sentence ends", share("n_stops", "n_words"), (0.01, 0.35), ((0.8, INF),)),
)


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and how often each rule is right when it votes on a good and on a bad one."""

    prior: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def weights(self) -> list[tuple[float, float]]:
        """What each rule's vote for, and against, adds to the log odds of being good."""
        return [(math.log(g / (1 - b)), math.log((1 - g) / b)) for g, b in zip(self.right_on_good, self.right_on_bad)]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        start = math.log(self.prior / (1 - self.prior))
        return start + sum(w[0] if v > 0 else w[1] if v < 0 else 0 for v, w in zip(votes, self.weights()))

    def posterior(self, votes: Column) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for k, (in_favour, against) in enumerate(self.weights()):
            vote = F.get(votes, F.lit(k))
            odds = odds + F.when(vote > 0, in_favour).when(vote < 0, against).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def rule_votes(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of every rule's vote: 1 for, -1 against, 0 abstains."""
    return F.array(*(rule.vote(counts) for rule in rules))


def fit_rules(votes: DataFrame, n_rules: int, column: str = "votes", rounds: int = 200) -> RuleModel:
    """Estimate the rules' accuracies from the votes of all documents.

    Starting values count as ``PRIOR_VOTES`` votes, which settles rules that hardly
    ever vote, and a rule is never taken to be worse than chance, so it can't turn
    into its opposite. An empty table leaves the starting values.
    """
    patterns = [(tuple(row["votes"]), row["count"]) for row in votes.groupBy(F.col(column).alias("votes")).count().collect()]
    model = RuleModel(0.8, (0.95,) * n_rules, (0.6,) * n_rules)
    total = sum(n for _, n in patterns)
    within = lambda x, low, high: min(max(x, low), high)
    for _ in range(rounds if total else 0):
        good = [(votes, n / (1 + math.exp(-model.log_odds(votes))), n) for votes, n in patterns]
        on_good, on_bad = [], []
        for k in range(n_rules):
            cast = [(v[k], g, n - g) for v, g, n in good if v[k]]
            on_good.append(within((sum(g for v, g, _ in cast if v > 0) + 0.95 * PRIOR_VOTES) / (sum(g for _, g, _ in cast) + PRIOR_VOTES), 0.5, 0.999))
            right = (sum(b for v, _, b in cast if v < 0) + 0.6 * PRIOR_VOTES) / (sum(b for _, _, b in cast) + PRIOR_VOTES)
            on_bad.append(within(right, 1 - on_good[k], 0.999))
        new = RuleModel(within(sum(g for _, g, _ in good) / total, 0.05, 0.99), tuple(on_good), tuple(on_bad))
        if max(abs(a - b) for a, b in zip((new.prior, *on_good, *on_bad), (model.prior, *model.right_on_good, *model.right_on_bad))) < 1e-6:
            return new
        model = new
    return model


def fails_base(counts: Column) -> Column:
    """Too short to judge, or mostly repetition: fewer than 50 words, or over half of them in repeated passages."""
    return (counts.getField("n_words") < 50) | (100 * counts.getField("n_repeat_words") > 50 * counts.getField("n_words"))


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` that pass the base rules and whose posterior quality is at least a half; its columns stay as they are."""
    name = "_".join(["text_counts", *docs.columns])  # no column of the input has this name
    counted = with_text_counts(docs, text_column, name)
    judged = counted.withColumn(name, F.struct(fails_base(F.col(name)).alias("fails"), rule_votes(F.col(name)).alias("votes")))
    model = fit_rules(judged.select(F.col(name).getField("votes").alias("votes")), len(RULES))
    return judged.where(~F.col(name).getField("fails") & (model.posterior(F.col(name).getField("votes")) >= 0.5)).drop(name)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base verdict and posterior quality of every document.

    One row per row of ``documents``; a null or empty text has no words and fails
    the base rules.
    """
    docs = with_text_counts(read_table(spark, root, "documents", ["doc_id", "text"]))
    counted = cut_lineage(docs.select("doc_id", "text_counts", rule_votes(F.col("text_counts")).alias("votes")))
    model = fit_rules(counted, len(RULES))
    counts, quality = F.col("text_counts"), model.posterior(F.col("votes"))
    return counted.select(
        "doc_id",
        *(counts.getField(name).alias(name) for name in COUNTS[:5]),
        fails_base(counts).alias("base_failed"),
        (~fails_base(counts) & (quality >= 0.5)).alias("kept"),
        quality.alias("quality"),
    )
