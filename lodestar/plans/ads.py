"""Search-advertising phrases and texts: word counts, normalisation, tags, campaigns.

``ad_phrases`` has one row per advert: its group, search phrase (mostly
Cyrillic), impressions, effect, title, text and tagged landing link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import text as tx
from lodestar.operators.filters import filter_above_mean
from lodestar.sources.tables import read_table

def _ads(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "ad_phrases", cols)


def transform_numeric(spark: SparkSession, root: str, bins: int = 5) -> DataFrame:
    """Log, min-max scaled and equal-width binned versions of advert numbers.

    Minimum and maximum are scalar subqueries computed once; every output
    column is then plain arithmetic in the scan stage.
    """
    ads = _ads(spark, root, ["ad_id", "shows", "effect"])
    s_lo = ads.select(F.min("shows")).scalar()
    s_hi = ads.select(F.max("shows")).scalar()
    e_lo = ads.select(F.min("effect")).scalar()
    e_hi = ads.select(F.max("effect")).scalar()
    minmax = F.when(s_hi == s_lo, F.lit(0.0)).otherwise((F.col("shows") - s_lo) / (s_hi - s_lo))
    ebin = F.when(
        F.col("effect").isNotNull(),
        F.when(e_hi == e_lo, F.lit(1)).otherwise(F.least(F.floor((F.col("effect") - e_lo) / ((e_hi - e_lo) / bins)) + 1, F.lit(bins))),
    ).cast("int")
    return ads.select("ad_id", F.log1p(F.col("shows").cast("double")).alias("log_shows"), minmax.cast("double").alias("shows_minmax"), ebin.alias("effect_bin"))


TRANSFORM_NUMERIC_SQL = """
WITH s AS (SELECT min(shows) AS slo, max(shows) AS shi, min(effect) AS elo, max(effect) AS ehi FROM ad_phrases)
SELECT ad_id, ln(1 + shows) AS log_shows,
       CASE WHEN shi = slo THEN 0.0 ELSE (shows - slo) / (shi - slo) END AS shows_minmax,
       CAST(CASE WHEN effect IS NULL THEN NULL WHEN ehi = elo THEN 1
                 ELSE least(floor((effect - elo) / ((ehi - elo) / 5)) + 1, 5) END AS INTEGER) AS effect_bin
FROM ad_phrases, s
"""


def ad_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per advert group: ads, total and mean impressions, mean, maximum and count of effects."""
    ads = _ads(spark, root, ["ad_group", "shows", "effect"])
    return ads.groupBy("ad_group").agg(
        F.count(F.lit(1)).alias("ads"),
        F.sum("shows").alias("shows_sum"),
        F.avg("shows").alias("shows_mean"),
        F.avg("effect").alias("effect_mean"),
        F.max("effect").alias("effect_max"),
        F.count("effect").alias("effect_count"),
    )


AD_GROUP_SUMMARY_SQL = """
SELECT ad_group, count(*) AS ads, CAST(sum(shows) AS BIGINT) AS shows_sum, avg(shows) AS shows_mean, avg(effect) AS effect_mean,
       max(effect) AS effect_max, count(effect) AS effect_count FROM ad_phrases GROUP BY ad_group
"""


def ads_above_mean_shows(spark: SparkSession, root: str) -> DataFrame:
    """Adverts with strictly more impressions than the mean over all adverts."""
    return filter_above_mean(_ads(spark, root, ["ad_id", "shows"]), "shows")


ADS_ABOVE_MEAN_SHOWS_SQL = "SELECT ad_id, shows FROM ad_phrases WHERE shows > (SELECT avg(shows) FROM ad_phrases)"


def phrase_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count over the text before each phrase's first comma (map, shuffle, reduce)."""
    return tx.word_count(_ads(spark, root, ["phrase"]), "phrase")


PHRASE_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(split_part(phrase, ',', 1), ' ')) AS word FROM ad_phrases WHERE phrase IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def phrase_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Phrases per word count (single-space split, empty pieces kept) with percentages."""
    return tx.length_distribution(_ads(spark, root, ["phrase"]), "phrase")


PHRASE_LENGTH_DISTRIBUTION_SQL = """
SELECT CAST(len(string_split(phrase, ' ')) AS INTEGER) AS n_words, count(*) AS phrases,
       100.0 * count(*) / (SELECT count(phrase) FROM ad_phrases) AS share
FROM ad_phrases WHERE phrase IS NOT NULL GROUP BY 1
"""


def ad_text_statistics(spark: SparkSession, root: str, letter: str = "к") -> DataFrame:
    """Per advert text: characters, non-space characters, words, and words starting with ``letter``."""
    ads = _ads(spark, root, ["ad_id", "ad_text"])
    return ads.select("ad_id", *tx.text_statistics(F.col("ad_text"), letter))


def normalize_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Canonical phrase: lower-cased, single-spaced, trimmed."""
    ads = _ads(spark, root, ["ad_id", "phrase"])
    return ads.select("ad_id", tx.normalize_text(F.col("phrase")).alias("phrase_norm"))


def collapse_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Phrases with immediate repetitions of a word reduced to one copy."""
    ads = _ads(spark, root, ["ad_id", "phrase"])
    return ads.select("ad_id", tx.collapse_repeated_words(F.col("phrase")).alias("phrase_collapsed"))


def title_acronyms(spark: SparkSession, root: str) -> DataFrame:
    """Acronym of each advert title."""
    ads = _ads(spark, root, ["ad_id", "title"])
    return ads.select("ad_id", tx.acronym(F.col("title")).alias("acronym"))


def phrase_region_tags(spark: SparkSession, root: str, dictionary: dict | None = None) -> DataFrame:
    """The first region whose city list contains a whole token of the phrase, else 'undefined'.

    Without a ``dictionary``, regions, their order and their cities come from ``word_forms``.
    """
    ads = _ads(spark, root, ["ad_id", "phrase"])
    if dictionary:
        return ads.select("ad_id", tx.tag_by_keywords(F.col("phrase"), dictionary).alias("region"))
    cities = read_table(spark, root, "word_forms", ["form", "region", "region_order"]).where("region is not null")
    named = cities.select(F.lower("form").alias("word"), F.struct(F.isnull("region_order").alias("unordered"), "region_order", "region").alias("found"))
    words = ads.select("phrase").distinct().select("phrase", F.explode(F.split(F.lower("phrase"), r"(?U)\s+")).alias("word"))
    first = words.join(named, "word").groupBy("phrase").agg(F.min("found").getField("region").alias("region"))
    return ads.join(first, "phrase", "left").select("ad_id", F.coalesce("region", F.lit("undefined")).alias("region"))


PHRASE_REGION_TAGS_SQL = r"""
WITH found AS (
  SELECT p.phrase, first(region ORDER BY region_order NULLS LAST, region) AS region
  FROM (SELECT DISTINCT phrase FROM ad_phrases) p JOIN word_forms w
    ON w.region IS NOT NULL AND list_contains(string_split_regex(lower(p.phrase), '\s+'), lower(w.form))
  GROUP BY 1)
SELECT ad_id, coalesce(region, 'undefined') AS region FROM ad_phrases LEFT JOIN found USING (phrase)
"""


def regional_demand(spark: SparkSession, root: str) -> DataFrame:
    """Adverts and impressions per region, by the cities that phrases name in any inflected form.

    Inflected forms are resolved in ``word_forms`` first, so that each phrase,
    counted once however often it is stored, meets a single small table.
    """
    forms = read_table(spark, root, "word_forms", ["form", "lemma", "region", "region_order"])
    place = F.struct(F.isnull("region_order").alias("unordered"), "region_order", "region").alias("place")
    cities = forms.where("region is not null").select(F.col("form").alias("city"), place)
    named = forms.join(cities, F.col("lemma") == F.col("city")).groupBy(F.col("form").alias("word")).agg(F.min("place").alias("place"))
    phrases = _ads(spark, root, ["phrase", "shows"]).groupBy("phrase").agg(F.count("*").alias("ads"), F.sum("shows").alias("shows"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("phrase", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    placed = phrases.withColumn("word", F.explode_outer(words)).join(named, "word", "left")
    first = placed.groupBy("phrase", "ads", "shows").agg(F.min("place").getField("region").alias("region"))
    return first.groupBy(F.coalesce("region", F.lit("undefined")).alias("region")).agg(F.sum("ads").alias("ads"), F.sum("shows").alias("shows"))


REGIONAL_DEMAND_SQL = r"""
WITH words AS (
  SELECT ad_id, lower(unnest(regexp_extract_all(phrase, '\p{L}+'))) AS word FROM ad_phrases),
found AS (
  SELECT ad_id, first(c.region ORDER BY c.region_order NULLS LAST, c.region) AS region
  FROM words LEFT JOIN word_forms w ON w.form = word JOIN word_forms c ON c.form = coalesce(w.lemma, word)
  WHERE c.region IS NOT NULL GROUP BY ad_id)
SELECT coalesce(region, 'undefined') AS region, count(*) AS ads, CAST(sum(shows) AS BIGINT) AS shows
FROM ad_phrases LEFT JOIN found USING (ad_id) GROUP BY 1
"""


def lemmatize_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each phrase with its words in dictionary form; words that ``word_forms`` lacks stay as they are."""
    ads = _ads(spark, root, ["ad_id", "phrase"]).where("phrase is not null")
    lexicon = read_table(spark, root, "word_forms", ["form", "lemma"]).where("lemma is not null").groupBy("form").agg(F.min("lemma").alias("lemma"))
    return tx.lemmatize(ads.select("ad_id", tx.normalize_text(F.col("phrase")).alias("phrase")), "ad_id", "phrase", lexicon)


def campaign_counts(spark: SparkSession, root: str) -> DataFrame:
    """Adverts per campaign tag parsed from the landing link (NULL when absent)."""
    ads = _ads(spark, root, ["link"])
    return ads.groupBy(tx.query_param(F.col("link"), "utm_campaign").alias("campaign")).agg(F.count(F.lit(1)).alias("ads"))


def ad_text_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word of each advert text, with its position from 0."""
    return tx.tokens_with_positions(_ads(spark, root, ["ad_id", "ad_text"]), "ad_id", "ad_text")


def initial_letter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words of all advert texts starting with a vowel and with a consonant."""
    return tx.initial_letter_counts(_ads(spark, root, ["ad_text"]), "ad_text")


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses per domain across document texts."""
    return tx.email_domain_counts(read_table(spark, root, "documents", ["text"]), "text")


EMAIL_DOMAIN_COUNTS_SQL = """
SELECT lower(d) AS domain, count(*) AS addresses FROM (
  SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@((?:[A-Za-z0-9-]+\\.)+[A-Za-z]{2,})', 1)) AS d FROM documents)
GROUP BY 1
"""
