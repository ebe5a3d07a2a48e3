"""Clickstream analytics over page views (``hits``) and web sessions (``ga_sessions``).

``user_id`` is an unsigned 64-bit number stored as decimal(20,0) so that
values above 2^63 neither wrap nor merge. Counters and users are skewed;
every grouping below is a partial/final hash aggregation, so a hot key
is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import url_host, url_section
from lodestar.operators import aggregates as agg
from lodestar.operators.filters import traffic_type
from lodestar.operators.joins import latest_per_key_join
from lodestar.operators.windows import number_sessions
from lodestar.session import work_path
from lodestar.sources.sinks import write_clustered
from lodestar.sources.tables import read_table


def _hits(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "hits", cols)


def hits_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Page views per event date."""
    return _hits(spark, root, ["event_date"]).groupBy("event_date").agg(F.count(F.lit(1)).alias("hits"))


HITS_PER_DAY_SQL = "SELECT event_date, count(*) AS hits FROM hits GROUP BY event_date"


def distinct_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per event date."""
    return agg.count_distinct(_hits(spark, root, ["event_date", "user_id"]), ["event_date"], "user_id", "unique_users_exact")


DISTINCT_USERS_PER_DAY_SQL = "SELECT event_date, count(DISTINCT user_id) AS unique_users_exact FROM hits GROUP BY event_date"


def approx_users_per_day(spark: SparkSession, root: str, lg_nominal_entries: int = 14) -> DataFrame:
    """Approximate distinct users per event date from mergeable theta sketches.

    A theta sketch with 2^14 nominal entries is exact while a day has fewer
    distinct users than that and has about 0.8% relative standard error
    beyond. Sketches merge map-side, so each task ships one small sketch
    per day instead of its user ids, and the estimate is capped at the
    day's row count.
    """
    hits = _hits(spark, root, ["event_date", "user_id"])
    sketch = F.theta_sketch_agg(F.col("user_id").cast("string"), lg_nominal_entries)
    return hits.groupBy("event_date").agg(
        F.least(F.round(F.theta_sketch_estimate(sketch)).cast("long"), F.count(F.lit(1))).alias("unique_users_approx")
    )


def users_by_source_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per traffic source id and event date."""
    hits = _hits(spark, root, ["traffic_source_id", "event_date", "user_id"])
    return agg.count_distinct(hits, ["traffic_source_id", "event_date"], "user_id", "unique_users_exact")


USERS_BY_SOURCE_DAY_SQL = """
SELECT traffic_source_id, event_date, count(DISTINCT user_id) AS unique_users_exact
FROM hits GROUP BY traffic_source_id, event_date
"""


def top_browser_countries(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The browser countries (exactly as stored, NULL as one group) with most views."""
    counts = _hits(spark, root, ["browser_country"]).groupBy("browser_country").agg(F.count(F.lit(1)).alias("cnt"))
    top = agg.top_k(counts, [F.col("cnt").desc(), F.col("browser_country").asc_nulls_last()], k)
    return top.select("rank", "browser_country", "cnt")


TOP_BROWSER_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, browser_country ASC NULLS LAST) AS INTEGER) AS rank, browser_country, cnt
FROM (SELECT browser_country, count(*) AS cnt FROM hits GROUP BY browser_country)
ORDER BY cnt DESC, browser_country ASC NULLS LAST LIMIT 5
"""


def classify_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's traffic type from its source and the visitor's country."""
    hits = _hits(spark, root, ["hit_id", "traffic_source", "region"])
    return hits.select("hit_id", traffic_type(F.col("traffic_source"), F.col("region")).alias("source_type"))


CLASSIFY_TRAFFIC_SQL = """
SELECT hit_id, CASE WHEN traffic_source IN ('yandex', 'google') THEN 'organic'
                    WHEN traffic_source = 'paid' AND region = 'Russia' THEN 'ad'
                    WHEN traffic_source = 'paid' THEN 'other'
                    ELSE traffic_source END AS source_type
FROM hits
"""


def article_pages(spark: SparkSession, root: str, section: str | None = None) -> DataFrame:
    """Views of news articles: a '/' then eight ASCII digits and '-' in the URL.

    With ``section`` the digits must follow ``/<section>/``.
    """
    import re

    prefix = f"/{re.escape(section)}/" if section else "/"
    pattern = prefix + r"([0-9]{8})-"
    hits = _hits(spark, root, ["hit_id", "url"])
    return hits.filter(F.col("url").rlike(pattern)).select(
        "hit_id", "url", F.regexp_extract("url", pattern, 1).alias("article_day")
    )


ARTICLE_PAGES_SQL = """
SELECT hit_id, url, regexp_extract(url, '/([0-9]{8})-', 1) AS article_day
FROM hits WHERE regexp_matches(url, '/[0-9]{8}-')
"""


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Every hit of a buying user, with that user's latest purchase category."""
    hits = _hits(spark, root, ["hit_id", "user_id", "event_time", "goal_category"])
    purchases = hits.filter(F.col("goal_category").isNotNull())
    return latest_per_key_join(
        hits.select("hit_id", "user_id"),
        purchases,
        key="user_id",
        value="goal_category",
        order=[F.col("event_time"), F.col("hit_id")],
        name="category",
    ).select("hit_id", "user_id", "category")


PURCHASE_FUNNEL_SQL = """
SELECT h.hit_id, h.user_id, p.category
FROM hits h JOIN (
  SELECT user_id, arg_max(goal_category, (epoch_us(event_time), hit_id)) AS category
  FROM hits WHERE goal_category IS NOT NULL GROUP BY user_id) p ON h.user_id = p.user_id
"""


def visits_beside_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Per user, visit count beside the number of purchases in each category.

    Both sides are reduced to one row per key before the join, so the join
    never multiplies raw hits.
    """
    hits = _hits(spark, root, ["user_id", "goal_category"])
    visits = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    bought = (
        hits.filter(F.col("goal_category").isNotNull())
        .groupBy("user_id", F.col("goal_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return visits.join(bought, "user_id", "left").select(
        "user_id", "visits", "category", F.coalesce(F.col("purchases"), F.lit(0)).alias("purchases")
    )


VISITS_BESIDE_PURCHASES_SQL = """
SELECT v.user_id, v.visits, b.category, coalesce(b.purchases, 0) AS purchases
FROM (SELECT user_id, count(*) AS visits FROM hits GROUP BY user_id) v
LEFT JOIN (SELECT user_id, goal_category AS category, count(*) AS purchases FROM hits
           WHERE goal_category IS NOT NULL GROUP BY 1, 2) b ON v.user_id = b.user_id
"""


def views_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Hits divided by distinct users, rounded half to even to 2 places."""
    return agg.per_user_average(_hits(spark, root, ["user_id"]), "user_id", 2)


VIEWS_PER_USER_SQL = "SELECT round_even(count(*) / count(DISTINCT user_id), 2) AS views_per_user FROM hits"


def clustered_counter_lookup(
    spark: SparkSession,
    root: str,
    counter_id: int = 100001,
    start: str = "2024-04-01",
    end: str = "2024-04-30",
    store: str | None = None,
) -> DataFrame:
    """Store hits by month sorted by counter and date, then answer a counter lookup.

    The copy is partitioned by ``month`` and sorted within files by
    (counter_id, event_date, hash of user_id). The lookup adds the month
    predicate explicitly so whole month folders are pruned, and the
    counter/date predicates skip row groups by their min/max statistics.
    """
    path = store or work_path(spark, "clustered_hits", root)
    hits = _hits(spark, root, ["hit_id", "event_date", "counter_id", "user_id"])
    write_clustered(hits, path, "event_date", ["counter_id", "event_date"], hash_col="user_id")
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    stored = spark.read.parquet(path)
    hit = stored.filter(
        F.col("month").between(d0.strftime("%Y%m"), d1.strftime("%Y%m"))
        & (F.col("counter_id") == F.lit(counter_id))
        & F.col("event_date").between(F.lit(d0), F.lit(d1))
    )
    return hit.agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"))


CLUSTERED_COUNTER_LOOKUP_SQL = """
SELECT count(*) AS views, count(DISTINCT user_id) AS users FROM hits
WHERE counter_id = 100001 AND event_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
"""


def section_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Page views and distinct visitors per site and section, read from the visited links."""
    hits = _hits(spark, root, ["url", "user_id"])
    return hits.groupBy(url_host(F.col("url")).alias("host"), url_section(F.col("url")).alias("section")).agg(
        F.count("*").alias("views"), F.count_distinct("user_id").alias("users")
    )


SECTION_TRAFFIC_SQL = """
SELECT lower(regexp_extract(url, '//([^/?#]*)', 1)) AS host, regexp_extract(url, '//[^/?#]*/([^/?#]*)', 1) AS section,
       count(*) AS views, count(DISTINCT user_id) AS users
FROM hits GROUP BY 1, 2
"""


def source_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Views, visitors, purchases and purchases per view of each traffic source, NULL being one of its own."""
    hits = _hits(spark, root, ["traffic_source", "user_id", "goal_category"])
    return hits.groupBy("traffic_source").agg(
        F.count("*").alias("views"),
        F.count_distinct("user_id").alias("users"),
        F.count("goal_category").alias("purchases"),
        (F.count("goal_category") / F.count("*")).alias("conversion"),
    )


SOURCE_CONVERSION_SQL = """
SELECT traffic_source, count(*) AS views, count(DISTINCT user_id) AS users, count(goal_category) AS purchases,
       count(goal_category) / count(*) AS conversion
FROM hits GROUP BY traffic_source
"""


def site_visits(spark: SparkSession, root: str, idle_minutes: int = 30) -> DataFrame:
    """Each user's visits: page views that follow one another within ``idle_minutes``.

    A visit tells when it began and ended, the page and traffic source that
    it began with, its views, different pages and purchases. Midnight, other
    sites and other sources don't end a visit.
    """
    hits = _hits(spark, root, ["hit_id", "user_id", "event_time", "url", "traffic_source", "goal_category"])
    visits = number_sessions(hits, "user_id", "event_time", idle_minutes * 60, "visit_no").groupBy("user_id", "visit_no").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("views"),
        F.count_distinct("url").alias("pages"),
        F.min_by(F.struct("url", "traffic_source"), F.struct("event_time", "hit_id")).alias("entry"),
        F.count("goal_category").alias("purchases"),
    )
    entry = [F.col("entry.url").alias("entry_url"), F.col("entry.traffic_source").alias("entry_source")]
    return visits.select("user_id", "visit_no", "started_at", "ended_at", "views", "pages", *entry, "purchases")


SITE_VISITS_SQL = """
WITH marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM hits WINDOW w AS (PARTITION BY user_id ORDER BY event_time, hit_id)),
numbered AS (
  SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY event_time, hit_id) AS BIGINT) AS visit_no FROM marked)
SELECT user_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS views, count(DISTINCT url) AS pages,
       first(url ORDER BY event_time, hit_id) AS entry_url, first(traffic_source ORDER BY event_time, hit_id) AS entry_source,
       count(goal_category) AS purchases
FROM numbered GROUP BY user_id, visit_no
"""


def _session_pages(spark: SparkSession, root: str) -> DataFrame:
    sessions = read_table(spark, root, "ga_sessions", ["hits"])
    return sessions.select(F.explode("hits").alias("h")).select(
        F.col("h.page.page_path").alias("page_path"), F.col("h.page.hostname").alias("hostname")
    )


def top_session_pages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequent (page path, host) pairs across all session hits."""
    counts = _session_pages(spark, root).groupBy("page_path", "hostname").agg(F.count(F.lit(1)).alias("cnt"))
    order = [F.col("cnt").desc(), F.col("page_path").asc_nulls_last(), F.col("hostname").asc_nulls_last()]
    return agg.top_k(counts, order, k).select("rank", "page_path", "hostname", "cnt")


TOP_SESSION_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, page_path ASC NULLS LAST, hostname ASC NULLS LAST) AS INTEGER) AS rank,
       page_path, hostname, cnt
FROM (SELECT h.page.page_path AS page_path, h.page.hostname AS hostname, count(*) AS cnt
      FROM (SELECT unnest(hits) AS h FROM ga_sessions) GROUP BY 1, 2)
ORDER BY cnt DESC, page_path ASC NULLS LAST, hostname ASC NULLS LAST LIMIT 10
"""


def session_hostnames(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL host names across all session hits (case-sensitive)."""
    return _session_pages(spark, root).select("hostname").filter(F.col("hostname").isNotNull()).distinct()


SESSION_HOSTNAMES_SQL = """
SELECT DISTINCT h.page.hostname AS hostname FROM (SELECT unnest(hits) AS h FROM ga_sessions)
WHERE h.page.hostname IS NOT NULL
"""
