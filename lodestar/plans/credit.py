"""Card-account analytics: stored score audits, evaluation, encodings and splits.

``predicted_default_payment_next_month`` is an array of
``struct<tables: struct<score, value>>`` elements, one per class, written
by an earlier scoring job; the label is ``default_payment_next_month``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.models import evaluation as ev
from lodestar.models import splits
from lodestar.operators import aggregates as agg
from lodestar.operators.filters import map_values
from lodestar.operators.windows import prefix_sums
from lodestar.sources.tables import read_table

PRED = "predicted_default_payment_next_month"
LABEL = "default_payment_next_month"

# Education codes and their names; any other code maps to "unknown".
EDUCATION_NAMES = {1: "graduate school", 2: "university", 3: "high school", 4: "others"}


def _accounts(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return read_table(spark, root, "credit_accounts", cols)


def _elements(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored prediction element (empty or NULL arrays give none)."""
    acc = _accounts(spark, root, ["id", PRED])
    return acc.select("id", F.explode(PRED).alias("e")).select(
        "id", F.col("e.tables.score").alias("score"), F.col("e.tables.value").alias("value")
    )


def positive_score(arr: Column) -> Column:
    """Score of the first element whose class is '1' (NULL if none)."""
    firsts = F.filter(arr, lambda e: e["tables"]["value"] == F.lit("1"))
    return F.try_element_at(firsts, F.lit(1))["tables"]["score"]


def _scored(spark: SparkSession, root: str) -> DataFrame:
    acc = _accounts(spark, root, ["id", LABEL, PRED])
    return acc.select("id", F.col(LABEL).alias("label"), positive_score(F.col(PRED)).alias("score")).filter(
        F.col("score").isNotNull()
    )


def limit_profile_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Per age (NULL included): approximate median, mean, min, max and count of limits, oldest first."""
    return agg.group_profile(_accounts(spark, root, ["age", "limit_balance"]), "age", "limit_balance")


LIMIT_PROFILE_BY_AGE_SQL = """
SELECT age, quantile_disc(limit_balance, 0.5) AS med_val, avg(limit_balance) AS avg_val, min(limit_balance) AS min_val,
       max(limit_balance) AS max_val, count(limit_balance) AS cnt_val
FROM credit_accounts GROUP BY age
"""


def audit_nested_scores(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Count prediction elements as OK or ERROR by the fixed score rule; the label is not used."""
    e = _elements(spark, root)
    ok = ((F.col("score") < threshold) & (F.col("value") == "1")) | ((F.col("score") >= threshold) & (F.col("value") == "0"))
    stat = F.when(ok, F.lit("OK")).otherwise(F.lit("ERROR"))
    return e.groupBy(stat.alias("stat")).agg(F.count(F.lit(1)).alias("n"))


AUDIT_NESTED_SCORES_SQL = """
SELECT CASE WHEN (e.tables.score < 0.5 AND e.tables.value = '1') OR (e.tables.score >= 0.5 AND e.tables.value = '0')
            THEN 'OK' ELSE 'ERROR' END AS stat, count(*) AS n
FROM (SELECT unnest(predicted_default_payment_next_month) AS e FROM credit_accounts) GROUP BY 1
"""


def list_nested_errors(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Elements failing the narrower rule (score >= threshold with class '0'); NULL scores fail."""
    e = _elements(spark, root)
    passes = (F.col("score") >= threshold) & (F.col("value") == "0")
    return e.filter(~F.coalesce(passes, F.lit(False))).select("id", "score", "value")


LIST_NESTED_ERRORS_SQL = """
SELECT id, e.tables.score AS score, e.tables.value AS value
FROM (SELECT id, unnest(predicted_default_payment_next_month) AS e FROM credit_accounts)
WHERE NOT coalesce(e.tables.score >= 0.5 AND e.tables.value = '0', false)
"""

_SCORED_SQL = """
WITH s AS (
  SELECT default_payment_next_month AS label,
         list_filter(predicted_default_payment_next_month, lambda x: x.tables.value = '1')[1].tables.score AS score
  FROM credit_accounts)
"""


def classification_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and rates of the stored positive-class scores at ``threshold``."""
    return ev.classification_report(_scored(spark, root), "label", "score", threshold)


CLASSIFICATION_REPORT_SQL = _SCORED_SQL + """
, c AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
              count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
              count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn,
              count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
       FROM s WHERE score IS NOT NULL)
SELECT tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       (coalesce(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END, 0) + coalesce(CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END, 0)) / 2 AS macro_precision,
       (tp + tn) / (tp + fp + tn + fn) AS micro_precision
FROM c
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per distinct stored score, the origin, and the trapezoid AUC."""
    return ev.roc_curve(_scored(spark, root), "label", "score")


ROC_CURVE_SQL = _SCORED_SQL + """
, g AS (SELECT score AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM s WHERE score IS NOT NULL GROUP BY score),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM g),
c AS (SELECT t, pos, neg, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn FROM g),
pts AS (SELECT t, cn / N AS fpr, cp / P AS tpr, (neg / N) * (cp / P + (cp - pos) / P) / 2 AS a FROM c, tot)
SELECT t AS threshold, fpr, tpr, (SELECT sum(a) FROM pts) AS auc FROM pts
UNION ALL SELECT NULL, 0.0, 0.0, (SELECT sum(a) FROM pts)
"""


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall per distinct stored score and the average precision."""
    return ev.precision_recall_curve(_scored(spark, root), "label", "score")


PRECISION_RECALL_CURVE_SQL = _SCORED_SQL + """
, g AS (SELECT score AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM s WHERE score IS NOT NULL GROUP BY score),
tot AS (SELECT sum(pos) AS P FROM g),
c AS (SELECT t, pos, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn FROM g),
pts AS (SELECT t, cp / (cp + cn) AS precision, cp / P AS recall, pos / P * cp / (cp + cn) AS a FROM c, tot)
SELECT t AS threshold, precision, recall, (SELECT sum(a) FROM pts) AS average_precision FROM pts
"""


def woe_education(spark: SparkSession, root: str) -> DataFrame:
    """Weight of evidence of each education level for the default label (0.5 smoothing)."""
    acc = _accounts(spark, root, ["education", LABEL])
    y = F.col(LABEL)
    n1_all = acc.select(F.count_if(y == 1)).scalar()
    n0_all = acc.select(F.count_if(y == 0)).scalar()
    per = acc.groupBy("education").agg(F.count_if(y == 1).alias("n1"), F.count_if(y == 0).alias("n0"))
    woe = F.log(((F.col("n1") + 0.5) / n1_all) / ((F.col("n0") + 0.5) / n0_all))
    return per.select("education", "n1", "n0", woe.alias("woe"))


WOE_EDUCATION_SQL = """
WITH t AS (SELECT count(*) FILTER (WHERE default_payment_next_month = 1) AS all_pos,
                  count(*) FILTER (WHERE default_payment_next_month = 0) AS all_neg FROM credit_accounts)
SELECT education, n1, n0, ln(((n1 + 0.5) / all_pos) / ((n0 + 0.5) / all_neg)) AS woe
FROM (SELECT education, count(*) FILTER (WHERE default_payment_next_month = 1) AS n1,
             count(*) FILTER (WHERE default_payment_next_month = 0) AS n0
      FROM credit_accounts GROUP BY education), t
"""


def target_encode_education(spark: SparkSession, root: str, smoothing: float = 10.0) -> DataFrame:
    """Counts and prior-smoothed default rates per (education, marriage) combination."""
    acc = _accounts(spark, root, ["education", "marriage", LABEL])
    prior = acc.select(F.avg(F.col(LABEL))).scalar()
    per = acc.groupBy("education", "marriage").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("__s"))
    rate = (F.col("__s") + F.lit(smoothing) * prior) / (F.col("n") + F.lit(smoothing))
    return per.select("education", "marriage", "n", rate.alias("rate"))


TARGET_ENCODE_EDUCATION_SQL = """
WITH p AS (SELECT avg(default_payment_next_month) AS prior FROM credit_accounts)
SELECT education, marriage, count(*) AS n, (sum(default_payment_next_month) + 10 * any_value(prior)) / (count(*) + 10) AS rate
FROM credit_accounts, p GROUP BY education, marriage
"""


def split_gain(spark: SparkSession, root: str, feature: str = "pay_0") -> DataFrame:
    """Gini and entropy gain of every threshold split ``feature <= t`` of the label.

    Class counts per distinct value are accumulated with distributed running
    sums; every threshold's impurities then come from its cumulative counts
    and the totals.
    """
    acc = _accounts(spark, root, [feature, LABEL])
    per = acc.groupBy(F.col(feature).alias("t")).agg(
        F.count_if(F.col(LABEL) == 1).alias("c1"), F.count_if(F.col(LABEL) != 1).alias("c0")
    )
    cum = prefix_sums(per, "t", ["c1", "c0"])
    T1 = per.select(F.sum("c1")).scalar()
    T0 = per.select(F.sum("c0")).scalar()
    tmax = per.select(F.max("t")).scalar()
    n = T1 + T0

    def gini(a: Column, b: Column) -> Column:
        s = a + b
        return F.when(s > 0, 1 - (a / s) * (a / s) - (b / s) * (b / s)).otherwise(F.lit(0.0))

    def entropy(a: Column, b: Column) -> Column:
        s = a + b

        def term(x: Column) -> Column:
            return F.when(x > 0, -(x / s) * F.log2(x / s)).otherwise(F.lit(0.0))

        return F.when(s > 0, term(a) + term(b)).otherwise(F.lit(0.0))

    l1, l0 = F.col("cum_c1"), F.col("cum_c0")
    r1, r0 = T1 - l1, T0 - l0
    wl = (l1 + l0) / n
    wr = (r1 + r0) / n
    return cum.filter(F.col("t") < tmax).select(
        F.col("t").cast("int").alias("threshold"),
        (gini(T1, T0) - wl * gini(l1, l0) - wr * gini(r1, r0)).alias("gini_gain"),
        (entropy(T1, T0) - wl * entropy(l1, l0) - wr * entropy(r1, r0)).alias("entropy_gain"),
    )


SPLIT_GAIN_SQL = """
WITH g AS (SELECT pay_0 AS t, count(*) FILTER (WHERE default_payment_next_month = 1) AS c1,
                  count(*) FILTER (WHERE default_payment_next_month <> 1) AS c0 FROM credit_accounts GROUP BY pay_0),
tot AS (SELECT sum(c1) AS T1, sum(c0) AS T0, max(t) AS tmax FROM g),
c AS (SELECT t, sum(c1) OVER (ORDER BY t) AS l1, sum(c0) OVER (ORDER BY t) AS l0 FROM g),
x AS (SELECT t, l1, l0, T1 - l1 AS r1, T0 - l0 AS r0, T1, T0, tmax FROM c, tot)
SELECT CAST(t AS INTEGER) AS threshold,
  (1 - (T1/(T1+T0))^2 - (T0/(T1+T0))^2)
  - (l1+l0)/(T1+T0) * (1 - (l1/(l1+l0))^2 - (l0/(l1+l0))^2)
  - (r1+r0)/(T1+T0) * (1 - (r1/(r1+r0))^2 - (r0/(r1+r0))^2) AS gini_gain,
  (-(CASE WHEN T1 > 0 THEN T1/(T1+T0) * log2(T1/(T1+T0)) ELSE 0 END) - (CASE WHEN T0 > 0 THEN T0/(T1+T0) * log2(T0/(T1+T0)) ELSE 0 END))
  - (l1+l0)/(T1+T0) * (-(CASE WHEN l1 > 0 THEN l1/(l1+l0) * log2(l1/(l1+l0)) ELSE 0 END) - (CASE WHEN l0 > 0 THEN l0/(l1+l0) * log2(l0/(l1+l0)) ELSE 0 END))
  - (r1+r0)/(T1+T0) * (-(CASE WHEN r1 > 0 THEN r1/(r1+r0) * log2(r1/(r1+r0)) ELSE 0 END) - (CASE WHEN r0 > 0 THEN r0/(r1+r0) * log2(r0/(r1+r0)) ELSE 0 END)) AS entropy_gain
FROM x WHERE t < tmax
"""


def train_test_split(spark: SparkSession, root: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Repeatable, disjoint hold-out split of accounts by id and seed."""
    return splits.train_test_split(_accounts(spark, root, ["id"]), "id", fraction, seed)


def stratified_split(spark: SparkSession, root: str, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Hold-out split keeping the default rate equal in both parts."""
    acc = _accounts(spark, root, ["id", LABEL])
    return splits.stratified_split(acc, "id", LABEL, fraction, seed).select("id", "split")


def education_labels(spark: SparkSession, root: str) -> DataFrame:
    """Education codes recoded to names, ``unknown`` for any other code."""
    acc = _accounts(spark, root, ["id", "education"])
    return acc.select("id", "education", map_values(F.col("education"), EDUCATION_NAMES, "unknown").alias("education_label"))


EDUCATION_LABELS_SQL = """
SELECT id, education, CASE education WHEN 1 THEN 'graduate school' WHEN 2 THEN 'university'
                                     WHEN 3 THEN 'high school' WHEN 4 THEN 'others' ELSE 'unknown' END AS education_label
FROM credit_accounts
"""
