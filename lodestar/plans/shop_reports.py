"""Reports that shops send in: order totals, exchange rates, contact numbers, visits, and where the paper copies are.

``shop_reports`` has one row per report. Its ``orders`` and ``rates`` are JSON texts
as sent, some of them broken.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.structured import STRICT_JSON, is_json_object
from lodestar.session import work_path
from lodestar.sources.sinks import write_clustered
from lodestar.sources.tables import read_table

RATES = "Valute map<string, struct<Value: double, Previous: double>>"


def json_map_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total order value of each report: the sum of the numbers in its object of orders.

    Values that are no JSON numbers add nothing, and of a repeated key the last
    value counts. A text that isn't one whole JSON object has no total.
    """
    reports = read_table(spark, root, "shop_reports", ["report_id", "orders"])
    found = reports.select("report_id", F.when(is_json_object(F.col("orders")), F.from_json("orders", "map<string, variant>", STRICT_JSON)).alias("orders"))
    keys, values = F.map_keys("orders"), F.map_values("orders")
    last = F.filter(values, lambda _, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), F.get(keys, i)))
    counted = F.when(F.size(F.array_distinct(keys)) < F.size(keys), last).otherwise(values)
    is_number = lambda v: F.coalesce(F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.lit(False))
    number = lambda v: F.when(is_number(v), F.try_variant_get(v, "$", "double")).otherwise(0.0)
    return found.select("report_id", F.aggregate(counted, F.lit(0.0), lambda total, v: total + number(v)).alias("total"))


def rate_changes(spark: SparkSession, root: str, codes: tuple[str, ...] = ("EUR", "USD", "BRL")) -> DataFrame:
    """Value of each wanted currency in each report's rates, and its change from the previous value to 4 places.

    Every report has a row for every code, with nulls where its rates lack the
    code or aren't whole.
    """
    reports = read_table(spark, root, "shop_reports", ["report_id", "rates"])
    read = reports.select("report_id", F.when(is_json_object(F.col("rates")), F.from_json("rates", RATES, STRICT_JSON)).getField("Valute").alias("rates"))
    listed = read.select("report_id", "rates", F.explode(F.array(*map(F.lit, codes))).alias("code"))
    rate = F.try_element_at("rates", F.col("code"))
    value, previous = rate.getField("Value"), rate.getField("Previous")
    return listed.select("report_id", "code", value.alias("value"), F.round(value - previous, 4).alias("change"))


def phone_standardization(spark: SparkSession, root: str) -> DataFrame:
    """Mobile numbers as ``+7-xxx-xxx-xx-xx``, and whether each report's contact number is one."""
    plain = F.translate("phone", " \t\r\n()-", "")
    valid = F.coalesce(plain.rlike(r"\A(\+7|7|8)?9[0-9]{9}\z"), F.lit(False))
    standard = F.regexp_replace(F.right(plain, F.lit(10)), "(...)(...)(..)(..)", "+7-$1-$2-$3-$4")
    return read_table(spark, root, "shop_reports", ["report_id", "phone"]).select("report_id", F.when(valid, standard).alias("phone_standard"), valid.alias("is_valid"))


PHONE_STANDARDIZATION_SQL = r"""
WITH p AS (SELECT report_id, regexp_replace(phone, '[ \t\r\n()-]', '', 'g') AS plain FROM shop_reports),
v AS (SELECT *, coalesce(regexp_full_match(plain, '(\+7|7|8)?9[0-9]{9}'), false) AS is_valid FROM p)
SELECT report_id, CASE WHEN is_valid THEN regexp_replace(right(plain, 10), '(...)(...)(..)(..)', '+7-\1-\2-\3-\4') END AS phone_standard, is_valid FROM v
"""


def keyed_visit_sum(spark: SparkSession, root: str, counter_id: int = 500001, start: str = "2024-04-01", end: str = "2024-04-30", store: str | None = None) -> DataFrame:
    """Visits of one counter from ``start`` to ``end``, 0 if there are none.

    Answered from a copy of the reports stored by month and sorted by counter and
    date, so only matching row groups are read.
    """
    path = store or work_path(spark, "clustered_reports", root)
    reports = read_table(spark, root, "shop_reports", ["report_id", "event_date", "counter_id", "visits"])
    write_clustered(reports, path, "event_date", ["counter_id", "event_date"], hash_col="report_id")
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    wanted = F.col("month").between(first.strftime("%Y%m"), last.strftime("%Y%m")) & (F.col("counter_id") == counter_id) & F.col("event_date").between(F.lit(first), F.lit(last))
    return spark.read.parquet(path).where(wanted).agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"))


KEYED_VISIT_SUM_SQL = """
SELECT CAST(coalesce(sum(visits), 0) AS BIGINT) AS visits FROM shop_reports
WHERE counter_id = 500001 AND event_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
"""


def shelf_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The first shelf whose list has each report's paper number, null if none has."""
    shelves = read_table(spark, root, "shelves", ["shelf_id", "numbers"])
    first = shelves.select("shelf_id", F.explode("numbers").alias("paper_number")).groupBy("paper_number").agg(F.min("shelf_id").alias("shelf_id"))
    return read_table(spark, root, "shop_reports", ["report_id", "paper_number"]).join(first, "paper_number", "left").select("report_id", "paper_number", "shelf_id")


SHELF_LOOKUP_SQL = """
SELECT report_id, paper_number, shelf_id FROM shop_reports
LEFT JOIN (SELECT n AS paper_number, min(shelf_id) AS shelf_id FROM (SELECT shelf_id, unnest(numbers) AS n FROM shelves) GROUP BY 1) USING (paper_number)
"""
