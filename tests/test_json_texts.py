"""JSON texts as they arrive: only whole objects with fields of the right type count. All texts are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lodestar.plans import shop_reports
from lodestar.sources.notices import file_event_manifest
from lodestar.streaming.messages import VALUE_FEED, parse_messages


def test_only_whole_messages_of_the_right_types_are_valid(spark):
    message = lambda uid, val: '{"uid": ' + uid + ', "dt": "2024-06-01 10:00:00", "val": ' + val + "}"
    good = [message('"a"', "1"), message('"a"', '"-2.5e3"'), " " + message('"a"', "null") + "\n"]
    bad = [good[0] + "],[" + good[1], good[0].replace('"', "'"), good[0] + " zz", good[0][:-1], message("7", "1"), message('7, "x": {"uid": "b"}', "1"), message('"a"', '"1.5d"'), "[]", None]
    found = parse_messages(spark.createDataFrame([(k, v) for k, v in enumerate(good + bad)], "k int, value string"), VALUE_FEED)
    assert [r["valid"] for r in found.orderBy("k").collect()] == [True] * 3 + [False] * 9


def test_notices_with_stray_text_announce_nothing(spark):
    body = '{"name": "a.zip", "bucket": "b", "timeCreated": "2024-01-01T00:00:00Z"}'
    notices = spark.createDataFrame([("1", body), ("2", body + " zz"), ("3", body[:-1]), ("4", None), ("5", body + "],[" + body), ("6", body.replace('"', "'"))], "msg_id string, body string")
    assert [r["msg_id"] for r in file_event_manifest(notices).collect()] == ["1"]


def test_order_totals_and_rates(spark, tmp_path):
    orders = ['{"a": 1, "b": 2.5, "c": "3", "d": null, "e": true, "f": {"g": 9}}', "{}", '{"a": 1, "b": 2, "a": 5}', "[1]", "", None, '{"a": 1', '{"a": 1} x', "{'a': 1}", '{"a": 1}],[{"b": 2}']
    rates = ['{"Valute": {"EUR": {"Value": 99.1234, "Previous": 99.0}, "USD": {"Value": 90.5, "Previous": null}}}', '{"Valute": {"EUR": {"Value": 99.1}}']
    rows = [(k, o, rates[min(k, 1)]) for k, o in enumerate(orders)]
    spark.createDataFrame(rows, "report_id long, orders string, rates string").write.parquet(os.path.join(tmp_path, "shop_reports.parquet"))
    totals = shop_reports.json_map_totals(spark, str(tmp_path)).orderBy("report_id").collect()
    assert [r["total"] for r in totals] == [3.5, 0.0, 7.0, None, None, None, None, None, None, None]
    changes = shop_reports.rate_changes(spark, str(tmp_path)).where(F.col("report_id") < 2).collect()
    found = {(r["report_id"], r["code"]): (r["value"], r["change"]) for r in changes}
    assert found[0, "EUR"] == (99.1234, 0.1234) and found[0, "USD"] == (90.5, None)
    assert len(found) == 6 and found[0, "BRL"] == found[1, "EUR"] == (None, None)
