"""Operators without a table job of their own, on small constructed rows."""

from __future__ import annotations


import pandas as pd
from pyspark.sql import functions as F

from lodestar.functions import structured as st
from lodestar.functions.dates import expand_day_ranges, standardize_dates
from lodestar.models.evaluation import precision_recall_curve, roc_curve
from lodestar.models.imputation import impute_indicator
from lodestar.operators import callbacks, filters, joins
from lodestar.operators.aggregates import daily_mean_minutes
from lodestar.operators.windows import lag_delta
from lodestar.sources.files import read_delimited, read_json_records


def test_hand_worked_cases(spark):
    # Made-up rows for the test.
    trips = spark.createDataFrame([("2024-01-01 10:00:59", "2024-01-01 10:01:00")], "s string, e string").select(
        F.to_timestamp("s").alias("s"), F.to_timestamp("e").alias("e")
    )
    assert daily_mean_minutes(trips, "s", "e").first()["minutes"] == 1
    series = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 7.0), ("a", 3, 12.0)], "k string, d int, v double")
    got = [r["__delta"] for r in lag_delta(series, ["k"], [F.col("d")], "v").orderBy("d").collect()]
    assert got == [None, -3.0, 5.0]
    bands = spark.createDataFrame([(2.0,), (4.0,), (4.2,), (4.5,)], "r double").select(filters.band_values(F.col("r"))).collect()
    assert [b[0] for b in bands] == ["low", "avg", None, "high"]
    flags = impute_indicator(spark.createDataFrame([(5.0,), (None,), (0.0,)], "x double"), ["x"]).collect()
    assert [(r["x"], r["ind_x"]) for r in flags] == [(5.0, 0), (0.0, 1), (0.0, 0)]
    dates = spark.createDataFrame([("2023-02-29",), ("2024-2-9",), ("02/29/2024",), ("junk",), (None,)], "t string")
    date, status = standardize_dates(F.col("t"))
    got = [(str(r[0]) if r[0] else None, r[1]) for r in dates.select(date, status).collect()]
    assert got == [(None, "invalid"), ("2024-02-09", "valid"), ("2024-02-29", "valid"), (None, "missing"), (None, "missing")]
    spans = spark.createDataFrame([("2024-02-28 10:00:00", "2024-03-01 01:00:00"), ("2024-03-01 00:00:00", "2024-02-28 00:00:00")], "s string, e string")
    spans = spans.select(F.to_timestamp("s").alias("s"), F.to_timestamp("e").alias("e"))
    assert sorted(str(r["day"]) for r in expand_day_ranges(spans, "s", "e").collect()) == ["2024-02-28", "2024-02-29"]


def test_curves_hand_case(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.7), (1, 0.7), (0, 0.2)], "label int, score double")
    assert roc_curve(df, "label", "score").first()["auc"] == 0.875
    assert abs(precision_recall_curve(df, "label", "score").first()["average_precision"] - 5 / 6) < 1e-12


def test_membership_and_concat(spark):
    items = spark.createDataFrame([("a",), ("b",), ("z",)], "doc string")
    shelves = spark.createDataFrame([("2", ["a", "b"]), ("1", ["b"])], "shelf string, docs array<string>")
    got = {r["doc"]: r["shelf"] for r in joins.join_on_membership(items, shelves, "doc", "shelf", "docs").collect()}
    assert got == {"a": "2", "b": "1", "z": None}
    left = spark.createDataFrame([(1, "x")], "k int, v string")
    right = spark.createDataFrame([(1, "y"), (2, "z")], "k int, v string")
    assert joins.concat_columns(left, right, "k").columns == ["k", "v", "v_right"]


def test_structured_functions(spark):
    df = spark.createDataFrame([(1, [32.0, 212.0, 50.0])], "id int, t array<double>")
    row = df.select(*st.array_statistics(F.col("t"), 5, 99, True)).first()
    assert row["inside"] == 1 and row["total"] == 0.0 + 100.0 + 10.0
    plates = spark.createDataFrame([("A123BC77",), ("xA123BC77",)], "p string")
    got = plates.select(*st.extract_fields(F.col("p"), r"([A-Z]\d{3}[A-Z]{2})(\d{2,3})", ["plate", "region"])).collect()
    assert (got[0]["plate"], got[0]["region"], got[0]["valid"]) == ("A123BC", "77", True) and got[1]["valid"] is False
    lines = spark.createDataFrame([("a;1",), ("",)], "l string").select(*st.split_log_lines(F.col("l"), ";", "x string, n int"))
    assert [r["n_fields"] for r in lines.collect()] == [2, 1]


def test_callbacks(spark):
    df = spark.createDataFrame([(1, 3.0, 5.0), (1, 10.0, 1.0), (2, 4.0, 4.0)], "g int, a double, b double")
    doubled = df.select(callbacks.apply_column(F.col("a"), lambda s: s * 2, "double").alias("x")).collect()
    assert sorted(r["x"] for r in doubled) == [6.0, 8.0, 20.0]
    summed = df.select(callbacks.apply_rows(["a", "b"], lambda f: f["a"] + f["b"], "double").alias("x")).collect()
    assert sorted(r["x"] for r in summed) == [8.0, 8.0, 11.0]
    spread = callbacks.apply_groups(df, ["g"], lambda p: pd.DataFrame({"g": [p.g.iloc[0]], "spread": [p.a.max() - p.a.min()]}), "g int, spread double")
    assert {r["g"]: r["spread"] for r in spread.collect()} == {1: 7.0, 2: 0.0}


def test_file_sources(spark, tmp_path):
    # Made-up files for the test.
    csv = tmp_path / "in.csv"
    csv.write_text('id;name\n1;"a;b"\n2;c\n', encoding="utf-8")
    assert [tuple(r) for r in read_delimited(spark, str(csv), sep=";", schema="id int, name string").collect()] == [(1, "a;b"), (2, "c")]
    js = tmp_path / "rec.json"
    js.write_text('{"user_id": "header"}\n{"user_id": "u1", "category": "A"}\n{"user_id": "u2", "category": "B"}\n', encoding="utf-8")
    got = read_json_records(spark, str(js), "user_id string, category string", skip_first=True).collect()
    assert sorted(r["user_id"] for r in got) == ["u1", "u2"]


def test_aggregate_all_and_describe(spark):
    from lodestar.operators.aggregates import aggregate_all, describe_table

    df = spark.createDataFrame([(10.0, None), (30.0, None), (None, None)], "a double, b double")
    row = aggregate_all(df, "a").first()
    assert (row["count"], row["sum"], row["median"]) == (2, 40.0, 20.0)
    got = {r["column_name"]: r for r in describe_table(df, ["a", "b"]).collect()}
    assert got["a"]["q50"] == 20.0 and got["a"]["std"] is not None
    assert got["b"]["count"] == 0 and got["b"]["q50"] is None and got["b"]["mean"] is None


def test_top_k_per_group_hot_group(spark):
    from lodestar.operators.windows import top_k_per_group

    rows = [("hot", i) for i in range(5000)] + [("cold", 7), ("cold", 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.col("v")], 3).collect())
    assert got == [("cold", 3), ("cold", 7), ("hot", 0), ("hot", 1), ("hot", 2)]
