"""Generic operators on small constructed frames."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from lodestar.functions.structured import nest_records
from lodestar.operators import aggregates as agg
from lodestar.operators import filters, joins
from lodestar.operators.reshape import rename_columns, select_columns, union_by_name
from lodestar.sources.sinks import create_table_as, publish_csv_report


def test_projection_and_renaming(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id int, name string, price double")
    assert select_columns(df, positions=[0, -1]).columns == ["id", "price"]
    assert select_columns(df, dtypes=["string"]).columns == ["name"]
    assert select_columns(df, names=["name"], drop=True).columns == ["id", "price"]
    assert rename_columns(df, {"name": "title"}).columns == ["id", "title", "price"]
    assert rename_columns(df, ["a", "b", "c"]).columns == ["a", "b", "c"]


def test_chained_joins_and_unions(spark):
    # Made-up channel revenue tables for the test.
    base = spark.createDataFrame([(1,), (2,), (3,)], "client_id int")
    web = spark.createDataFrame([(1, 10), (2, 20)], "client_id int, web_revenue int")
    shop = spark.createDataFrame([(3, 5)], "client_id int, shop_revenue int")
    out = {r["client_id"]: (r["web_revenue"], r["shop_revenue"]) for r in joins.join_many(base, [web, shop], "client_id").collect()}
    assert out == {1: (10, None), 2: (20, None), 3: (None, 5)}
    stacked = union_by_name([web, shop])
    assert stacked.columns == ["client_id", "web_revenue", "shop_revenue"] and stacked.count() == 3


def test_grouped_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None)], "k string, v double")
    got = {r["k"]: (r["v_sum"], r["v_max"]) for r in agg.group_aggregate(df, ["k"], {"v": ["sum", "max"]}).collect()}
    assert got == {"a": (4.0, 3.0), "b": (None, None)}
    counts = {r["k"]: (r["rows"], r["v_non_null"]) for r in agg.group_counts(df, ["k"], ["v"]).collect()}
    assert counts == {"a": (2, 2), "b": (1, 0)}
    distinct = {r["k"]: r["n"] for r in agg.count_distinct(df, ["k"], "v", "n").collect()}
    assert distinct == {"a": 2, "b": 0}


def test_filters_and_metrics(spark):
    df = spark.createDataFrame([(1, "Moscow news", 200.0, 100.0), (2, "tula", 50.0, 0.0), (3, None, None, 10.0)], "id int, t string, revenue double, cost double")
    assert [r.id for r in filters.filter_text(df, "t", "moscow", mode="contains", case=False).collect()] == [1]
    assert [r.id for r in filters.filter_text(df, "t", "^t", negate=True).collect()] == [1]
    assert sorted(r.id for r in filters.filter_missing(df, ["t", "revenue"]).collect()) == [3]
    flagged = filters.assign_where(df, F.col("revenue") > 100, "big", True).orderBy("id").collect()
    assert [r.big for r in flagged] == [True, None, None]
    rois = [r.roi for r in df.select(filters.roi(F.col("revenue"), F.col("cost")).alias("roi")).orderBy("id").collect()]
    assert rois[0] == 100.0 and rois[1] is None
    assert [r.id for r in filters.sort_rows(df, ["revenue", "id"], [False, True]).collect()] == [1, 2, 3]


def test_nesting_and_sinks(spark, tmp_path):
    df = spark.createDataFrame([(7, "click", 1.5)], "uid int, kind string, v double")
    body = json.loads(df.select(nest_records(F.col("uid"), {"kind": F.col("kind"), "v": F.col("v")})).first()[0])
    assert body == {"7": {"kind": "click", "v": 1.5}}
    path = publish_csv_report(df, str(tmp_path), "rep1", "202401")
    assert path.endswith("rep1_202401") and open(glob.glob(os.path.join(path, "*.csv"))[0]).readline().startswith("uid,kind,v")
    table = create_table_as(df, "lodestar_test_table")
    assert table.count() == 1


def test_pair_by_rank(spark):
    import pytest

    left = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    right = spark.createDataFrame([(30,), (10,), (20,)], "score int")
    got = [tuple(r) for r in joins.pair_by_rank(left, right, "name", "score").collect()]
    assert got == [("a", 10), ("b", 20), ("c", 30)]
    with pytest.raises(ValueError):
        joins.pair_by_rank(left, right.limit(2), "name", "score")
