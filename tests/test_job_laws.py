"""Laws of the storing and streaming jobs: reruns change nothing, round trips give rows back."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pandas as pd
import pytest

from lodestar.plans import houses, streams, trips, web
from lodestar.session import work_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_restart_adds_nothing(spark, small):
    first = _rows(streams.stream_value_table(spark, small))
    again = _rows(streams.stream_value_table(spark, small))
    assert first == again
    offsets = [r[0] for r in first]
    assert len(offsets) == len(set(offsets))
    invalid = spark.read.parquet(work_path(spark, "value_table", small) + "/invalid")
    msgs = pd.read_parquet(os.path.join(small, "stream_messages.parquet"))
    assert len(first) + invalid.count() == int((msgs.topic == "value_feed").sum())


def test_published_messages_parse_back(spark, small):
    table = {r["msg_offset"]: r for r in streams.stream_value_table(spark, small).collect()}
    published = streams.stream_json_publish(spark, small).collect()
    assert len(published) == len(table)
    for r in published:
        body = json.loads(r["message"])
        assert list(body) == ["uid", "dt", "val"] and " " not in r["message"].replace(body["dt"], "")
        row = table[r["msg_offset"]]
        assert body["uid"] == row["uid"]
        assert body["dt"] == row["dt"].astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        assert (body["val"] is None and row["val"] is None) or body["val"] == pytest.approx(row["val"], rel=1e-6)


def test_legacy_table_load_replaces(spark, small, tmp_path):
    location = str(tmp_path / "legacy")
    trips.load_legacy_trip_table(spark, small, location)
    back = trips.load_legacy_trip_table(spark, small, location)
    src = spark.read.parquet(os.path.join(small, "legacy_rides.parquet"))
    assert back.count() == src.count() and back.columns == src.columns


def test_clustered_lookup_equals_direct_count(spark, small, tmp_path):
    got = web.clustered_counter_lookup(spark, small, store=str(tmp_path / "hits")).first()
    hits = pd.read_parquet(os.path.join(small, "hits.parquet"))
    sel = hits[(hits.counter_id == 100001) & (hits.event_date >= dt.date(2024, 4, 1)) & (hits.event_date <= dt.date(2024, 4, 30))]
    assert (got["views"], got["users"]) == (len(sel), sel.user_id.nunique())
    assert glob.glob(str(tmp_path / "hits" / "month=*"))


def test_trip_report_job_outputs_and_rerun(spark, small, tmp_path):
    out = str(tmp_path / "reports")
    first = _rows(trips.stream_trip_reports(spark, small, out))
    second = _rows(trips.stream_trip_reports(spark, small, out))
    assert first == second
    archives = {r[0] for r in first}
    csv_dirs = glob.glob(os.path.join(out, "csv", "archive_key=*", "report_file=*"))
    assert {os.path.basename(os.path.dirname(d)).split("=", 1)[1] for d in csv_dirs} <= {a.replace(" ", "%20") for a in archives} | archives
    assert all(os.path.basename(d).startswith(("report_file=rep1_", "report_file=rep2_", "report_file=rep3_")) for d in csv_dirs)
    from lodestar.plans import notices

    announced = {r["object_key"] for r in notices.file_event_manifest(spark, small).collect() if r["object_key"]}
    skipped_dir = os.path.join(out, "skipped")
    skipped = {r["archive_key"] for r in spark.read.parquet(skipped_dir).collect()} if os.path.exists(skipped_dir) else set()
    assert skipped == announced - archives


def test_parse_sale_dates_matches_python(spark, small):
    import re

    def parse(text):
        if text is None:
            return None, "missing"
        t = text.strip()
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
        iso = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t)
        if not (m or iso):
            return None, "missing"
        y, mo, d = (int(m.group(3)), int(m.group(1)), int(m.group(2))) if m else (int(iso.group(1)), int(iso.group(2)), int(iso.group(3)))
        try:
            return dt.date(y, mo, d), "valid"
        except ValueError:
            return None, "invalid"

    h = pd.read_parquet(os.path.join(small, "houses.parquet"))
    want = {r.house_id: parse(r.lastsolddate) for r in h.itertuples()}
    got = {r["house_id"]: (r["sold_date"], r["status"]) for r in houses.parse_sale_dates(spark, small).collect()}
    assert got == want


def test_profile_matches_pandas(spark, small):
    h = pd.read_parquet(os.path.join(small, "houses.parquet"))
    got = houses.profile_houses(spark, small).toPandas().sort_values("pos")
    assert list(got.column_name) == list(h.columns)
    assert list(got.non_null) == [int(h[c].notna().sum()) for c in h.columns]
    assert set(got.data_type) <= {"double", "string", "bigint"} and (got.rows == len(h)).all()


def test_stream_over_many_batches_equals_batch(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from lodestar.streaming import messages as ms

    landing = tmp_path / "landing"
    msgs = spark.read.parquet(os.path.join(small, "stream_messages.parquet"))
    for part in range(3):
        msgs.filter(F.col("msg_offset") % 3 == part).coalesce(1).write.parquet(str(landing / f"batch{part}"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(sorted(glob.glob(str(landing / "batch*" / "*.parquet")))):
        os.link(f, flat / f"part{i}.parquet")
    base = tmp_path / "out"
    args = (spark, str(flat), "part*.parquet", ms.VALUE_FEED, str(base / "t"), str(base / "bad"), str(base / "ck"))
    streamed = _rows(ms.run_topic_table(*args, files_per_batch=1))
    again = _rows(ms.run_topic_table(*args, files_per_batch=1))
    batch = _rows(ms.parse_messages(msgs.filter(F.col("topic") == "value_feed"), ms.VALUE_FEED).filter("valid").select("msg_offset", "uid", "dt", "val"))
    assert streamed == again == batch
