"""Stream jobs over tables stored as folders of part files, against the same tables as single files."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from lodestar.plans import streams, trips


@pytest.fixture(scope="module")
def in_parts(spark, small, tmp_path_factory):
    """The small tables, with notices and messages as folders of three files."""
    root = tmp_path_factory.mktemp("parts")
    for name in os.listdir(small):
        if name in ("stream_messages.parquet", "bucket_notices.parquet"):
            spark.read.parquet(f"{small}/{name}").repartition(3).write.parquet(str(root / name))
        else:
            os.symlink(f"{small}/{name}", root / name)
    return str(root)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_value_table_of_a_folder(spark, small, in_parts):
    got = _rows(streams.stream_value_table(spark, in_parts))
    assert got and got == _rows(streams.stream_value_table(spark, small))


def test_metric_table_of_a_folder(spark, small, in_parts):
    got = _rows(streams.stream_metric_table(spark, in_parts))
    assert got and got == _rows(streams.stream_metric_table(spark, small))


def test_totals_of_a_folder(spark, small, in_parts):
    got, want = (streams.stream_totals(spark, root).first() for root in (in_parts, small))
    assert got.n == want.n > 0 and got.total == pytest.approx(want.total)


def test_hourly_totals_of_a_folder(spark, small, in_parts):
    got, want = (streams.stream_hourly_totals(spark, root).toPandas().sort_values("h", ignore_index=True) for root in (in_parts, small))
    assert len(got)
    pd.testing.assert_frame_equal(got, want)


def test_metric_means_of_a_folder(spark, small, in_parts):
    got, want = ({r.metric: r.avg_value for r in streams.stream_metric_means(spark, root).collect()} for root in (in_parts, small))
    assert got and got == pytest.approx(want)


def test_published_messages_of_a_folder(spark, small, in_parts):
    got = _rows(streams.stream_json_publish(spark, in_parts))
    assert got and got == _rows(streams.stream_json_publish(spark, small))


def test_trip_reports_of_a_folder(spark, small, in_parts):
    got = _rows(trips.stream_trip_reports(spark, in_parts))
    assert got and got == _rows(trips.stream_trip_reports(spark, small))
