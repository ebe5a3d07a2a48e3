"""Physical plan shapes: pruned scans, pushed filters, no Python stages, no single-partition windows."""

from __future__ import annotations

import pytest

from lodestar.plans import ads, trips, web

PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        trips.daily_trip_counts, trips.daily_trip_duration, trips.dedup_rides,
        web.distinct_users_per_day, web.purchase_funnel, web.visits_beside_purchases,
         ads.phrase_word_count, ads.campaign_counts,
        ads.collapse_repeated_words,
    ],
)
def test_relational_jobs_stay_in_the_jvm(spark, small, fn):
    plan = _plan(fn(spark, small))
    assert not any(stage in plan for stage in PYTHON_STAGES), plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(trips.daily_trip_counts(spark, small))
    assert "ReadSchema: struct<started_at:timestamp>" in plan


def test_month_partitions_are_pruned(spark, small, tmp_path):
    plan = _plan(web.clustered_counter_lookup(spark, small, store=str(tmp_path / "hits")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "PartitionFilters: [" in scan and "month" in scan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
