"""Physical plans: no Cartesian products, nested-loop joins or Python evaluation; filters
and column pruning reach the Parquet scan; top-k limits run before the shuffle."""

from __future__ import annotations

import os

import pytest

from clusterscope.plans import jobs
from conftest import data_root

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")
BATCH_QUERIES = [
    "wlm_queue_stats", "running_queries", "query_profile", "query_scan_profile",
    "table_scan_stats", "table_profile", "rank_table_usage", "schema_disk_usage",
    "hardware_minute_avg", "hardware_gauge_export", "missing_hardware_series",
    "cpu_vs_concurrency", "sql_fingerprints", "broadcast_heavy_queries", "query_scan_summary",
    "user_sessions", "carry_forward", "mark_done", "metric_feed", "heavy_hitter_tables",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


def test_filter_and_columns_reach_scan(spark):
    base = os.path.join(data_root(), "sf0.001")
    plan = _plan(jobs.table_maintenance_candidates(spark, base))
    assert "ReadSchema" in plan and "tbl_rows" not in plan.split("ReadSchema", 1)[1][:400]
    plan = _plan(jobs.running_queries(spark, base))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Running)]" in plan


def test_top_k_limited_before_shuffle(spark):
    plan = _plan(jobs.broadcast_heavy_queries(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2
