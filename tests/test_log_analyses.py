"""Log and storage analyses on tiny made-up inputs, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from clusterscope.operators import costs as co
from clusterscope.operators import logs as lg
from conftest import frame

T0 = datetime(2024, 1, 1, 10)
DAY, MINUTE = timedelta(days=1), timedelta(minutes=1)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def _frame(spark, relation, **columns):
    """Rows of cluster ``a`` from equally long columns."""
    return frame(spark, relation, [{"cluster": "a", **dict(zip(columns, row))} for row in zip(*columns.values())])


def test_plan_operators_lose_arrows_and_costs(spark):
    nodes = _frame(spark, "explain_log", query=[1, 1, 2], logged_ts=[T0] * 3, nodeid=[1, 2, 1], plannode=[
        "  ->  XN Hash Join DS_BCAST_INNER  (cost=1 rows=2)", "XN Seq Scan on t  (cost=0 rows=9)",
        "XN Seq Scan on t"])
    assert _rows(lg.plan_operator_mix(nodes), "day", "operator", "nodes", "queries") == [
        (date(2024, 1, 1), "XN Hash Join DS_BCAST_INNER", 1, 1), (date(2024, 1, 1), "XN Seq Scan on t", 2, 2)]


def test_lifetime_of_a_query_that_waited(spark):
    wlm = _frame(spark, "wlm_states", query=[7] * 3, snapshot_ts=[T0, T0 + MINUTE, T0 + MINUTE],
                 state=["QueuedWaiting  ", "Running ", "Returning"], exec_time=[0, 5, 4], queue_time=[3, 9, 9],
                 wlm_start_time=[T0, T0 - MINUTE, T0])
    assert _rows(lg.query_lifetimes(wlm), "first_seen", "last_seen", "polls_seen", "first_state", "last_state",
                 "was_queued", "max_exec_time", "max_queue_time", "wlm_start_time") == [
        (T0, T0 + MINUTE, 2, "QueuedWaiting", "Returning", True, 5, 9, T0 - MINUTE)]


def test_collector_runs_start_at_tick_zero(spark):
    polls = _frame(spark, "polls", snapshot_ts=[T0, T0 + MINUTE, T0 + 3 * MINUTE, T0 + 9 * MINUTE], tick=[0, 1, 3, 0])
    assert _rows(lg.collector_runs(polls), "run_start", "run_end", "polls", "last_tick", "early_stop",
                 "ticks_missing") == [(T0, T0 + 3 * MINUTE, 3, 3, True, 1),
                                      (T0 + 9 * MINUTE, T0 + 9 * MINUTE, 1, 0, True, 0)]


def test_users_missing_from_every_export(spark):
    catalog = _frame(spark, "catalog", snapshot_ts=[T0] * 2, kind=["user", "schema"], oid=[1, 2], name=["ann", "s"])
    scans = _frame(spark, "scan_log", userid=[1, 2, 2], query=[1, 5, 5], starttime=[T0, T0, T0 + MINUTE])
    nodes = _frame(spark, "explain_log", userid=[2, 3], query=[6, 7], logged_ts=[T0 - MINUTE, T0])
    assert _rows(lg.deleted_user_activity(scans, nodes, catalog), "userid", "queries", "scan_rows", "first_seen",
                 "last_seen") == [(2, 2, 2, T0 - MINUTE, T0 + MINUTE), (3, 1, 0, T0, T0)]


def test_planned_rows_are_the_first_after_the_table(spark):
    nodes = _frame(spark, "explain_log", query=[1, 1, 1, 2], nodeid=[1, 2, 3, 1], plannode=[
        "rows=5 -> Seq Scan on t  (cost=0 rows=10 width=8 rows=99)", "Seq Scan on t rows=20 rows=7",
        "Hash Join (rows=3)", "Seq Scan on u (rows=1) x rows=0"])
    scans = _frame(spark, "scan_log", query=[1, 1, 3], perm_table_name=["t  ", "t", "t"], rows=[100, 20, 5])
    assert _rows(co.plan_vs_actual(nodes, scans), "query", "tablename", "planned_rows", "scanned_rows",
                 "error_factor") == [(1, "t", 30, 120, 4.0), (2, "u", 0, None, None)]


def test_return_to_an_earlier_size_is_a_new_period(spark):
    polls = _frame(spark, "polls", snapshot_ts=[T0 + i * MINUTE for i in range(4)], num_nodes=[2, 2, 4, 2])
    wlm = _frame(spark, "wlm_states", query=[1, 1, 2], snapshot_ts=[T0 - DAY, T0 + 2 * MINUTE, T0 + 2 * MINUTE],
                 exec_time=[1_000_000, 3_000_000, 500_000], queue_time=[0, 0, 2_000_000])
    samples = _frame(spark, "hw_samples", node=["Compute-0", "Compute-1", "Leader"], metric=["CPUUtilization"] * 3,
                     unit=["Percent"] * 3, ts=[T0 + 9 * MINUTE] * 3, value=[10.0, 20.0, 99.0])
    assert _rows(co.resize_effect(polls, wlm, samples), "started_at", "num_nodes", "polls", "queries", "exec_s",
                 "wait_s", "cpu") == [(T0, 2, 2, 1, 3.0, 0.0, None), (T0 + 2 * MINUTE, 4, 1, 1, 0.5, 2.0, None),
                                      (T0 + 3 * MINUTE, 2, 1, 0, None, None, 15.0)]
