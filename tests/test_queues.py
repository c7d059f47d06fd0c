"""Queues, incidents and table pairs on tiny made-up inputs, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from clusterscope.operators import affinity as af
from clusterscope.operators import incidents as inc
from clusterscope.operators import queues as qu
from conftest import frame

T0, MINUTE = datetime(2024, 1, 1, 10), timedelta(minutes=1)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def _frame(spark, relation, **columns):
    """Rows of cluster ``a`` from equally long columns."""
    return frame(spark, relation, [{"cluster": "a", **dict(zip(columns, row))} for row in zip(*columns.values())])


def test_waiting_is_shared_by_slots(spark):
    at = [T0] * 5 + [T0 + MINUTE] * 3
    wlm = _frame(spark, "wlm_states", snapshot_ts=at, query=[1, 2, 3, 4, 5, 1, 3, 6], service_class=[6, 6, 6, 6, 7, 6, 6, 6],
                 slot_count=[3, 1, 1, 1, 1, 0, 1, 1],
                 state=["Running ", "Running", "QueuedWaiting", "QueuedWaiting", "Running", "Running", "QueuedWaiting", "Returning"])
    steps = _frame(spark, "query_steps", query=[1, 1, 2], userid=[9, 8, 7])
    catalog = _frame(spark, "catalog", snapshot_ts=[T0, T0, T0 - MINUTE], kind=["user"] * 3, oid=[8, 9, 7], name=["ann", "bob", "eve"])
    assert _rows(qu.queue_blockers(wlm, steps, catalog), "query", "username", "blocked_polls", "blocked_queries", "blame") == [
        (1, "ann", 2, 2, 1.5), (2, None, 1, 2, 0.5)]


def test_idle_and_unlisted_queues(spark):
    polls = _frame(spark, "polls", snapshot_ts=[T0, T0 + MINUTE, T0 + 2 * MINUTE, T0 + 3 * MINUTE],
                   failed_statements=[None, ["recents"], ["wlm_states"], []])
    settings = _frame(spark, "queue_config", snapshot_ts=[T0 + MINUTE, T0 + MINUTE, T0 + 3 * MINUTE], service_class=[6, 7, 6],
                      queue_name=["load  ", "auto", "load"], num_slots=[4, None, 0])
    wlm = _frame(spark, "wlm_states", snapshot_ts=[T0, T0 + MINUTE, T0 + MINUTE, T0 + 2 * MINUTE], service_class=[6, 6, 8, 6],
                 slot_count=[2, 6, 1, 1], state=["Running", "Running ", "QueuedWaiting", "Running"])
    assert _rows(qu.queue_saturation(polls, wlm, settings), "snapshot_ts", "service_class", "queue_name", "running_slots",
                 "configured_slots", "queued", "saturation") == [
        (T0, 6, None, 2, None, 0, None), (T0 + MINUTE, 6, "load", 6, 4, 0, 1.5), (T0 + MINUTE, 7, "auto", 0, None, 0, None),
        (T0 + MINUTE, 8, None, 0, None, 1, None), (T0 + 3 * MINUTE, 6, "load", 0, 0, 0, None)]


def test_incidents_end_at_gaps_and_missing_values(spark):
    minutes = [0, 1, 2, 3, 4, 10, 15, 16]
    polls = _frame(spark, "polls", snapshot_ts=[T0 + m * MINUTE for m in [*minutes, 0]])

    def values(**by_minute):
        return spark.createDataFrame([("a", T0 + int(m[1:]) * MINUTE, "CPUUtilization", "Leader", float(v)) for m, v in by_minute.items()],
                                     "cluster string, snapshot_ts timestamp_ntz, family string, gauge string, value double")

    def found(rows, **options):
        return [tuple(int((x - T0) / MINUTE) if isinstance(x, datetime) else x for x in r) for r in _rows(
            inc.metric_incidents(polls, rows, **options), "started_at", "ended_at", "polls", "peak", "peak_at")]

    # Within the limit at minute 2; a gap of six minutes before minute 10, of five before minute 15.
    assert found(values(m0=91, m1=95, m2=90, m3=99, m4=99, m10=92, m15=93, m16=93)) == [
        (0, 1, 2, 95.0, 1), (10, 16, 3, 93.0, 15), (3, 4, 2, 99.0, 3)]
    # No value at minute 2, and a single poll above the limit after it.
    assert found(values(m0=91, m1=91, m3=91)) == [(0, 1, 2, 91.0, 0)]
    assert found(values(m0=91, m3=91), min_polls=1, limits={"CPUUtilization": 90.5}) == [(0, 0, 1, 91.0, 0), (3, 3, 1, 91.0, 3)]


def test_pairs_of_tables(spark):
    scans = _frame(spark, "scan_log", query=[1, 1, 1, 2, 2, 3, 4, 4], perm_table_name=[
        "t  ", "T", "t", "t", "T ", "t", "Internal Worktable  ", "u"])
    assert _rows(af.table_affinity(scans), "table_a", "table_b", "queries_both", "queries_a", "queries_b", "lift") == [
        ("T", "t", 2, 2, 3, 4 * 2 / 6)]
