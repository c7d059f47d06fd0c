"""Time use, skew, slowdowns, lineage and costs on tiny made-up inputs, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from clusterscope.operators import chargeback as cb
from clusterscope.operators import incidents as inc
from clusterscope.operators import lineage as ln
from clusterscope.operators import slowness as sl
from conftest import frame

T0, UNFINISHED = datetime(2024, 1, 1, 10), datetime(2000, 1, 1)


def _at(seconds):
    return T0 + timedelta(seconds=seconds)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def _frame(spark, relation, **columns):
    """Rows of cluster ``a`` from equally long columns."""
    return frame(spark, relation, [{"cluster": "a", **dict(zip(columns, row))} for row in zip(*columns.values())])


def test_overlapping_work_counts_once(spark):
    # Scans cover seconds 0 to 6 and 10 to 12; a broadcast covers 5 to 11. Query 2 only has an unfinished scan.
    scans = _frame(spark, "scan_log", query=[1, 1, 1, 1, 1, 2], starttime=[*map(_at, (0, 0, 2, 3, 10)), T0],
                   endtime=[*map(_at, (4, 1, 6, 5, 12)), UNFINISHED])
    casts = _frame(spark, "bcast_log", query=[1, 1, 3], starttime=[_at(5), _at(5), _at(1)], endtime=[_at(11), _at(11), _at(1)])
    wlm = _frame(spark, "wlm_states", query=[1, 1], queue_time=[6_000_000, 8_000_000])
    assert _rows(sl.query_time_breakdown(scans, casts, wlm), "query", "wait_s", "span_s", "scan_s", "broadcast_s", "other_s", "main_cause") == [
        (1, 8.0, 12.0, 8.0, 4.0, 0.0, "wait"), (3, None, 0.0, 0.0, 0.0, 0.0, "wait")]


def test_slow_slices(spark):
    scans = _frame(spark, "scan_log", query=[1, 1, 1, 2], segment=[0] * 4, step=[0] * 4, tbl=[7] * 4, slice=[0, 0, 1, 0],
                   starttime=[T0] * 4, endtime=[_at(2), _at(4), _at(2), _at(9)], rows=[10, 20, 10, 5], perm_table_name=["t  ", "t", "T", "A"])
    assert _rows(sl.slice_skew(scans), "tbl", "tablename", "scans", "scan_s", "lost_s", "row_skew") == [(7, "T", 1, 6.0, 2.0, 1.5)]


def test_weekly_medians(spark):
    days = [0, 1, 2, 3, 21, 22, 22]
    recents = _frame(spark, "recents", pid=range(7), starttime=[T0 + timedelta(days=d) for d in days], status=["Done"] * 6 + ["Running"],
                     duration=[1_000_000, 9_000_000, 3_000_000, 3_000_000, 4_000_000, 8_000_000, 1], query=[f"SELECT {i}" for i in range(7)])
    assert _rows(sl.statement_slowdowns(recents), "week", "statements", "median_s", "previous_week", "slowdown") == [
        (date(2024, 1, 1), 4, 3.0, None, None), (date(2024, 1, 22), 2, 6.0, date(2024, 1, 1), 2.0)]


def test_lineage_passes_through_tables_and_circles(spark):
    texts = ["INSERT INTO s.C(x) SELECT 'from s.no' FROM s.b JOIN (SELECT * FROM s.d) q /* join s.no */", "insert\tinto s.b select * from\ns.a;",
             "insert into s.a select * from s.c", "select * from s.z", "insert into plain select * from s.a"]
    recents = _frame(spark, "recents", query=[*texts, texts[0]], db_name=["db  "] * 5 + ["db"])
    assert _rows(ln.table_lineage(recents), "table_name", "source_name", "steps") == [
        ("s.a", "s.b", 2), ("s.a", "s.c", 1), ("s.a", "s.d", 2), ("s.b", "s.a", 1), ("s.b", "s.c", 2), ("s.b", "s.d", 3),
        ("s.c", "s.a", 2), ("s.c", "s.b", 1), ("s.c", "s.d", 1)]
    assert ln.table_lineage(recents.limit(0)).count() == 0


def test_node_hours_add_up(spark):
    polls = _frame(spark, "polls", snapshot_ts=[_at(0), _at(0), _at(60), _at(120)], num_nodes=[6, 6, 3, 9], failed_statements=[None, None, [], ["wlm_states"]])
    wlm = _frame(spark, "wlm_states", snapshot_ts=[T0, T0, _at(60)], query=[1, 2, 3], slot_count=[0, 2, 1], state=["Running  ", "Running", "QueuedWaiting"])
    steps = _frame(spark, "query_steps", query=[1, 1], userid=[5, 4])
    catalog = _frame(spark, "catalog", snapshot_ts=[T0], kind=["user"], oid=[4], name=["ann"])
    assert _rows(cb.cluster_chargeback(polls, wlm, steps, catalog), "idle", "userid", "username", "queries", "node_hours", "cost_share") == [
        (False, 4, "ann", 1, 2 / 60, 2 / 9), (False, None, None, 1, 4 / 60, 4 / 9), (True, None, None, 0, 3 / 60, 3 / 9)]


def test_suspects_of_an_incident(spark):
    incidents = spark.createDataFrame([("a", "Leader", _at(0), _at(7200), 99.0)],
                                      "cluster string, gauge string, started_at timestamp_ntz, ended_at timestamp_ntz, peak double")
    # Query 1 spans the whole incident, 2 ends too early, 3 is unfinished, 4 starts at its very end, 5 after it.
    scans = _frame(spark, "scan_log", query=[1, 2, 3, 4, 5, 4], userid=[9] * 6, rows=[50, 99, 30, 10, 99, 10],
                   starttime=[*map(_at, (-9000, -900, 4000, 7200, 7201, 100))],
                   endtime=[_at(9000), _at(-301), UNFINISHED, _at(7300), _at(7300), _at(5000)])
    catalog = _frame(spark, "catalog", snapshot_ts=[T0], kind=["user"], oid=[9], name=["bob"])
    assert _rows(inc.incident_suspects(incidents, scans, catalog, top=2), "rank", "query", "username", "rows_scanned", "row_share") == [
        (1, 1, "bob", 50, 0.5), (2, 3, "bob", 30, 0.3)]
