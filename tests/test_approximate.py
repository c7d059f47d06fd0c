"""Queries whose results are approximate or not unique, checked against exact answers
computed by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import pytest

from clusterscope.plans import jobs
from conftest import data_root, duck_for

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_active_users_within_bounds(spark, folder):
    base = os.path.join(data_root(), folder)
    exact = {(r[0], r[1]): r[2:] for r in duck_for(base).execute(
        "SELECT cluster, CAST(starttime AS DATE), count(DISTINCT userid), count(DISTINCT query), "
        "count(*) FROM scan_log GROUP BY ALL").fetchall()}
    got = {(r.cluster, r.day): r for r in jobs.distinct_active_users(spark, base).collect()}
    assert set(got) == set(exact)
    for key, (users, queries, rows) in exact.items():
        r = got[key]
        assert r.scan_rows == rows
        for est, true in ((r.users_est, users), (r.queries_est, queries)):
            if true <= 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("folder", FOLDERS)
def test_queue_wait_percentiles_rank_error(spark, folder):
    base = os.path.join(data_root(), folder)
    con = duck_for(base)
    waits = con.execute("""
        WITH q AS (SELECT cluster, query, max(queue_time) AS wait,
                          arg_min(service_class, (-queue_time, service_class)) AS sc,
                          arg_min(CAST(wlm_start_time AS DATE), (-queue_time, service_class)) AS day
                   FROM wlm_states GROUP BY cluster, query)
        SELECT cluster, sc, day, list(wait ORDER BY wait) FROM q GROUP BY ALL""").fetchall()
    exact = {(c, s, d): w for c, s, d, w in waits}
    got = {(r.cluster, r.service_class, r.day): r
           for r in jobs.queue_wait_percentiles(spark, base).collect()}
    assert set(got) == set(exact)
    for key, w in exact.items():
        r = got[key]
        n = len(w)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(w) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_guarantee(spark, folder):
    base = os.path.join(data_root(), folder)
    con = duck_for(base)
    counts = con.execute("""SELECT cluster, rtrim(perm_table_name), count(*)
                            FROM (SELECT DISTINCT * FROM scan_log) GROUP BY ALL""").fetchall()
    true: dict[str, dict[str, int]] = {}
    for c, t, n in counts:
        true.setdefault(c, {})[t] = n
    rows = jobs.heavy_hitter_tables(spark, base).collect()
    k = 20
    by_cluster: dict[str, list] = {}
    for r in rows:
        by_cluster.setdefault(r.cluster, []).append(r)
    assert set(by_cluster) == set(true)
    for c, names in true.items():
        n = sum(names.values())
        got = by_cluster[c]
        assert len(got) <= k and all(r.n == n for r in got)
        returned = {r.tablename: r.est_count for r in got}
        for name, cnt in names.items():
            if cnt > n / k:
                assert name in returned
        for name, est in returned.items():
            assert names[name] - n / k <= est <= names[name]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_workload_groups_fixed_point(spark, folder):
    base = os.path.join(data_root(), folder)
    rows = jobs.workload_groups(spark, base).collect()
    summary = jobs.query_scan_summary(spark, base).count()
    assert len(rows) == summary
    k = 8
    groups: dict[int, list] = {}
    cent: dict[int, tuple] = {}
    for r in rows:
        groups.setdefault(r.group_id, []).append(r)
        cent[r.group_id] = (r.c1, r.c2, r.c3)
    assert sorted(groups) == list(range(k))
    feats = {(r.cluster, r.query): r for r in
             jobs.cl.workload_features(jobs.query_scan_summary(spark, base)).collect()}
    for g, members in groups.items():
        for i, f in enumerate(("f1", "f2", "f3")):
            mean = sum(feats[(m.cluster, m.query)][f] for m in members) / len(members)
            assert math.isclose(mean, cent[g][i], rel_tol=1e-6, abs_tol=1e-9)
    for r in rows:
        p = feats[(r.cluster, r.query)]
        d = [math.dist((p.f1, p.f2, p.f3), cent[g]) for g in range(k)]
        best = min(d)
        assert math.isclose(d[r.group_id], best, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.distance, d[r.group_id], rel_tol=1e-9, abs_tol=1e-12)
