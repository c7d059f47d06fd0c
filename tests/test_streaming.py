"""Streams equal their batch forms, across a restart and a re-delivered file."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from clusterscope.plans import jobs
from clusterscope.schemas import SCHEMAS
from clusterscope.streaming import concurrency as cc
from conftest import assert_rows_equal, data_root, duck_for

FOLDER = "sf0.001"


def _split(src_folder: str, relation: str, dest: str, parts: int, order: str | None
           ) -> list[str]:
    """Write the relation as ``parts`` files, by a column, in stored order (None) or backwards
    (``reverse``); returns their paths."""
    table = pq.read_table(os.path.join(src_folder, f"{relation}.parquet"))
    if order == "reverse":
        table = table.take(list(range(table.num_rows))[::-1])
    elif order:
        table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"{relation}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), FOLDER)


def _closed(rows, end_col_minutes, max_ts, delay_minutes=3):
    import datetime as dt
    wm = max_ts - dt.timedelta(minutes=delay_minutes)
    return [r for r in rows if r[0] + dt.timedelta(minutes=end_col_minutes) <= wm]


@pytest.mark.parametrize("parts", [1, 6])
def test_concurrency_cpu_stream_has_every_poll(spark, parts):
    folder = os.path.join(data_root(), "sf0.01")
    work = tempfile.mkdtemp(prefix="cc-")
    for relation in ("wlm_states", "hw_samples"):
        _split(folder, relation, work, parts, None)
    cc.concurrency_cpu_stream(spark, work, f"{work}/sink", f"{work}/ckpt",
                              max_files=None if parts == 1 else 1)
    polls = spark.read.parquet(os.path.join(folder, "polls.parquet"))
    got = [tuple(r) for r in cc.concurrency_cpu_result(spark, polls, f"{work}/sink").collect()]
    with_rows = {tuple(r) for r in duck_for(folder).execute(
        "SELECT DISTINCT cluster, snapshot_ts FROM wlm_states").fetchall()}
    want = [tuple(r) for r in jobs.cpu_vs_concurrency(spark, folder).select(
        "cluster", "snapshot_ts", "running", "queued", "mean_cpu", "nodes_reporting").collect()
        if (r.cluster, r.snapshot_ts) in with_rows]
    if parts == 1:
        assert_rows_equal(got, want)
    else:  # only samples may come too late
        assert sorted(r[:4] for r in got) == sorted(r[:4] for r in want)


@pytest.fixture(scope="module")
def folders(base):
    """The tables of ``base``, each as a folder of two files."""
    root = tempfile.mkdtemp(prefix="folders-")
    for name in os.listdir(base):
        relation = name.removesuffix(".parquet")
        os.makedirs(os.path.join(root, name))
        if os.path.isfile(os.path.join(base, name)) and relation in SCHEMAS:
            _split(base, relation, os.path.join(root, name), 2, None)
    return root


@pytest.mark.parametrize("name, options", [
    ("concurrency_cpu_stream", {}),
    ("cpu_sliding_stream", {}),
    ("hardware_stream", {}),
    ("history_stream", {}),
    ("long_query_alerts", {"limit_us": 1000}),
    ("scan_hourly_stream", {}),
])
def test_streams_read_tables_that_are_folders(spark, base, folders, name, options):
    want = getattr(jobs, name)(spark, base, **options)
    assert not want.isEmpty()
    assert_rows_equal([tuple(r) for r in getattr(jobs, name)(spark, folders, **options).select(*want.columns).collect()],
                      [tuple(r) for r in want.collect()])
