"""Round trips of the readers and writers."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime as dt
from clusterscope.sources.telemetry import read_system_table
from conftest import data_root


def test_read_system_table_stamps_every_row(spark):
    folder = tempfile.mkdtemp(prefix="relation-")
    # A made-up copy of a live queue relation, without the poll key columns.
    spark.read.parquet(os.path.join(data_root(), "sf0.001", "wlm_states.parquet")) \
        .drop("cluster", "snapshot_ts").write.parquet(os.path.join(folder, "rel"))
    df = read_system_table(spark, "stv_wlm_query_state", "c9", "2026-03-02 10:00:00",
                           fmt="parquet", path=os.path.join(folder, "rel"))
    assert df.columns[:2] == ["cluster", "snapshot_ts"]
    stamps = df.select("cluster", "snapshot_ts").distinct().collect()
    assert [tuple(r) for r in stamps] == [("c9", dt(2026, 3, 2, 10, 0))]
    assert df.count() == spark.read.parquet(os.path.join(folder, "rel")).count()
