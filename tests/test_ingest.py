"""Ingest: declared schemas, quarantine of bad rows, exact copies written once,
partitioned output, and reruns that replace instead of append."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from clusterscope.schemas import EVENT_TIME, REQUIRED_COLUMNS, SCHEMAS, TELEMETRY_TABLES
from clusterscope.sources.ingest import SchemaMismatch, ingest_telemetry
from conftest import data_root


def _expected(folder: str, table: str) -> tuple[int, int, int]:
    path = os.path.join(folder, f"{table}.parquet")
    ts_cols = [f.name for f in SCHEMAS[table].fields if f.dataType.simpleString() == "timestamp_ntz"]
    bad = " OR ".join([f'"{c}" IS NULL' for c in REQUIRED_COLUMNS[table]] +
                      [f"coalesce(\"{c}\" < TIMESTAMP '2000-01-01' OR \"{c}\" > TIMESTAMP '2100-01-01', false)"
                       for c in ts_cols])
    con = duckdb.connect()
    read = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
    n_bad = con.execute(f"SELECT count(*) FROM '{path}' WHERE {bad}").fetchone()[0]
    good = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}' WHERE NOT ({bad}))").fetchone()[0]
    return read, n_bad, good


@pytest.mark.parametrize("folder", ["odd"])
def test_ingest_counts_and_rerun(spark, folder):
    base = os.path.join(data_root(), folder)
    target = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):  # the second run must replace the first
        summary = {r.table: r for r in ingest_telemetry(spark, base, target).collect()}
    assert set(summary) == set(TELEMETRY_TABLES)
    for table in TELEMETRY_TABLES:
        read, bad, good = _expected(base, table)
        r = summary[table]
        assert (r.rows_read, r.rows_bad, r.rows_written) == (read, bad, good), table
        assert r.rows_repeated == read - bad - good
        written = spark.read.parquet(os.path.join(target, table))
        assert written.count() == good
        assert {"cluster", "date"} <= set(written.columns)
        q = spark.read.parquet(os.path.join(target, "_quarantine", table))
        assert q.count() == bad
        assert set(q.columns) == {"table", "reason", "row"}
    day_dirs = os.listdir(os.path.join(target, "scan_log"))
    assert any(d.startswith("cluster=") for d in day_dirs)
    assert EVENT_TIME["scan_log"] == "starttime"


def test_mistyped_column_is_rejected(spark, tmp_path):
    # Made-up export with a mistyped column, for this test only.
    src = tmp_path / "src"
    src.mkdir()
    spark.createDataFrame([("c1", "2026-03-02 00:00:00", "zero", 3, 100, None)],
                          "cluster string, snapshot_ts string, tick string, num_nodes bigint, "
                          "total_disk_space_mb bigint, failed_statements array<string>") \
        .write.parquet(str(src / "polls.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest_telemetry(spark, str(src), str(tmp_path / "out"), ["polls"])


def test_time_range_reads_prune_date_partitions(spark):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from clusterscope.sources.telemetry import Telemetry

    base = os.path.join(data_root(), "sf0.001")
    target = tempfile.mkdtemp(prefix="ingest-prune-")
    ingest_telemetry(spark, base, target, ["recents"])
    lo = spark.read.parquet(os.path.join(base, "recents.parquet")).agg(
        {"snapshot_ts": "min"}).first()[0]
    hi = lo + timedelta(days=1)
    df = Telemetry(spark, target).between("recents", lo, hi)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    # Pruning must not change the rows: compare with a filter on the full ingested table.
    full = spark.read.parquet(os.path.join(target, "recents")).where(
        (F.col("snapshot_ts") >= F.lit(lo)) & (F.col("snapshot_ts") <= F.lit(hi)))
    assert df.count() == full.count() > 0


@pytest.mark.parametrize("column, error", [
    ("CAST(1 AS BIGINT) AS undeclared", SchemaMismatch),
    ("'one' AS tick", (SchemaMismatch, PySparkException, Py4JJavaError))])
def test_every_file_is_checked(spark, column, error):
    source, target = tempfile.mkdtemp(prefix="many-"), tempfile.mkdtemp(prefix="ingest-")
    polls = spark.read.parquet(os.path.join(data_root(), "odd", "polls.parquet"))
    folder = os.path.join(source, "polls.parquet")
    polls.coalesce(1).write.parquet(folder)
    name = column.split()[-1]
    other = polls.drop(name).selectExpr("*", column)
    other.coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(error):
        ingest_telemetry(spark, source, target, ["polls"])
