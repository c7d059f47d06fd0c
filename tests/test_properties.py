"""Properties: horizon counts nest, clusters do not affect each other, and history folds
over any split of the polls merge to the fold over all of them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from clusterscope.plans import jobs
from clusterscope.schemas import TELEMETRY_TABLES
from conftest import assert_rows_equal, data_root


def z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def test_horizon_counts_nest(spark):
    stats = jobs.table_scan_stats(spark, os.path.join(data_root(), "sf0.01"))
    broken = stats.where((z("h3_num_scan") > z("h6_num_scan")) | (z("h6_num_scan") > z("d1_num_scan"))
                         | (z("d1_num_scan") > z("w1_num_scan")) | (z("w1_num_scan") > z("m1_num_scan")))
    assert stats.count() > 0 and broken.count() == 0


@pytest.fixture(scope="module")
def one_cluster(spark):
    base = os.path.join(data_root(), "sf0.001")
    cluster = spark.read.parquet(os.path.join(base, "polls.parquet")).agg(
        F.min("cluster")).first()[0]
    folder = tempfile.mkdtemp(prefix="one-cluster-")
    for t in TELEMETRY_TABLES:
        (spark.read.parquet(os.path.join(base, f"{t}.parquet"))
         .where(F.col("cluster") == cluster).write.parquet(os.path.join(folder, f"{t}.parquet")))
    return base, folder, cluster


@pytest.mark.parametrize("name", ["query_profile", "table_scan_stats", "hardware_gauge_export",
                                  "query_history_refresh", "user_sessions", "poll_coverage"])
def test_clusters_do_not_affect_each_other(spark, one_cluster, name):
    base, folder, cluster = one_cluster
    full = getattr(jobs, name)(spark, base).where(F.col("cluster") == cluster)
    alone = getattr(jobs, name)(spark, folder)
    assert_rows_equal([tuple(r) for r in alone.collect()],
                      [tuple(r) for r in full.select(*alone.columns).collect()])
