"""The combined metric feed holds every family's gauges once, labelled with its sinks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clusterscope.plans import jobs
from conftest import data_root


def test_feed_is_union_of_families(spark):
    base = os.path.join(data_root(), "odd")
    feed = jobs.metric_feed(spark, base)
    rows = feed.groupBy("family").agg(F.count(F.lit(1)).alias("n"),
                                      F.first("sinks").alias("sinks")).collect()
    by_family = {r.family: (r.n, list(r.sinks)) for r in rows}
    workload = jobs.workload_gauge_export(spark, base).count()
    resources = jobs.query_resource_series(spark, base).count()
    disk = jobs.disk_gauge_export(spark, base).count()
    hardware = jobs.hardware_gauge_export(spark, base).count()
    queue_and_sessions = sum(n for f, (n, _) in by_family.items()
                             if f.startswith("Wlm") or f == "RunningQueries")
    assert queue_and_sessions == workload
    assert by_family["QueryLevelMetrics"] == (resources, ["gauge"])
    assert by_family["DiskSchemaUsage"] == (disk, ["gauge", "datapoint"])
    assert feed.count() == workload + resources + disk + hardware
    assert feed.select("cluster", "snapshot_ts", "name").distinct().count() == feed.count()
