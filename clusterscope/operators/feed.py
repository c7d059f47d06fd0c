"""The feed of all metric families: sessions, queues, queries, disk and hardware.

The functions take the telemetry relations by name. Exact copies must be gone from all of them
but ``polls``, ``catalog``, ``tbl_perm`` and ``explain_log``, which are read by their keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.columns import epoch_seconds
from clusterscope.operators import disk as dk
from clusterscope.operators import hardware as hw
from clusterscope.operators import metrics as mt
from clusterscope.operators import query_profiles as qp

BY_KEY = ("polls", "catalog", "tbl_perm", "explain_log")
RELATIONS = (*BY_KEY, "recents", "wlm_states", "query_steps", "bcast_log", "block_list", "hw_samples")


def disk_usage_rows(relations: Mapping[str, DataFrame], prefix: str) -> DataFrame:
    """Disk megabytes and capacity share per schema at every storage snapshot, with a
    ``default`` row for snapshots where no table qualifies, named and tagged for export."""
    tables = relations["tbl_perm"]
    usage = dk.schema_disk_usage(tables, relations["block_list"], relations["catalog"])
    rows = dk.schema_disk_pct(dk.fill_empty_snapshots(usage, tables), relations["polls"])
    return rows.select(
        "cluster", "snapshot_ts", "schema", "mbytes", "pct",
        F.concat_ws(".", F.lit(prefix), F.lit("DiskSchemaUsage"), "schema", "cluster")
        .alias("name"), epoch_seconds("snapshot_ts").alias("epoch"), dk.schema_tags().alias("tags"))


def disk_datapoints(disk: DataFrame, prefix: str) -> DataFrame:
    """Tagged datapoints of the rows of ``disk_usage_rows``."""
    return disk.select(F.concat_ws(".", F.lit(prefix), F.lit("DiskSchemaUsage")).alias("metric"),
                       F.col("epoch").alias("timestamp"), F.col("pct").alias("value"), "tags")


def all_metrics(relations: Mapping[str, DataFrame], disk: DataFrame, prefix: str) -> DataFrame:
    """Every metric family in one long table labelled with its sinks. ``disk`` holds the rows of
    ``disk_usage_rows``."""
    polls, wlm = relations["polls"], relations["wlm_states"]
    workload = mt.to_gauges(mt.workload_metric_rows(polls, relations["recents"], wlm), prefix,
                            keep=["metric"])
    profiles = qp.query_profile(wlm, relations["query_steps"], relations["catalog"],
                                relations["bcast_log"], relations["explain_log"])
    hardware = hw.hardware_gauges(hw.hardware_at_poll(relations["hw_samples"], polls), prefix)
    return mt.metric_feed([
        (workload.withColumnRenamed("metric", "family"), None, ["gauge"]),
        (qp.query_resource_series(profiles, prefix), "QueryLevelMetrics", ["gauge"]),
        (disk.select("cluster", "snapshot_ts", "name", F.col("pct").alias("value")),
         "DiskSchemaUsage", ["gauge", "datapoint"]),
        (hardware.withColumnRenamed("metric", "family"), None, ["gauge"]),
    ])
