"""Per-query profiles at each poll: memory, disk spills, broadcasts and scans.

A poll only sees log rows written at or before its ``snapshot_ts``. Instead of joining
every log row to every poll of its query (a fan-out that grows with query length), each
log is pre-aggregated per query and time, merged with the query's polls on one time line
and read as running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from clusterscope.functions.columns import (
    epoch_seconds,
    local_time,
    matches_inner_broadcast,
    state_is,
    trunc_div,
)
from clusterscope.operators.catalog import name_users_at_polls

POLL = ["cluster", "snapshot_ts"]
DEFAULT_TZ = "Asia/Calcutta"

PROFILE_COLUMNS = ["cluster", "snapshot_ts", "query_id", "state", "queue", "starttime",
                   "slot_count", "username", "inner_bcast_count", "bcast_rows", "exec_time",
                   "queue_time", "workmem", "num_diskhits"]


def query_step_usage(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per poll, query and user name: working memory in GB and disk-based step count.

    Steps are summed per user id first, then named through the cluster's user export valid
    at the poll; ids that no export knows (deleted users) fall under a NULL name.
    """
    per_user = steps.groupBy(*POLL, "query", "userid").agg(
        F.sum("workmem").alias("_wm"),
        F.count_if(F.col("is_diskbased") == "t").alias("_hits"))
    named = name_users_at_polls(per_user, catalog)
    return named.groupBy(*POLL, "query", "username").agg(
        (F.sum("_wm") / F.lit(1e9)).alias("workmem"),
        F.sum("_hits").alias("num_diskhits"))


def fill_query_profile(profile: DataFrame) -> DataFrame:
    """NULL numbers become 0 and a NULL user name becomes the text ``'NULL'``."""
    return profile.fillna(0).fillna("NULL", subset=["username"])


def query_resource_series(profile: DataFrame, prefix: str) -> DataFrame:
    """Gauges ``<prefix>.QueryLevelMetrics.<query_id>.<metric>.<cluster>`` for working
    memory and disk-spilling steps, from the unfilled profile. NULL values are dropped;
    several user rows of one query at a poll are summed."""
    long = profile.select(
        *POLL, "query_id",
        F.explode(F.array(
            F.struct(F.lit("workmem").alias("metric"), F.col("workmem").alias("value")),
            F.struct(F.lit("num_diskhits").alias("metric"),
                     F.col("num_diskhits").cast("double").alias("value")),
        )).alias("m"))
    return (
        long.where(F.col("m.value").isNotNull())
        .groupBy(*POLL, "query_id", F.col("m.metric").alias("metric"))
        .agg(F.sum("m.value").alias("value"))
        .select(*POLL, "query_id", "metric",
                F.concat_ws(".", F.lit(prefix), F.lit("QueryLevelMetrics"),
                            F.col("query_id").cast("string"), "metric", "cluster").alias("name"),
                "value")
    )
