"""Stretches of polls during which a gauge stays above its limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.functions.columns import PLACEHOLDER_END, epoch_seconds
from clusterscope.operators.catalog import latest_users
from clusterscope.operators.hardware import distinct_polls
from clusterscope.operators.metrics import queue_metric_rows
from clusterscope.operators.workload import wlm_queue_stats

POLL = ["cluster", "snapshot_ts"]
GAUGE = ["cluster", "family", "gauge"]
LIMITS = {"CPUUtilization": 90.0, "PercentageDiskSpaceUsed": 90.0, "WlmQueuedQueries": 2.0}
MAX_GAP_MINUTES = 5


def hardware_values(at_poll: DataFrame) -> DataFrame:
    """``(cluster, snapshot_ts, family, gauge, value)``: hardware means by node."""
    return at_poll.select(*POLL, F.col("metric").alias("family"), F.col("node").alias("gauge"), "value")


def gauge_values(wlm: DataFrame, at_poll: DataFrame) -> DataFrame:
    """``hardware_values``, and queue figures by queue."""
    queues = queue_metric_rows(wlm_queue_stats(wlm))
    return (hardware_values(at_poll)
            .unionByName(queues.select(*POLL, F.col("metric").alias("family"), F.col("key").alias("gauge"), "value")))


def metric_incidents(polls: DataFrame, values: DataFrame, limits: Mapping[str, float] = LIMITS,
                     max_gap_minutes: int = MAX_GAP_MINUTES, min_polls: int = 2) -> DataFrame:
    """Longest runs of polls at which a gauge exceeds its family's limit.

    A poll more than ``max_gap_minutes`` after the one before begins a new run, and so does one after a poll
    where the gauge is within its limit or has no value. The polls of a cluster are numbered once, skipping a
    number at each long gap, so a run is a stretch of numbers without a hole.
    """
    by_time = Window.partitionBy("cluster").orderBy("snapshot_ts")
    late = F.col("snapshot_ts") > F.lag("snapshot_ts").over(by_time) + F.make_dt_interval(mins=F.lit(max_gap_minutes))
    numbered = (distinct_polls(polls).select(*POLL)
                .withColumn("step", F.when(late, 2).otherwise(1))
                .withColumn("number", F.sum("step").over(by_time)).drop("step"))
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("family")]
    over = values.where(F.col("value") > limit).join(numbered, POLL)
    run = F.col("number") - F.row_number().over(Window.partitionBy(*GAUGE).orderBy("number"))
    return (over.withColumn("run", run).groupBy(*GAUGE, "run")
            .agg(F.min("snapshot_ts").alias("started_at"), F.max("snapshot_ts").alias("ended_at"),
                 F.count(F.lit(1)).alias("polls"), F.max("value").alias("peak"),
                 F.min(F.struct((-F.col("value")).alias("low"), "snapshot_ts"))["snapshot_ts"].alias("peak_at"))
            .where(F.col("polls") >= min_polls).drop("run"))


def _hours(start: str, end: str):
    """Numbers of the hours that an interval touches; at least that of its start."""
    first, last = (F.floor(epoch_seconds(c) / 3600) for c in (start, end))
    return F.sequence(first, F.greatest(first, last))


def incident_suspects(incidents: DataFrame, scans: DataFrame, catalog: DataFrame, top: int = 5,
                      lead_minutes: int = 5) -> DataFrame:
    """The ``top`` queries by rows scanned during each incident of a node, with their users.

    Gauges are up to ``lead_minutes`` older than their poll, so an incident's time begins that much earlier.
    Scans meet incidents by the hours both touch, and count in the first common hour only. Unfinished scans
    count at their start. ``scans`` must be free of exact copies.
    """
    incident = ["cluster", "node", "started_at"]
    windows = incidents.select(
        "cluster", F.col("gauge").alias("node"), "started_at", "ended_at", "peak",
        (F.col("started_at") - F.make_dt_interval(mins=F.lit(lead_minutes))).alias("since"))
    windows = windows.withColumn("hours", _hours("since", "ended_at")).select(
        "*", F.col("hours")[0].alias("first"), F.explode("hours").alias("hour")).drop("hours")
    end = F.when(F.col("endtime") <= F.expr(PLACEHOLDER_END), F.col("starttime")).otherwise(F.col("endtime"))
    work = (scans.select("cluster", "query", "userid", "rows", "starttime", end.alias("until"))
            .groupBy("cluster", "query", "starttime", "until").agg(F.sum("rows").alias("rows"), F.min("userid").alias("userid"))
            .withColumn("hours", _hours("starttime", "until"))
            .select("*", F.col("hours")[0].alias("begun"), F.explode("hours").alias("hour")).drop("hours"))
    during = (windows.join(work, ["cluster", "hour"])
              .where((F.col("hour") == F.greatest("first", "begun")) & (F.col("starttime") <= F.col("ended_at"))
                     & (F.col("until") >= F.col("since")))
              .groupBy(*incident, "ended_at", "peak", "query").agg(F.sum("rows").alias("rows_scanned"), F.min("userid").alias("userid")))
    total = F.sum("rows_scanned").over(Window.partitionBy(*incident))
    order = Window.partitionBy(*incident).orderBy(F.desc("rows_scanned"), "query")
    return (during.withColumn("row_share", F.when(total != 0, F.col("rows_scanned") / total))
            .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .join(latest_users(catalog), ["cluster", "userid"], "left")
            .select(*incident, "ended_at", "peak", "rank", "query", "username", "rows_scanned", "row_share"))
