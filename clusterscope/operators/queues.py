"""Who holds a workload queue up, and how full it is against its configured slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.asof import asof_latest
from clusterscope.functions.columns import failed, state_is
from clusterscope.operators.catalog import latest_users

POLL = ["cluster", "snapshot_ts"]
QUEUE = [*POLL, "service_class"]
QUERY = ["cluster", "query"]


def first_users(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(cluster, query, userid, username)``: the smallest user id among a query's steps, with its name
    in the cluster's latest user export."""
    users = steps.groupBy(*QUERY).agg(F.min("userid").alias("userid"))
    return users.join(latest_users(catalog), ["cluster", "userid"], "left").select(*QUERY, "userid", "username")


def queue_blockers(wlm: DataFrame, steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Queries that ran while others waited in their queue, and their share of the waiting.

    At each poll, the waiting entries of a queue are shared out among the running ones by their slots.
    ``blame`` is the sum of a query's shares. It comes from one count for each queue and poll. Who was held
    up is counted from sets: a queue often holds the same waiting queries for many polls, and each set is
    opened once for a blocker. ``wlm`` must be free of exact copies.
    """
    waiting = wlm.where(state_is("QueuedWaiting")).groupBy(*QUEUE).agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("query")).alias("held"))
    running = wlm.where(state_is("Running")).select(*QUEUE, "query", "slot_count")
    slots = running.groupBy(*QUEUE).agg(F.sum("slot_count").alias("slots"))
    share = F.when(F.col("slots") == 0, 0.0).otherwise(F.col("n") * F.col("slot_count") / F.col("slots"))
    per_set = (running.join(waiting, QUEUE).join(slots, QUEUE)
               .groupBy(*QUERY, "held").agg(F.count_distinct("snapshot_ts").alias("polls"), F.sum(share).alias("blame")))
    # Sets of one query may come from several queues, but a query is in one queue at a poll.
    held = per_set.select(*QUERY, F.explode("held").alias("other")).distinct().groupBy(*QUERY).agg(
        F.count(F.lit(1)).alias("blocked_queries"))
    return (per_set.groupBy(*QUERY).agg(F.sum("polls").alias("blocked_polls"), F.sum("blame").alias("blame"))
            .join(held, QUERY).join(first_users(steps, catalog), QUERY, "left")
            .select(*QUERY, "username", "blocked_polls", "blocked_queries", "blame"))


def queue_saturation(polls: DataFrame, wlm: DataFrame, settings: DataFrame) -> DataFrame:
    """Slots that running queries hold and queries that wait, for each poll and queue, idle queues included.

    The settings are those of the cluster's latest export at or before the poll. The export is looked up once
    for each poll, so no poll is compared with all of them. ``wlm`` must be free of exact copies.
    """
    read = polls.where(~failed("wlm_states")).select(*POLL).distinct()
    exports = asof_latest(read, settings.select(*POLL), ["cluster"], "snapshot_ts", "snapshot_ts", "exported")
    queues = settings.dropDuplicates(QUEUE).select(
        "cluster", F.col("snapshot_ts").alias("exported"), "service_class", F.rtrim("queue_name").alias("queue_name"),
        F.col("num_slots").alias("configured_slots"))
    listed = exports.join(queues, ["cluster", "exported"]).drop("exported")
    used = (wlm.join(read, POLL, "left_semi").groupBy(*QUEUE)
            .agg(F.sum(F.when(state_is("Running"), F.col("slot_count"))).alias("running_slots"),
                 F.count_if(state_is("QueuedWaiting")).alias("queued")))
    zero = F.lit(0).cast("bigint")
    running = F.coalesce("running_slots", zero)
    return listed.join(used, QUEUE, "full").select(
        *QUEUE, "queue_name", running.alias("running_slots"), "configured_slots", F.coalesce("queued", zero).alias("queued"),
        F.when(F.col("configured_slots") >= 1, running / F.col("configured_slots")).alias("saturation"))
