"""What each user's queries cost in node hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.columns import failed, state_is
from clusterscope.operators.catalog import latest_users

POLL = ["cluster", "snapshot_ts"]
MONTH = ["cluster", "month"]


def cluster_chargeback(polls: DataFrame, wlm: DataFrame, steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed node hours by cluster, month and user; time without running queries is kept apart as idle.

    A poll stands for one minute of all nodes. Running queries share it by their slots, at least one each. Shares
    are summed by query before users are looked up, so a user with very many polls is no large group. ``wlm`` must
    be free of exact copies.
    """
    read = (polls.where(~failed("wlm_states")).dropDuplicates(POLL)
            .select(*POLL, F.trunc(F.to_date("snapshot_ts"), "month").alias("month"), "num_nodes"))
    running = wlm.where(state_is("Running")).select(*POLL, "query", F.greatest("slot_count", F.lit(1)).alias("slots"))
    taken = running.groupBy(*POLL).agg(F.sum("slots").alias("taken"))
    minutes = read.join(taken, POLL, "left")
    per_query = (running.join(minutes, POLL).groupBy(*MONTH, "query")
                 .agg(F.sum(F.col("num_nodes") * F.col("slots") / F.col("taken")).alias("node_minutes")))
    users = steps.groupBy("cluster", "query").agg(F.min("userid").alias("userid"))
    used = (per_query.join(users, ["cluster", "query"], "left").groupBy(*MONTH, "userid")
            .agg(F.count(F.lit(1)).alias("queries"), F.sum("node_minutes").alias("node_minutes"))
            .join(latest_users(catalog), ["cluster", "userid"], "left")
            .withColumn("idle", F.lit(False)))
    idle = (minutes.where(F.col("taken").isNull()).groupBy(*MONTH)
            .agg(F.sum("num_nodes").cast("double").alias("node_minutes"))
            .select("*", F.lit(True).alias("idle"), F.lit(0).cast("bigint").alias("queries"),
                    F.lit(None).cast("bigint").alias("userid"), F.lit(None).cast("string").alias("username")))
    whole = read.groupBy(*MONTH).agg(F.sum("num_nodes").alias("all_minutes"))
    return used.unionByName(idle).join(whole, MONTH).select(
        *MONTH, "idle", "userid", "username", "queries", (F.col("node_minutes") / 60).alias("node_hours"),
        F.when(F.col("all_minutes") != 0, F.col("node_minutes") / F.col("all_minutes")).alias("cost_share"))
