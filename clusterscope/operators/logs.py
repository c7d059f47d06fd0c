"""Workload analyses over the statement, scan, broadcast and plan logs and the queue
snapshots: statement shapes, plan operators, per-query scan summaries, concurrency, user
activity, spills, queue waits and collector coverage.

Aggregations use Spark's partial (map-side) aggregation, so a hot key such as a busy
service user or a heavily scanned table is pre-reduced on every task before the shuffle.
Windows are only keyed by units whose size is bounded by time (a cluster's polls, a
user's hours), never by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.functions.columns import (
    PLACEHOLDER_END,
    epoch_micros,
    hour_of,
    matches_inner_broadcast,
    minute_of,
    state_is,
)
from clusterscope.functions.text import plan_operator, sql_fingerprint, statement_type
from clusterscope.operators.catalog import latest_users

POLL = ["cluster", "snapshot_ts"]
STATEMENT = ["cluster", "pid", "starttime"]


def _ratio(num, den):
    return (num.cast("double") / den.cast("double"))


def statements(recents: DataFrame) -> DataFrame:
    """One row per statement ``(cluster, pid, starttime)`` with its text (the smallest
    reported), the smallest right-trimmed user name and all user names seen."""
    user = F.rtrim("user_name")
    return recents.groupBy(*STATEMENT).agg(
        F.min("query").alias("text"), F.min(user).alias("user_name"),
        F.collect_set(user).alias("users"))


def sql_fingerprints(recents: DataFrame) -> DataFrame:
    """Repeated statement shapes per cluster: statements, distinct users, first and last
    start time per normalised SQL text."""
    s = statements(recents).select(
        "cluster", "starttime", sql_fingerprint("text").alias("fingerprint"),
        F.posexplode_outer("users").alias("_pos", "_user"))
    return s.groupBy("cluster", "fingerprint").agg(
        F.count_if(F.coalesce(F.col("_pos") == 0, F.lit(True))).alias("statements"),
        F.count_distinct("_user").alias("users"),
        F.min("starttime").alias("first_start"), F.max("starttime").alias("last_start"))


def statement_type_mix(recents: DataFrame) -> DataFrame:
    """Statements per cluster, user, UTC day and type (select, with, insert, copy, update,
    delete, other)."""
    s = statements(recents)
    return (s.groupBy("cluster", "user_name", F.to_date("starttime").alias("day"),
                      statement_type("text").alias("statement_type"))
            .agg(F.count(F.lit(1)).alias("statements")))


def plan_operator_mix(plan_nodes: DataFrame) -> DataFrame:
    """How often each plan operator appears per cluster and UTC day, in how many queries."""
    return (plan_nodes.groupBy("cluster", F.to_date("logged_ts").alias("day"),
                               plan_operator("plannode").alias("operator"))
            .agg(F.count(F.lit(1)).alias("nodes"), F.count_distinct("query").alias("queries")))


def top_k_per_cluster(df: DataFrame, order: list, k: int) -> DataFrame:
    """Rows ranked 1..k per cluster by ``order``. Spark applies the limit per task before
    the shuffle, so a cluster with many rows sends only ``k`` per task."""
    w = Window.partitionBy("cluster").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def broadcast_heavy_queries(broadcasts: DataFrame, plan_nodes: DataFrame, k: int = 20
                            ) -> DataFrame:
    """The ``k`` queries per cluster that broadcast the most rows, with their bytes and
    the number of inner-broadcast plan nodes. Inputs must be free of exact copies."""
    per_query = broadcasts.groupBy("cluster", "query").agg(
        F.sum("rows").alias("bcast_rows"), F.sum("bytes").alias("bcast_bytes"))
    inner = (plan_nodes.where(matches_inner_broadcast("plannode"))
             .groupBy("cluster", "query").agg(F.count(F.lit(1)).alias("inner_bcast_nodes")))
    ranked = top_k_per_cluster(per_query, [F.col("bcast_rows").desc(), F.col("query")], k)
    return (ranked.join(inner, ["cluster", "query"], "left")
            .select("cluster", "rank", "query", "bcast_rows", "bcast_bytes",
                    F.coalesce("inner_bcast_nodes", F.lit(0).cast("bigint"))
                    .alias("inner_bcast_nodes")))


def query_scan_summary(scans: DataFrame) -> DataFrame:
    """Per query: scan rows, rows read, tables touched, first start, last finished end,
    whether any scan is unfinished and the share of range-restricted scans. ``scans`` must
    be free of exact copies."""
    finished = F.col("endtime") > F.expr(PLACEHOLDER_END)
    return scans.groupBy("cluster", "query").agg(
        F.count(F.lit(1)).alias("scan_rows"), F.sum("rows").alias("rows_scanned"),
        F.count_distinct(F.rtrim("perm_table_name")).alias("tables"),
        F.min("starttime").alias("first_start"),
        F.max(F.when(finished, F.col("endtime"))).alias("last_end"),
        F.bool_or(~finished).alias("unfinished"),
        _ratio(F.count_if(F.col("is_rrscan") == "t"), F.count(F.lit(1))).alias("rr_share"))


def concurrency_timeline(summary: DataFrame) -> DataFrame:
    """Per cluster and UTC minute, how many queries had scan activity: a query is active
    from its first scan start to its last finished scan end (or its start)."""
    minute, day = F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 1 DAY")
    start = minute_of("first_start")
    end = minute_of(F.coalesce("last_end", "first_start"))
    # Each query adds one at its first minute and takes it back after its last, so a long
    # query costs two rows. Only the finished counts are spread over minutes, day by day.
    changes = (summary.where(end >= start)
               .select("cluster", F.explode(F.array(
                   F.struct(start.alias("minute"), F.lit(1).alias("by")),
                   F.struct((end + minute).alias("minute"), F.lit(-1).alias("by")))).alias("c"))
               .groupBy("cluster", "c.minute").agg(F.sum("c.by").alias("by")))
    times = Window.partitionBy("cluster").orderBy("minute")
    levels = (changes.select("cluster", F.col("minute").alias("_from"),
                             (F.lead("minute").over(times) - minute).alias("_to"),
                             F.sum("by").over(times).alias("active_queries"))
              .where(F.col("active_queries") > 0))
    days = levels.withColumn("_day", F.explode(F.sequence(
        *(F.to_date(c).cast("timestamp_ntz") for c in ("_from", "_to")), day)))
    return days.select(
        "cluster", F.explode(F.sequence(F.greatest("_from", "_day"),
                                        F.least("_to", F.col("_day") + day - minute), minute))
        .alias("minute"), "active_queries")


def distinct_active_users(scans: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per cluster and UTC day: estimated distinct users and queries from mergeable HLL
    sketches (about 1 % error at ``lg_k=14``, exact-count list mode for small groups),
    and the exact number of log rows. Repeats do not change a distinct count, so the log
    is not deduplicated."""
    return scans.groupBy("cluster", F.to_date("starttime").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_k)).alias("users_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("query", lg_k)).alias("queries_est"),
        F.count(F.lit(1)).alias("scan_rows"))


def user_workload_summary(scans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per cluster, user id and UTC day: queries, scan rows, rows read, tables touched and
    range-scan share, with the user's name from the latest export (NULL once deleted).
    ``scans`` must be free of exact copies."""
    per_day = scans.groupBy("cluster", "userid", F.to_date("starttime").alias("day")).agg(
        F.count_distinct("query").alias("queries"), F.count(F.lit(1)).alias("scan_rows"),
        F.sum("rows").alias("rows_scanned"),
        F.count_distinct(F.rtrim("perm_table_name")).alias("tables"),
        _ratio(F.count_if(F.col("is_rrscan") == "t"), F.count(F.lit(1))).alias("rr_share"))
    return per_day.join(latest_users(catalog), ["cluster", "userid"], "left").select(
        "cluster", "userid", "username", "day", "queries", "scan_rows", "rows_scanned",
        "tables", "rr_share")


def deleted_user_activity(scans: DataFrame, plan_nodes: DataFrame, catalog: DataFrame
                          ) -> DataFrame:
    """Log activity of user ids that no user export of the cluster knows. ``scans`` must
    be free of exact copies; plan node repeats change nothing counted here."""
    known = (catalog.where(F.col("kind") == "user")
             .select("cluster", F.col("oid").alias("userid")).distinct())
    events = scans.select("cluster", "userid", "query", F.col("starttime").alias("_ts"),
                          F.lit(1).alias("_scan")).unionByName(
        plan_nodes.select("cluster", "userid", "query", F.col("logged_ts").alias("_ts"),
                          F.lit(0).alias("_scan")))
    return (events.join(known, ["cluster", "userid"], "left_anti")
            .groupBy("cluster", "userid")
            .agg(F.count_distinct("query").alias("queries"),
                 F.sum("_scan").cast("bigint").alias("scan_rows"),
                 F.min("_ts").alias("first_seen"), F.max("_ts").alias("last_seen")))


def disk_spill_queries(steps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Queries that spilled while observed: polls with spilling steps, most spilling steps
    at one poll, most working memory at one poll (GB) and first spill, with the name of
    the query's smallest user id. ``steps`` must be free of exact copies."""
    per_poll = steps.groupBy("cluster", "query", "snapshot_ts").agg(
        F.count_if(F.col("is_diskbased") == "t").alias("_spill"),
        F.sum("workmem").alias("_wm"), F.min("userid").alias("_user"))
    per_query = (per_poll.groupBy("cluster", "query").agg(
        F.count_if(F.col("_spill") > 0).alias("spill_polls"),
        F.max("_spill").alias("max_spill_steps"),
        (F.max("_wm") / F.lit(1e9)).alias("max_workmem_gb"),
        F.min(F.when(F.col("_spill") > 0, F.col("snapshot_ts"))).alias("first_spill"),
        F.min("_user").alias("userid"))
        .where(F.col("spill_polls") > 0))
    return per_query.join(latest_users(catalog), ["cluster", "userid"], "left").select(
        "cluster", "query", "username", "spill_polls", "max_spill_steps", "max_workmem_gb",
        "first_spill")


def query_lifetimes(wlm: DataFrame) -> DataFrame:
    """Each query's observed life in the queue: first and last sighting, polls seen, state
    at both ends, whether it ever queued, peak times and its queue entry time."""
    st = F.trim("state")
    return wlm.groupBy("cluster", "query").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.count_distinct("snapshot_ts").alias("polls_seen"),
        F.min_by(st, F.struct(F.col("snapshot_ts"), st)).alias("first_state"),
        F.min_by(st, F.struct(-epoch_micros("snapshot_ts"), st)).alias("last_state"),
        F.bool_or(state_is("QueuedWaiting")).alias("was_queued"),
        F.max("exec_time").alias("max_exec_time"), F.max("queue_time").alias("max_queue_time"),
        F.min("wlm_start_time").alias("wlm_start_time"))


def queue_wait_percentiles(wlm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of queue wait per cluster, queue and
    UTC day over distinct queries; a query's wait is its largest queue time, counted in the
    queue and day of that observation. Rank error is at most ``n / accuracy``."""
    per_query = wlm.groupBy("cluster", "query").agg(
        F.max("queue_time").alias("wait"),
        F.min_by(F.struct("service_class", F.to_date("wlm_start_time").alias("day")),
                 F.struct(-F.col("queue_time"), F.col("service_class"))).alias("_at"))
    pct = F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy)
    return (per_query.groupBy("cluster", F.col("_at.service_class").alias("service_class"),
                              F.col("_at.day").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("cluster", "service_class", "day", "n", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))


def poll_coverage(polls: DataFrame) -> DataFrame:
    """Per cluster and UTC day: polls, runs, failed polls and reads, re-delivered polls,
    the longest gap between consecutive polls of the day and the first and last poll."""
    distinct = polls.groupBy(*POLL).agg(
        F.count(F.lit(1)).alias("_copies"), F.first("tick").alias("tick"),
        F.first("failed_statements").alias("failed_statements"))
    day = F.to_date("snapshot_ts")
    w = Window.partitionBy("cluster", "_day").orderBy("snapshot_ts")
    gaps = distinct.withColumn("_day", day).withColumn(
        "_gap", (epoch_micros("snapshot_ts") - epoch_micros(F.lag("snapshot_ts").over(w)))
        / F.lit(1e6))
    return gaps.groupBy("cluster", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(F.col("tick") == 0).alias("runs"),
        F.count_if(F.size("failed_statements") > 0).alias("failed_polls"),
        F.sum(F.coalesce(F.size("failed_statements"), F.lit(0))).cast("bigint")
        .alias("failed_reads"),
        F.count_if(F.col("_copies") > 1).alias("redelivered"),
        F.max("_gap").alias("max_gap_s"),
        F.min("snapshot_ts").alias("first_ts"), F.max("snapshot_ts").alias("last_ts"))


def collector_runs(polls: DataFrame, full_run: int = 60) -> DataFrame:
    """The collector's runs per cluster: a run starts at each tick-0 poll and holds the
    polls up to the next one. Polls before a cluster's first tick 0 belong to no run."""
    p = polls.dropDuplicates(POLL)
    w = (Window.partitionBy("cluster").orderBy("snapshot_ts")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = p.withColumn("_run", F.sum(F.when(F.col("tick") == 0, 1).otherwise(0)).over(w))
    return (runs.where(F.col("_run") > 0)
            .groupBy("cluster", "_run")
            .agg(F.min("snapshot_ts").alias("run_start"), F.max("snapshot_ts").alias("run_end"),
                 F.count(F.lit(1)).alias("polls"), F.max("tick").alias("last_tick"))
            .select("cluster", "run_start", "run_end", "polls", "last_tick",
                    (F.col("polls") < full_run).alias("early_stop"),
                    (F.col("last_tick") + 1 - F.col("polls")).alias("ticks_missing")))


def cluster_daily_summary(polls: DataFrame, wlm: DataFrame, scans: DataFrame,
                          samples: DataFrame, blocks: DataFrame) -> DataFrame:
    """One daily health line per cluster: polls, distinct queries and rows scanned, peak
    running and queued entries at one poll, mean CPU and peak disk megabytes. Inputs must
    be free of exact copies."""
    keys = ["cluster", "day"]
    days = polls.groupBy("cluster", F.to_date("snapshot_ts").alias("day")).agg(
        F.count_distinct("snapshot_ts").alias("polls"))
    scanned = scans.groupBy("cluster", F.to_date("starttime").alias("day")).agg(
        F.count_distinct("query").alias("queries"), F.sum("rows").alias("rows_scanned"))
    per_poll = wlm.groupBy(*POLL).agg(F.count_if(state_is("Running")).alias("_r"),
                                      F.count_if(state_is("QueuedWaiting")).alias("_q"))
    peaks = per_poll.groupBy("cluster", F.to_date("snapshot_ts").alias("day")).agg(
        F.max("_r").alias("peak_running"), F.max("_q").alias("peak_queued"))
    cpu = (samples.where((F.col("metric") == "CPUUtilization") & (F.col("unit") == "Percent"))
           .groupBy("cluster", F.to_date("ts").alias("day"))
           .agg(F.avg("value").alias("mean_cpu")))
    disk = (blocks.groupBy(*POLL).agg(F.count(F.lit(1)).alias("_mb"))
            .groupBy("cluster", F.to_date("snapshot_ts").alias("day"))
            .agg(F.max("_mb").alias("peak_disk_mb")))
    zero = F.lit(0).cast("bigint")
    return (days.join(scanned, keys, "left").join(peaks, keys, "left")
            .join(cpu, keys, "left").join(disk, keys, "left")
            .select("cluster", "day", "polls", F.coalesce("queries", zero).alias("queries"),
                    F.coalesce("rows_scanned", zero).alias("rows_scanned"),
                    F.coalesce("peak_running", zero).alias("peak_running"),
                    F.coalesce("peak_queued", zero).alias("peak_queued"),
                    "mean_cpu", "peak_disk_mb"))


def user_sessions(recents: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each user's statements grouped into sessions separated by more than
    ``idle_minutes`` of inactivity; a statement is named by its smallest user name."""
    s = statements(recents).where(F.col("user_name").isNotNull()).select(
        "cluster", "pid", "starttime", "user_name")
    return sessions_from_statements(s, idle_minutes)


def sessions_from_statements(stmts: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions from ``(cluster, user_name, starttime)`` statement rows.

    Sessions are first cut within each user-hour, then the per-hour pieces are joined
    across hour boundaries. The second window sees at most two pieces per hour of a
    user's activity, so a very busy user never puts all statements into one task.
    """
    gap = F.expr(f"INTERVAL {int(idle_minutes)} MINUTES")
    s = stmts.select("cluster", "user_name", "starttime", hour_of("starttime").alias("_hour"))
    w1 = Window.partitionBy("cluster", "user_name", "_hour").orderBy("starttime")
    cut1 = F.coalesce(F.col("starttime") - F.lag("starttime").over(w1) > gap, F.lit(False))
    pieces = (s.withColumn("_piece", F.sum(cut1.cast("int")).over(
                  w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy("cluster", "user_name", "_hour", "_piece")
              .agg(F.min("starttime").alias("_start"), F.max("starttime").alias("_end"),
                   F.count(F.lit(1)).alias("_n")))
    w2 = Window.partitionBy("cluster", "user_name").orderBy("_start")
    cut2 = F.coalesce(F.col("_start") - F.lag("_end").over(w2) > gap, F.lit(False))
    return (pieces.withColumn("_session", F.sum(cut2.cast("int")).over(
                w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("cluster", "user_name", "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_n").cast("bigint").alias("statements"))
            .drop("_session"))


def heavy_hitter_tables(scans: DataFrame, k: int = 20) -> DataFrame:
    """The most scanned table names per cluster, at most ``k``, with their scan counts.

    Counts are exact (a partial-aggregated group-by per name), which meets the heavy
    hitter guarantee with zero error: every name scanned more than ``n / k`` times is in
    the top ``k``. ``scans`` must be free of exact copies.
    """
    counts = scans.groupBy("cluster", F.rtrim("perm_table_name").alias("tablename")).agg(
        F.count(F.lit(1)).alias("est_count"))
    totals = (
        counts.groupBy("cluster").agg(F.sum("est_count").cast("bigint").alias("n")))
    top = top_k_per_cluster(counts, [F.col("est_count").desc(), F.col("tablename")], k)
    return top.join(totals, "cluster").select("cluster", "tablename", "n", "est_count")


def spill_pressure_by_queue(wlm: DataFrame, steps: DataFrame) -> DataFrame:
    """Per cluster, queue and UTC day: how many distinct queries were seen running, how
    many of them had disk-based steps while running, that share, and the largest and mean
    per-query peak of working memory (GB, summed over a poll's steps). Inputs must be
    free of exact copies."""
    per_poll = steps.groupBy(*POLL, "query").agg(
        F.count_if(F.col("is_diskbased") == "t").alias("_hits"), F.sum("workmem").alias("_wm"))
    running = wlm.where(state_is("Running")).select(*POLL, "query", "service_class")
    per_query = (running.join(per_poll, [*POLL, "query"], "left")
                 .groupBy("cluster", "service_class", F.to_date("snapshot_ts").alias("day"),
                          "query")
                 .agg(F.bool_or(F.col("_hits") > 0).alias("_spilled"), F.max("_wm").alias("_peak")))
    return (per_query.groupBy("cluster", "service_class", "day")
            .agg(F.count(F.lit(1)).alias("running_queries"),
                 F.count_if(F.coalesce("_spilled", F.lit(False))).alias("spilling_queries"),
                 (F.max("_peak") / F.lit(1e9)).alias("max_peak_workmem_gb"),
                 (F.avg("_peak") / F.lit(1e9)).alias("mean_peak_workmem_gb"))
            .withColumn("spill_share", _ratio(F.col("spilling_queries"), F.col("running_queries")))
            .select("cluster", "service_class", "day", "running_queries", "spilling_queries",
                    "spill_share", "max_peak_workmem_gb", "mean_peak_workmem_gb"))
