"""What queries cost and why: statement shapes, planner estimates and cluster sizes.

Inputs must be free of exact copies. Each log is summed up per query before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.functions.text import sql_fingerprint
from clusterscope.operators.logs import statements

#: Table name and expected rows of a plan node that scans a table.
PLANNED_SCAN = r"(?s)Seq Scan on ([^ ]+) (?:.*? )??rows=([0-9]+)"


def _query_times(wlm: DataFrame) -> DataFrame:
    return wlm.groupBy("cluster", "query").agg(
        F.min("snapshot_ts").alias("seen"), F.min("wlm_start_time").alias("started"),
        F.max("exec_time").alias("exec_us"), F.max("queue_time").alias("queue_us"))


def plan_vs_actual(plan_nodes: DataFrame, scans: DataFrame) -> DataFrame:
    """Rows the planner expected from each table scan next to the rows scanned, per query and
    table. ``error_factor`` is how many times one exceeds the other."""
    planned = (plan_nodes.where(F.col("plannode").rlike(PLANNED_SCAN))
               .groupBy("cluster", "query", F.regexp_extract("plannode", PLANNED_SCAN, 1).alias("tablename"))
               .agg(F.sum(F.regexp_extract("plannode", PLANNED_SCAN, 2).cast("bigint")).alias("planned_rows")))
    scanned = (scans.groupBy("cluster", "query", F.rtrim("perm_table_name").alias("tablename"))
               .agg(F.sum("rows").alias("scanned_rows")))
    one = F.lit(1).cast("bigint")
    larger = F.greatest("planned_rows", "scanned_rows", one)
    smaller = F.least(F.greatest("planned_rows", one), F.greatest("scanned_rows", one))
    return planned.join(scanned, ["cluster", "query", "tablename"], "left").withColumn(
        "error_factor", F.when(F.col("scanned_rows").isNotNull(), larger / smaller))


def resize_effect(polls: DataFrame, wlm: DataFrame, samples: DataFrame) -> DataFrame:
    """Query time, queue wait and CPU load for each period in which a cluster kept its node
    count. What happened before the first poll counts for the first period."""
    by_time = Window.partitionBy("cluster").orderBy("snapshot_ts")
    changed = F.coalesce(F.col("num_nodes") != F.lag("num_nodes").over(by_time), F.lit(True))
    periods = (polls.dropDuplicates(["cluster", "snapshot_ts"])
               .withColumn("start", F.when(changed, F.col("snapshot_ts")))
               .withColumn("started_at", F.last("start", ignorenulls=True).over(by_time))
               .groupBy("cluster", "started_at")
               .agg(F.first("num_nodes").alias("num_nodes"), F.count("*").alias("polls")))
    # One list a cluster, as long as the number of its resizes.
    starts = periods.groupBy("cluster").agg(F.sort_array(F.collect_list("started_at")).alias("starts"))

    def in_period(rows: DataFrame, time: str) -> DataFrame:
        past = F.filter("starts", lambda s: s <= F.col(time))
        return rows.join(starts, "cluster").withColumn(
            "started_at", F.coalesce(F.get(past, F.size(past) - 1), F.get("starts", F.lit(0))))

    keys = ["cluster", "started_at"]
    queries = in_period(_query_times(wlm), "seen").groupBy(*keys).agg(
        F.count("*").alias("queries"), (F.avg("exec_us") / 1e6).alias("exec_s"),
        (F.avg("queue_us") / 1e6).alias("wait_s"))
    cpu = samples.where((F.col("metric") == "CPUUtilization") & (F.col("unit") == "Percent")
                        & F.col("node").startswith("Compute-") & F.col("value").isNotNull())
    load = in_period(cpu, "ts").groupBy(*keys).agg(F.avg("value").alias("cpu"))
    return (periods.join(queries, keys, "left").join(load, keys, "left")
            .select(*keys, "num_nodes", "polls", F.coalesce("queries", F.lit(0).cast("bigint")).alias("queries"),
                    "exec_s", "wait_s", "cpu"))


def statement_costs(recents: DataFrame, wlm: DataFrame, steps: DataFrame, scans: DataFrame) -> DataFrame:
    """Execution and queue time, rows scanned and spills per statement shape. A query belongs to
    the statement of its cluster that started when it did, that of the smallest pid if several."""
    shaped = statements(recents).select("cluster", "starttime", "pid", sql_fingerprint("text").alias("fingerprint"))
    first = (shaped.groupBy("cluster", F.col("starttime").alias("started"))
             .agg(F.min(F.struct("pid", "fingerprint"))["fingerprint"].alias("fingerprint")))
    query = ["cluster", "query"]
    scanned = scans.groupBy(*query).agg(F.sum("rows").alias("scanned"))
    spilled = steps.where("is_diskbased = 't'").select(*query).distinct().withColumn("spilled", F.lit(1))
    shape = ["cluster", "fingerprint"]
    costs = (_query_times(wlm).join(first, ["cluster", "started"])
             .join(scanned, query, "left").join(spilled, query, "left")
             .groupBy(*shape).agg(
                 F.count("*").alias("queries"), F.sum("exec_us").alias("exec_us"), F.sum("queue_us").alias("queue_us"),
                 F.sum("scanned").alias("rows_scanned"), F.count("spilled").alias("spilled_queries")))
    totals = costs.groupBy("cluster").agg(F.sum("exec_us").alias("total_us"))
    zero = F.lit(0).cast("bigint")
    exec_us = F.coalesce("exec_us", zero)
    return (shaped.groupBy(*shape).agg(F.count("*").alias("statements"))
            .join(costs, shape, "left").join(totals, "cluster", "left")
            .select(*shape, "statements", F.coalesce("queries", zero).alias("queries"), (exec_us / 1e6).alias("exec_s"),
                    (F.coalesce("queue_us", zero) / 1e6).alias("queue_s"),
                    *(F.coalesce(c, zero).alias(c) for c in ("rows_scanned", "spilled_queries")),
                    F.when(F.col("total_us") > 0, exec_us / F.col("total_us")).alias("exec_share")))
