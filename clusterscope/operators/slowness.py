"""Why queries are slow: where their time goes, uneven slices, and statements that got slower."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterscope.functions.columns import PLACEHOLDER_END, epoch_micros
from clusterscope.functions.text import sql_fingerprint
from clusterscope.operators.affinity import WORKTABLE
from clusterscope.operators.logs import STATEMENT

QUERY = ["cluster", "query"]
CAUSES = ("wait", "scan", "broadcast", "other")


def finished(logs: DataFrame) -> DataFrame:
    """Log rows with a usable end: not the placeholder of unfinished work, nor before the start."""
    return logs.where((F.col("endtime") > F.expr(PLACEHOLDER_END)) & (F.col("endtime") >= F.col("starttime")))


def _seconds(micros: Column) -> Column:
    return micros / F.lit(1e6)


def query_time_breakdown(scans: DataFrame, broadcasts: DataFrame, wlm: DataFrame) -> DataFrame:
    """Seconds each query waited, scanned, broadcast and did other work, and the largest of these.

    Slices work at the same time, so intervals overlap. Intervals with the same start are first reduced to
    the longest, before the shuffle. In order of start, each then adds only what lies beyond the latest end so
    far. Time with both a scan and a broadcast counts as scan. Copies of rows change nothing.
    """
    start, end = epoch_micros("starttime").alias("start"), epoch_micros("endtime").alias("end")
    spans = (finished(scans).select(*QUERY, start, end, end.alias("scan_end"))
             .unionByName(finished(broadcasts).select(*QUERY, start, end, F.lit(None).cast("bigint").alias("scan_end")))
             .groupBy(*QUERY, "start").agg(F.max("end").alias("end"), F.max("scan_end").alias("scan_end")))
    before = Window.partitionBy(*QUERY).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)

    def added(column: str):
        """What an interval adds to those before it; NULL ends are passed over by ``greatest``."""
        gain = F.col(column) - F.greatest("start", F.max(column).over(before))
        return F.when(F.col(column).isNull(), 0).otherwise(F.greatest(gain, F.lit(0)))

    used = (spans.select(*QUERY, "start", "end", added("scan_end").alias("scan"), added("end").alias("busy"))
            .groupBy(*QUERY).agg((F.max("end") - F.min("start")).alias("span"), F.sum("scan").alias("scan"),
                                 F.sum("busy").alias("busy")))
    waits = wlm.groupBy(*QUERY).agg(F.max("queue_time").alias("wait"))
    parts = used.join(waits, QUERY, "left").select(
        *QUERY, "wait", "span", "scan", (F.col("busy") - F.col("scan")).alias("broadcast"),
        (F.col("span") - F.col("busy")).alias("other"))
    known = {c: F.coalesce(c, F.lit(0)) for c in CAUSES}
    largest = F.greatest(*known.values())
    return parts.select(
        *QUERY, *(_seconds(F.col(c)).alias(f"{c}_s") for c in ("wait", "span", "scan", "broadcast", "other")),
        F.coalesce(*(F.when(known[c] == largest, c) for c in CAUSES)).alias("main_cause"))


def slice_skew(scans: DataFrame) -> DataFrame:
    """Time that scans of each table lose by waiting for their slowest slice, and how uneven the slices' rows are.

    ``scans`` must be free of exact copies. Rows are summed by slice before they leave their task, so a table that
    every query scans sends one row for each scan and slice.
    """
    scan = ["cluster", "query", "segment", "step", "tbl"]
    name = F.rtrim("perm_table_name")
    slices = (finished(scans).where(~F.coalesce(name == WORKTABLE, F.lit(False))).groupBy(*scan, "slice")
              .agg(F.sum(epoch_micros("endtime") - epoch_micros("starttime")).alias("time"), F.sum("rows").alias("volume"),
                   F.min(name).alias("tablename")))
    whole = slices.groupBy(*scan).agg(
        F.count(F.lit(1)).alias("n"), F.min("tablename").alias("tablename"), F.max("time").alias("longest"),
        F.avg("time").alias("mean_time"), F.max("volume").alias("largest"), F.avg("volume").alias("mean_volume"))
    volume = F.sum("mean_volume")
    return (whole.where(F.col("n") > 1).groupBy("cluster", "tbl")
            .agg(F.min("tablename").alias("tablename"), F.count(F.lit(1)).alias("scans"),
                 _seconds(F.sum("longest")).alias("scan_s"),
                 _seconds(F.sum("longest") - F.sum("mean_time")).alias("lost_s"),
                 F.when(volume != 0, F.sum("largest") / volume).alias("row_skew")))


def statement_slowdowns(recents: DataFrame) -> DataFrame:
    """Median time of each statement shape by week, next to the week before in which it ran.

    The median is exact. Equal times are counted together and then passed in order, so a shape that runs
    very often needs no list of its times in memory.
    """
    shape = ["cluster", "fingerprint", "week"]
    done = (recents.groupBy(*STATEMENT)
            .agg(F.min("query").alias("text"), F.max("duration").alias("time"),
                 F.max(F.coalesce(F.col("status") == "Done", F.lit(False))).alias("done")).where("done")
            .select("cluster", sql_fingerprint("text").alias("fingerprint"),
                    F.trunc(F.to_date("starttime"), "week").alias("week"), "time"))
    times = done.groupBy(*shape, "time").agg(F.count(F.lit(1)).alias("n"))
    totals = done.groupBy(*shape).agg(F.count(F.lit(1)).alias("statements"))
    upto = F.sum("n").over(Window.partitionBy(*shape).orderBy("time").rowsBetween(Window.unboundedPreceding, 0))
    placed = times.withColumn("upto", upto).join(totals.withColumnRenamed("fingerprint", "f"), [
        times["cluster"] == totals["cluster"], times["fingerprint"].eqNullSafe(F.col("f")), times["week"] == totals["week"]
    ]).select(times["cluster"], "fingerprint", times["week"], "time", "n", "upto", "statements")

    def holds(rank: str):
        return F.expr(f"CASE WHEN upto - n < {rank} AND upto >= {rank} THEN time ELSE 0 END")

    medians = placed.groupBy(*shape, "statements").agg(
        _seconds(F.sum(holds("(statements + 1) div 2") + holds("statements div 2 + 1")) / 2).alias("median_s"))
    weeks = Window.partitionBy("cluster", "fingerprint").orderBy("week")
    return (medians.withColumn("previous_week", F.lag("week").over(weeks))
            .withColumn("previous_median_s", F.lag("median_s").over(weeks))
            .select(*shape, "statements", "median_s", "previous_week", "previous_median_s",
                    F.when(F.col("previous_median_s") != 0, F.col("median_s") / F.col("previous_median_s")).alias("slowdown")))
