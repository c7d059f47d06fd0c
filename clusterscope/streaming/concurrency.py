"""Queue load next to CPU, from two streams that meet in event time.

The queue stream stores its distinct entries by day and counts the polls that a batch touches, so entries
are not read again once their polls are complete, and none is dropped however late it comes. The sample stream
keeps the CPU sum and count of each node and minute, and closes a minute once its watermark is past the
time at which samples may still arrive for the polls that read it. A reader joins both on cluster and
minute, so each poll shows once, with all samples that came in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.functions.columns import minute_of, node_expected, state_is, utc_instant, utc_wall
from clusterscope.sources.telemetry import read_telemetry_stream
from clusterscope.streaming.state import distinct_values, read_slices, write_part, write_slices

#: A poll reads the minute that began four minutes before its own.
READ_LAG_MINUTES = 4
POLL = ["cluster", "snapshot_ts"]


def concurrency_cpu_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                           delay_minutes: int = 10, max_files: int | None = None,
                           available_now: bool = True) -> None:
    """Store queue entries and CPU means from the files in ``source`` under ``target``. Samples count
    if they arrive up to ``delay_minutes`` (event time) after the poll that reads them."""
    queue = read_telemetry_stream(spark, "wlm_states", source, max_files=max_files)
    queue = queue.withColumn("_event", utc_instant("snapshot_ts")).withWatermark(
        "_event", f"{int(delay_minutes)} minutes")

    def store_queue(batch: DataFrame, batch_id: int) -> None:
        entries, day = batch.drop("_event"), F.date_format("snapshot_ts", "yyyy-MM-dd")
        write_slices(entries.distinct().withColumn("slice", day), f"{target}/queue", batch_id)
        kept = read_slices(spark, f"{target}/queue", distinct_values(entries, day), entries.schema, batch_id + 1)
        touched = kept.join(entries.select(*POLL).distinct(), POLL, "left_semi").distinct()
        write_part(touched.groupBy(*POLL).agg(F.count_if(state_is("Running")).alias("running"),
                                              F.count_if(state_is("QueuedWaiting")).alias("queued")),
                   f"{target}/polls", batch_id)

    samples = read_telemetry_stream(spark, "hw_samples", source, max_files=max_files)
    # The poll comes up to five minutes after the start of the minute it reads.
    lateness = f"{int(delay_minutes) + READ_LAG_MINUTES + 2} minutes"
    cpu = (samples.withColumn("_event", utc_instant("ts")).withWatermark("_event", lateness)
           .where((F.col("metric") == "CPUUtilization") & (F.col("unit") == "Percent")
                  & F.col("value").isNotNull()))
    minutes = (cpu.dropDuplicates([*cpu.columns])
               .groupBy("cluster", "node", F.window("_event", "1 minute"))
               .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
               .select("cluster", "node", utc_wall("window.start").alias("minute"), "total", "n"))

    def store_cpu(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, f"{target}/cpu", batch_id)

    started = []
    for name, writer in (("queue", queue.writeStream.foreachBatch(store_queue)),
                         ("cpu", minutes.writeStream.outputMode("update").foreachBatch(store_cpu))):
        writer = writer.option("checkpointLocation", f"{checkpoint}/{name}")
        started.append((writer.trigger(availableNow=True) if available_now
                        else writer.trigger(processingTime="60 seconds")).start())
    if available_now:
        for query in started:
            query.awaitTermination()


def concurrency_cpu_result(spark: SparkSession, polls: DataFrame, target: str) -> DataFrame:
    """Per poll with queue entries: running and queued counts, and the mean CPU over the poll's
    expected nodes in the minute read for it."""
    counts = (spark.read.parquet(f"{target}/polls").groupBy(*POLL)
              .agg(F.max_by(F.struct("running", "queued"), "batch").alias("last")).select(*POLL, "last.*"))
    # Update mode delivers whole values, so the last one of each minute holds.
    cpu = (spark.read.parquet(f"{target}/cpu").groupBy("cluster", "node", "minute")
           .agg(F.max_by(F.col("total") / F.col("n"), "batch").alias("mean")))
    sized = counts.join(polls.dropDuplicates(POLL).select(*POLL, "num_nodes"), POLL)
    read = sized.withColumn("minute", minute_of("snapshot_ts") - F.expr(f"INTERVAL {READ_LAG_MINUTES} MINUTES"))
    means = (read.select(*POLL, "num_nodes", "minute").join(cpu, ["cluster", "minute"])
             .where(node_expected("node", "num_nodes")).groupBy(*POLL)
             .agg(F.avg("mean").alias("mean_cpu"), F.count(F.lit(1)).alias("nodes_reporting")))
    return sized.join(means, POLL, "left").select(
        *POLL, "running", "queued", "mean_cpu",
        F.coalesce("nodes_reporting", F.lit(0).cast("bigint")).alias("nodes_reporting"))
