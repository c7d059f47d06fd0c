"""Ready-to-run jobs: each reads the telemetry export folder ``base`` and returns the
result DataFrame of one analysis. They wire sources to operators; all logic lives in the
operator modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.functions.columns import failed
from clusterscope.operators import affinity as af
from clusterscope.operators import chargeback as cb
from clusterscope.operators import clustering as cl
from clusterscope.operators import costs as co
from clusterscope.operators import disk as dk
from clusterscope.operators import feed as fd
from clusterscope.operators import hardware as hw
from clusterscope.operators import history as hs
from clusterscope.operators import incidents as inc
from clusterscope.operators import lineage as ln
from clusterscope.operators import logs as lg
from clusterscope.operators import metrics as mt
from clusterscope.operators import query_profiles as qp
from clusterscope.operators import queues as qu
from clusterscope.operators import slowness as sl
from clusterscope.operators import tables as tb
from clusterscope.operators import workload as wl
from clusterscope.plans import history_merge as hm
from clusterscope.plans import poll_cycle as pc
from clusterscope.plans.storage import job_dir, materialize
from clusterscope.sinks.export import write_datapoints, write_gauges, write_history
from clusterscope.sources import ingest as ig
from clusterscope.sources.telemetry import Telemetry
from clusterscope.streaming import concurrency as cc
from clusterscope.streaming import state as vs
from clusterscope.streaming import streams as st

PREFIX = "redshift"


def wlm_queue_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return wl.wlm_queue_stats(t.clean("wlm_states"))


def running_queries(spark: SparkSession, base: str) -> DataFrame:
    return wl.running_queries(Telemetry(spark, base)["recents"])


def query_profile(spark: SparkSession, base: str, tz: str = qp.DEFAULT_TZ) -> DataFrame:
    t = Telemetry(spark, base)
    return qp.query_profile(t.clean("wlm_states"), t.clean("query_steps"), t.clean("catalog"),
                            t.clean("bcast_log"), t["explain_log"], tz)


def query_resource_series(spark: SparkSession, base: str, prefix: str = PREFIX) -> DataFrame:
    return qp.query_resource_series(query_profile(spark, base), prefix)


def query_scan_profile(spark: SparkSession, base: str, tz: str = qp.DEFAULT_TZ) -> DataFrame:
    t = Telemetry(spark, base)
    return qp.query_scan_profile(t.clean("wlm_states"), t.clean("scan_log"), tz)


def table_scan_stats(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return tb.table_scan_stats(t["tbl_info"], t.clean("scan_log"))


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return tb.table_profile(t.clean("tbl_info"), t.clean("scan_log"))


def rank_table_usage(spark: SparkSession, base: str, horizon: str = "d1", k: int = 10
                     ) -> DataFrame:
    return tb.rank_table_usage(table_profile(spark, base), horizon, k)


def unused_tables(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    t = Telemetry(spark, base)
    return tb.unused_tables(t.clean("tbl_info"), t["scan_log"], days)


def table_maintenance_candidates(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return tb.table_maintenance_candidates(t.clean("tbl_info"))


def schema_disk_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return dk.schema_disk_usage(t["tbl_perm"], t.clean("block_list"), t["catalog"])


def table_growth(spark: SparkSession, base: str) -> DataFrame:
    return dk.table_growth(Telemetry(spark, base).clean("block_list"))


def orphan_blocks(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return dk.orphan_blocks(t.clean("block_list"), t["tbl_perm"])


def disk_full_forecast(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return dk.disk_full_forecast(t.clean("block_list"), t["polls"])


def expected_hardware_series(spark: SparkSession, base: str) -> DataFrame:
    return hw.expected_hardware_series(Telemetry(spark, base)["polls"])


def hardware_minute_avg(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return hw.hardware_minute_avg(t.clean("hw_samples"), t["polls"])


def hardware_gauge_export(spark: SparkSession, base: str, prefix: str = PREFIX,
                          target: str | None = None) -> DataFrame:
    """Hardware gauges of every poll, also written as gauge lines, with the expected series that
    had no data beside them."""
    t = Telemetry(spark, base)
    out = _target(spark, target, "hardware_gauges")
    at_poll = materialize(hw.hardware_at_poll(t.clean("hw_samples"), t["polls"]), f"{out}/at_poll")
    gauges = hw.hardware_gauges(at_poll, prefix)
    write_gauges(gauges, f"{out}/gauges")
    hw.missing_hardware_series(t["polls"], at_poll).write.mode("overwrite").parquet(f"{out}/missing")
    return gauges


def missing_hardware_series(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return hw.missing_hardware_series(
        t["polls"], hw.hardware_at_poll(t.clean("hw_samples"), t["polls"]))


def hardware_hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return hw.hardware_hourly_rollup(Telemetry(spark, base).clean("hw_samples"))


def node_cpu_imbalance(spark: SparkSession, base: str) -> DataFrame:
    return hw.node_cpu_imbalance(hardware_minute_avg(spark, base))


def hardware_metric_outliers(spark: SparkSession, base: str, z: float = 4.0) -> DataFrame:
    return hw.hardware_metric_outliers(hardware_minute_avg(spark, base), z)


def cpu_vs_concurrency(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    at_poll = hw.hardware_at_poll(t.clean("hw_samples"), t["polls"])
    return hw.cpu_vs_concurrency(t["polls"], t.clean("wlm_states"), at_poll)


def stray_samples(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return hw.stray_samples(t.clean("hw_samples"), t["polls"])


def sql_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    return lg.sql_fingerprints(Telemetry(spark, base)["recents"])


def statement_type_mix(spark: SparkSession, base: str) -> DataFrame:
    return lg.statement_type_mix(Telemetry(spark, base)["recents"])


def plan_operator_mix(spark: SparkSession, base: str) -> DataFrame:
    return lg.plan_operator_mix(Telemetry(spark, base).clean("explain_log"))


def broadcast_heavy_queries(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    t = Telemetry(spark, base)
    return lg.broadcast_heavy_queries(t.clean("bcast_log"), t.clean("explain_log"), k)


def query_scan_summary(spark: SparkSession, base: str) -> DataFrame:
    return lg.query_scan_summary(Telemetry(spark, base).clean("scan_log"))


def concurrency_timeline(spark: SparkSession, base: str) -> DataFrame:
    return lg.concurrency_timeline(query_scan_summary(spark, base))


def distinct_active_users(spark: SparkSession, base: str) -> DataFrame:
    return lg.distinct_active_users(Telemetry(spark, base)["scan_log"])


def user_workload_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return lg.user_workload_summary(t.clean("scan_log"), t["catalog"])


def deleted_user_activity(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return lg.deleted_user_activity(t.clean("scan_log"), t["explain_log"], t["catalog"])


def disk_spill_queries(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return lg.disk_spill_queries(t.clean("query_steps"), t["catalog"])


def query_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    return lg.query_lifetimes(Telemetry(spark, base)["wlm_states"])


def queue_wait_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return lg.queue_wait_percentiles(Telemetry(spark, base)["wlm_states"])


def poll_coverage(spark: SparkSession, base: str) -> DataFrame:
    return lg.poll_coverage(Telemetry(spark, base)["polls"])


def collector_runs(spark: SparkSession, base: str) -> DataFrame:
    return lg.collector_runs(Telemetry(spark, base)["polls"])


def cluster_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Telemetry(spark, base)
    return lg.cluster_daily_summary(t["polls"], t.clean("wlm_states"), t.clean("scan_log"),
                                    t.clean("hw_samples"), t.clean("block_list"))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return lg.user_sessions(Telemetry(spark, base)["recents"])


def heavy_hitter_tables(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return lg.heavy_hitter_tables(Telemetry(spark, base).clean("scan_log"), k)


# ---------------------------------------------------------------------------------------
# Exports and history tables. Jobs with a ``target`` write there; without one they write
# to a new folder under the session's shared checkpoint folder.


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target if target is not None else job_dir(spark, name)


def workload_gauge_export(spark: SparkSession, base: str, prefix: str = PREFIX,
                          target: str | None = None) -> DataFrame:
    """Session and queue gauges of every poll with zero defaults for empty metrics,
    written as one gauge line per row under ``target/gauges``."""
    t = Telemetry(spark, base)
    rows = mt.workload_metric_rows(t["polls"], t.clean("recents", hashed="query"), t.clean("wlm_states"))
    out = _target(spark, target, "workload_gauges")
    gauges = materialize(mt.to_gauges(rows, prefix), f"{out}/table")
    write_gauges(gauges, f"{out}/gauges")
    return gauges


def _feed_relations(t: Telemetry) -> dict[str, DataFrame]:
    return {r: t[r] if r in fd.BY_KEY else t.clean(r) for r in fd.RELATIONS}


def disk_gauge_export(spark: SparkSession, base: str, prefix: str = PREFIX,
                      target: str | None = None) -> DataFrame:
    """Schema disk use at every storage snapshot, written as gauge lines and as tagged
    JSON datapoints."""
    out = _target(spark, target, "disk_gauges")
    table = materialize(fd.disk_usage_rows(_feed_relations(Telemetry(spark, base)), prefix), f"{out}/table")
    write_gauges(table.select("cluster", "snapshot_ts", "name", F.col("pct").alias("value")),
                 f"{out}/gauges")
    write_datapoints(fd.disk_datapoints(table, prefix), f"{out}/datapoints")
    return table


def _profiles(t: Telemetry, until=None) -> DataFrame:
    wlm, steps = t.clean("wlm_states"), t.clean("query_steps")
    catalog, bcast, plan = t["catalog"], t.clean("bcast_log"), t["explain_log"]
    if until is not None:
        wlm = hs.restrict_to_time(wlm, "snapshot_ts", until)
        steps = hs.restrict_to_time(steps, "snapshot_ts", until)
        catalog = hs.restrict_to_time(catalog, "snapshot_ts", until)
        bcast = hs.restrict_to_time(bcast, "logged_ts", until)
        plan = hs.restrict_to_time(plan, "logged_ts", until)
    return qp.query_profile(wlm, steps, catalog, bcast, plan)


def _stored(spark: SparkSession, history: DataFrame, root: str, columns) -> DataFrame:
    """Write a new version beside the old ones, so a job that dies midway leaves the last one whole."""
    path = vs.version_path(root, vs.next_version(spark, root))
    write_history(history, path)
    # With the schema given, a cluster named 007 doesn't turn into the number 7.
    return spark.read.schema(history.schema).parquet(path).select(*columns)


def query_history_refresh(spark: SparkSession, base: str, target: str | None = None,
                          until=None) -> DataFrame:
    """Fold every poll's filled query profile into one row per query, mark queries no
    longer seen as Done and store the table, each run as a new version. To keep queries that later
    exports no longer hold, use ``history_merge``."""
    t = Telemetry(spark, base)
    history = hs.mark_done(hs.query_history(qp.fill_query_profile(_profiles(t, until))))
    out = _target(spark, target, "query_history")
    return _stored(spark, history, out, hs.QUERY_HISTORY_COLUMNS)


def query_history_as_of(spark: SparkSession, base: str,
                        until: str = "2026-03-20 00:00:00") -> DataFrame:
    """The query history as it stood at ``until``: only polls and log rows up to then."""
    t = Telemetry(spark, base)
    history = hs.mark_done(hs.query_history(qp.fill_query_profile(_profiles(t, until))))
    return history.select(*hs.QUERY_HISTORY_COLUMNS)


def mark_done(spark: SparkSession, base: str, use_polls: bool = True) -> DataFrame:
    """Close history rows of queries the newest poll no longer shows; with ``use_polls``
    the cluster's latest poll counts, so empty polls close queries too."""
    t = Telemetry(spark, base)
    history = hs.query_history(qp.fill_query_profile(_profiles(t)))
    done = hs.mark_done(history, t["polls"] if use_polls else None)
    return done.select("cluster", "query_id", "state", "last_modified_on")


def table_history_refresh(spark: SparkSession, base: str, target: str | None = None,
                          keep: str = "last") -> DataFrame:
    """Fold every table-statistics poll's profile, NULLs filled with the sentinel, into one row per
    schema and table, and merge it into the table stored at ``target``. Keys are never deleted:
    those that this export no longer holds stay. Each run writes a new version."""
    t = Telemetry(spark, base)
    profiles = tb.fill_table_profile(tb.table_profile(t.clean("tbl_info"), t.clean("scan_log")))
    history = hs.table_history(profiles, keep)
    out = _target(spark, target, "table_history")
    stored = vs.committed_versions(spark, out)
    if stored:
        history = hs.merge_table_history(vs.read_latest(spark, out), history)
    vs.write_version(history, out, vs.next_version(spark, out))
    return vs.read_latest(spark, out)


def scan_history_refresh(spark: SparkSession, base: str, target: str | None = None,
                         mode: str = "upsert") -> DataFrame:
    """Fold every poll's scan profile of running queries into one row per query, table
    and queue and store it, each run as a new version."""
    t = Telemetry(spark, base)
    profiles = qp.query_scan_profile(t.clean("wlm_states"), t.clean("scan_log"))
    history = hs.scan_history(profiles, mode)
    out = _target(spark, target, "scan_history")
    return _stored(spark, history, out, hs.SCAN_HISTORY_COLUMNS)


def history_merge(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the daily exports at ``base`` into lasting query, table and scan histories, and report what each
    changed. Exports merged before are left out; ``plans.history_merge.stored_history`` reads the histories."""
    return hm.merge_pending(spark, base, _target(spark, target, "history_merge"))


def sample_by_cadence(spark: SparkSession, base: str, relation: str = "tbl_info",
                      period: int = 1000) -> DataFrame:
    t = Telemetry(spark, base)
    return hs.sample_by_cadence(t[relation], t["polls"], period)


def carry_forward(spark: SparkSession, base: str, relation: str = "wlm_states") -> DataFrame:
    t = Telemetry(spark, base)
    return hs.carry_forward(t[relation], t["polls"], statement=relation)


def metric_feed(spark: SparkSession, base: str, prefix: str = PREFIX) -> DataFrame:
    """Every metric family of every poll in one long table labelled with its sinks."""
    relations = _feed_relations(Telemetry(spark, base))
    return fd.all_metrics(relations, fd.disk_usage_rows(relations, prefix), prefix)


def workload_groups(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Queries partitioned into ``k`` workload groups by scan volume, duration, breadth."""
    return cl.workload_groups(query_scan_summary(spark, base), k)


def ingest_telemetry(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Validate and clean all twelve relations of the export at ``base`` into ``target``."""
    return ig.ingest_telemetry(spark, base, _target(spark, target, "ingest"))


# ---------------------------------------------------------------------------------------
# Streams. Each runs over the files in ``base`` until they are consumed (availableNow),
# keeping progress in a checkpoint, and returns the stored result.


def metrics_stream(spark: SparkSession, base: str, prefix: str = PREFIX,
                   target: str | None = None) -> DataFrame:
    out = _target(spark, target, "metrics_stream")
    st.metrics_stream(spark, base, base, f"{out}/sink", f"{out}/checkpoint", prefix)
    return st.metrics_stream_result(spark, f"{out}/sink")


def metric_feed_stream(spark: SparkSession, base: str, prefix: str = PREFIX,
                       target: str | None = None) -> DataFrame:
    out = _target(spark, target, "metric_feed_stream")
    st.metric_feed_stream(spark, base, base, f"{out}/sink", f"{out}/checkpoint", prefix)
    return st.metrics_stream_result(spark, f"{out}/sink")


def history_stream(spark: SparkSession, base: str, kind: str = "query",
                   target: str | None = None) -> DataFrame:
    out = _target(spark, target, f"history_stream_{kind}")
    st.history_stream(spark, base, base, f"{out}/sink", f"{out}/checkpoint", kind)
    return st.history_stream_result(spark, f"{out}/sink", kind)


def hardware_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    out = _target(spark, target, "hardware_stream")
    st.hardware_stream(spark, base, Telemetry(spark, base)["polls"], f"{out}/sink",
                       f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/sink")


def cpu_sliding_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    out = _target(spark, target, "cpu_sliding_stream")
    st.cpu_sliding_stream(spark, base, f"{out}/sink", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/sink")


def long_query_alerts(spark: SparkSession, base: str, limit_us: int = 1_800_000_000,
                      target: str | None = None) -> DataFrame:
    out = _target(spark, target, "long_query_alerts")
    st.long_query_alerts(spark, base, f"{out}/sink", f"{out}/checkpoint", limit_us)
    return st.long_query_alerts_result(spark, f"{out}/sink")


def scan_hourly_stream(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    out = _target(spark, target, "scan_hourly_stream")
    st.scan_hourly_stream(spark, base, f"{out}/sink", f"{out}/checkpoint")
    return st.scan_hourly_result(spark, f"{out}/sink")


def poll_cycle(spark: SparkSession, base: str, prefix: str = PREFIX,
               target: str | None = None) -> DataFrame:
    """Every collection path for all polls of the export; one row per output written."""
    return pc.run_poll_cycle(spark, base, _target(spark, target, "poll_cycle"), prefix)


def concurrency_cpu_stream(spark: SparkSession, base: str,
                           target: str | None = None) -> DataFrame:
    out = _target(spark, target, "concurrency_cpu_stream")
    cc.concurrency_cpu_stream(spark, base, f"{out}/sink", f"{out}/checkpoint")
    return cc.concurrency_cpu_result(spark, Telemetry(spark, base)["polls"], f"{out}/sink")


def running_queries_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Running statements per poll and right-trimmed user name."""
    return wl.running_queries_by_user(Telemetry(spark, base).clean("recents"))


def query_step_usage(spark: SparkSession, base: str) -> DataFrame:
    """Working memory (GB) and disk-based steps per poll, query and user name."""
    t = Telemetry(spark, base)
    return qp.query_step_usage(t.clean("query_steps"), t["catalog"])


def table_disk_usage(spark: SparkSession, base: str) -> DataFrame:
    """Disk megabytes per storage snapshot and table id."""
    return dk.table_disk_usage(Telemetry(spark, base).clean("block_list"))


def table_health(spark: SparkSession, base: str) -> DataFrame:
    """Health figures of every table at each table-statistics poll."""
    return tb.table_health(Telemetry(spark, base).clean("tbl_info"))


def spill_pressure_by_queue(spark: SparkSession, base: str) -> DataFrame:
    """Share of running queries that spilled to disk, and their memory peaks, per queue
    and day."""
    t = Telemetry(spark, base)
    return lg.spill_pressure_by_queue(t.clean("wlm_states"), t.clean("query_steps"))


def table_usage_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily scans per table name against the same weekday a week earlier."""
    return tb.table_usage_trend(Telemetry(spark, base).clean("scan_log"))


def plan_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    """Rows the planner expected from each table scan next to the rows scanned."""
    t = Telemetry(spark, base)
    return co.plan_vs_actual(t.clean("explain_log"), t.clean("scan_log"))


def resize_effect(spark: SparkSession, base: str) -> DataFrame:
    """Query time, queue wait and CPU load between changes of a cluster's node count."""
    t = Telemetry(spark, base)
    return co.resize_effect(t["polls"], t["wlm_states"], t.clean("hw_samples"))


def statement_costs(spark: SparkSession, base: str) -> DataFrame:
    """Execution and queue time, rows scanned and spills per statement shape."""
    t = Telemetry(spark, base)
    return co.statement_costs(t["recents"], t["wlm_states"], t["query_steps"], t.clean("scan_log"))


def table_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Tables that the same queries scan together, to choose matching distribution keys."""
    return af.table_affinity(Telemetry(spark, base)["scan_log"])


def queue_blockers(spark: SparkSession, base: str) -> DataFrame:
    """Queries that held up others, by their share of each queue's waiting."""
    t = Telemetry(spark, base)
    return qu.queue_blockers(t.clean("wlm_states"), t["query_steps"], t["catalog"])


def queue_saturation(spark: SparkSession, base: str) -> DataFrame:
    """Slots in use and queries waiting per poll and queue, next to the configured slots."""
    t = Telemetry(spark, base)
    return qu.queue_saturation(t["polls"], t.clean("wlm_states"), t["queue_config"])


def metric_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of polls during which CPU, disk use or a queue stayed above its limit."""
    t = Telemetry(spark, base)
    read = t["polls"].where(~failed("wlm_states")).select("cluster", "snapshot_ts")
    wlm = t.clean("wlm_states").join(read, ["cluster", "snapshot_ts"], "left_semi")
    return inc.metric_incidents(t["polls"], inc.gauge_values(wlm, hw.hardware_at_poll(t.clean("hw_samples"), t["polls"])))


def cpu_incident_suspects(spark: SparkSession, base: str) -> DataFrame:
    """The queries that scanned most during each stretch of high CPU load, with their users."""
    t = Telemetry(spark, base)
    cpu = hw.hardware_at_poll(t.clean("hw_samples"), t["polls"]).where("metric = 'CPUUtilization'")
    incidents = inc.metric_incidents(t["polls"], inc.hardware_values(cpu))
    return inc.incident_suspects(incidents, t.clean("scan_log"), t["catalog"])


def query_time_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Where each query's time went: waiting, scans, broadcasts or other work."""
    t = Telemetry(spark, base)
    return sl.query_time_breakdown(t["scan_log"], t["bcast_log"], t["wlm_states"])


def slice_skew(spark: SparkSession, base: str) -> DataFrame:
    """Tables whose scans wait for one slow or overfull slice."""
    return sl.slice_skew(Telemetry(spark, base).clean("scan_log"))


def statement_slowdowns(spark: SparkSession, base: str) -> DataFrame:
    """Median time of each statement shape by week, against the last week in which it ran."""
    return sl.statement_slowdowns(Telemetry(spark, base)["recents"])


def table_lineage(spark: SparkSession, base: str) -> DataFrame:
    """The tables that each table is filled from, directly or through others."""
    return ln.table_lineage(Telemetry(spark, base)["recents"])


def cluster_chargeback(spark: SparkSession, base: str) -> DataFrame:
    """Node hours by cluster, month and user, idle time apart."""
    t = Telemetry(spark, base)
    return cb.cluster_chargeback(t["polls"], t.clean("wlm_states"), t["query_steps"], t["catalog"])
