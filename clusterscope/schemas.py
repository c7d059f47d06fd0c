"""Declared schemas of the telemetry relations and the hardware metric catalogue.

Every relation carries ``cluster``; snapshot relations also carry ``snapshot_ts``, the
poll time. Timestamps are zone-less UTC wall times (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampNTZType()


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "polls": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("tick", L), ("num_nodes", L),
        ("total_disk_space_mb", L), ("failed_statements", ArrayType(S, True)),
    ),
    "wlm_states": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("xid", L), ("task", L), ("query", L),
        ("service_class", L), ("slot_count", L), ("wlm_start_time", TS), ("state", S),
        ("queue_time", L), ("exec_time", L),
    ),
    "query_steps": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("userid", L), ("query", L), ("seg", L),
        ("step", L), ("maxtime", L), ("avgtime", L), ("rows", L), ("bytes", L),
        ("label", S), ("is_diskbased", S), ("workmem", L), ("num_parts", L),
    ),
    "recents": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("userid", L), ("user_name", S), ("status", S),
        ("starttime", TS), ("duration", L), ("pid", L), ("db_name", S), ("query", S),
    ),
    "catalog": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("kind", S), ("oid", L), ("name", S),
        ("parent_oid", L),
    ),
    "tbl_perm": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("slice", L), ("id", L), ("name", S),
        ("rows", L), ("sorted_rows", L), ("db_id", L),
    ),
    "block_list": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("slice", L), ("col", L), ("tbl", L),
        ("blocknum", L), ("num_values", L),
    ),
    "tbl_info": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("database", S), ("schema", S), ("table", S),
        ("table_id", L), ("encoded", S), ("diststyle", S), ("sortkey1", S), ("size", L),
        ("pct_used", D), ("unsorted", D), ("stats_off", D), ("tbl_rows", L),
        ("skew_sortkey1", D), ("skew_rows", D),
    ),
    "scan_log": _schema(
        ("cluster", S), ("userid", L), ("query", L), ("slice", L), ("segment", L), ("step", L),
        ("starttime", TS), ("endtime", TS), ("rows", L), ("bytes", L), ("tbl", L),
        ("is_rrscan", S), ("perm_table_name", S),
    ),
    "bcast_log": _schema(
        ("cluster", S), ("userid", L), ("query", L), ("slice", L), ("segment", L), ("step", L),
        ("starttime", TS), ("endtime", TS), ("rows", L), ("bytes", L), ("packets", L),
        ("logged_ts", TS),
    ),
    "explain_log": _schema(
        ("cluster", S), ("userid", L), ("query", L), ("nodeid", L), ("parentid", L),
        ("plannode", S), ("logged_ts", TS),
    ),
    "hw_samples": _schema(
        ("cluster", S), ("node", S), ("metric", S), ("unit", S), ("ts", TS), ("value", D),
    ),
    "queue_config": _schema(
        ("cluster", S), ("snapshot_ts", TS), ("service_class", L), ("queue_name", S), ("num_slots", L),
    ),
}

#: Settings that people made, exported beside the telemetry.
SETTINGS_TABLES: tuple[str, ...] = ("queue_config",)
TELEMETRY_TABLES: tuple[str, ...] = tuple(t for t in SCHEMAS if t not in SETTINGS_TABLES)

# Columns that are never NULL in a well-formed export, per relation.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "polls": ("cluster", "num_nodes", "snapshot_ts", "tick", "total_disk_space_mb"),
    "wlm_states": ("cluster", "exec_time", "query", "queue_time", "service_class", "slot_count",
                   "snapshot_ts", "state", "task", "wlm_start_time", "xid"),
    "query_steps": ("avgtime", "bytes", "cluster", "is_diskbased", "label", "maxtime",
                    "num_parts", "query", "rows", "seg", "snapshot_ts", "step", "userid",
                    "workmem"),
    "recents": ("cluster", "db_name", "duration", "pid", "query", "snapshot_ts", "starttime",
                "status", "userid"),
    "catalog": ("cluster", "kind", "name", "oid", "snapshot_ts"),
    "tbl_perm": ("cluster", "db_id", "id", "name", "rows", "slice", "snapshot_ts",
                 "sorted_rows"),
    "block_list": ("blocknum", "cluster", "col", "num_values", "slice", "snapshot_ts", "tbl"),
    "tbl_info": ("cluster", "database", "diststyle", "encoded", "pct_used", "schema", "size",
                 "snapshot_ts", "table", "table_id", "tbl_rows"),
    "scan_log": ("bytes", "cluster", "endtime", "is_rrscan", "perm_table_name", "query", "rows",
                 "segment", "slice", "starttime", "step", "tbl", "userid"),
    "bcast_log": ("bytes", "cluster", "endtime", "logged_ts", "packets", "query", "rows",
                  "segment", "slice", "starttime", "step", "userid"),
    "explain_log": ("cluster", "logged_ts", "nodeid", "plannode", "query", "userid"),
    "hw_samples": ("cluster", "metric", "node", "ts", "unit"),
    "queue_config": ("cluster", "queue_name", "service_class", "snapshot_ts"),
}

# Event-time column that dates each relation's rows (used for date partitioning).
EVENT_TIME: dict[str, str] = {
    "polls": "snapshot_ts", "wlm_states": "snapshot_ts", "query_steps": "snapshot_ts",
    "recents": "snapshot_ts", "catalog": "snapshot_ts", "tbl_perm": "snapshot_ts",
    "block_list": "snapshot_ts", "tbl_info": "snapshot_ts", "scan_log": "starttime",
    "bcast_log": "logged_ts", "explain_log": "logged_ts", "hw_samples": "ts",
    "queue_config": "snapshot_ts",
}

# The ten hardware metrics a warehouse node reports, each with its unit, in the order the
# collector requests them.
HARDWARE_METRICS: tuple[tuple[str, str], ...] = (
    ("CPUUtilization", "Percent"),
    ("NetworkReceiveThroughput", "Bytes/Second"),
    ("NetworkTransmitThroughput", "Bytes/Second"),
    ("PercentageDiskSpaceUsed", "Percent"),
    ("ReadIOPS", "Count/Second"),
    ("ReadLatency", "Seconds"),
    ("ReadThroughput", "Bytes/Second"),
    ("WriteIOPS", "Count/Second"),
    ("WriteLatency", "Seconds"),
    ("WriteThroughput", "Bytes/Second"),
)

# Trailing horizons of the table scan statistics: name -> SQL interval literal.
HORIZONS: tuple[tuple[str, str], ...] = (
    ("m1", "INTERVAL '1' MONTH"),
    ("w1", "INTERVAL '7' DAY"),
    ("d1", "INTERVAL '1' DAY"),
    ("h6", "INTERVAL '6' HOUR"),
    ("h3", "INTERVAL '3' HOUR"),
)
