"""Column expressions shared by the operators. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clusterscope.schemas import HARDWARE_METRICS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
PLACEHOLDER_END = "TIMESTAMP_NTZ '2001-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a zone-less UTC timestamp, independent of the session
    time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col(c))


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970 (floor) of a zone-less UTC timestamp."""
    return F.floor(epoch_micros(c) / F.lit(1_000_000)).cast("bigint")


def local_time(c: str | Column, tz: str) -> Column:
    """Wall time in ``tz`` of a zone-less UTC timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col(c))


def minute_of(c: str | Column) -> Column:
    return F.date_trunc("minute", col(c)).cast("timestamp_ntz")


def hour_of(c: str | Column) -> Column:
    return F.date_trunc("hour", col(c)).cast("timestamp_ntz")


def trunc_div(total: str, count: str) -> Column:
    """Integer mean truncated toward zero, ``total div count`` on named BIGINT columns;
    NULL when the count is 0."""
    return F.expr(f"CASE WHEN `{count}` > 0 THEN `{total}` div `{count}` END")


def state_is(state: str) -> Column:
    return F.trim(F.col("state")) == F.lit(state)


def failed(statement: str) -> Column:
    """True when the poll's read of ``statement`` failed."""
    return F.coalesce(F.array_contains(F.col("failed_statements"), F.lit(statement)), F.lit(False))


def expected_unit() -> Column:
    """Unit each known hardware metric is reported in, looked up by ``metric``."""
    pairs = [F.lit(x) for pair in HARDWARE_METRICS for x in pair]
    return F.create_map(*pairs)[F.col("metric")]


def compute_index(node: str | Column) -> Column:
    """Index ``i`` of a node named exactly ``Compute-<i>``; NULL for any other name."""
    digits = F.regexp_extract(col(node), r"^Compute-(0|[1-9][0-9]{0,8})$", 1)
    return F.when(digits != "", digits.cast("bigint"))


def node_expected(node: str | Column, num_nodes: str | Column) -> Column:
    """A node is expected on a cluster of ``num_nodes`` nodes (leader included) when it is
    the leader or ``Compute-i`` with ``i < num_nodes - 1``."""
    idx = compute_index(node)
    return (col(node) == F.lit("Leader")) | F.coalesce(idx < col(num_nodes) - 1, F.lit(False))


def expected_nodes(num_nodes: str | Column) -> Column:
    """Array of node names a cluster of ``num_nodes`` nodes reports."""
    n = col(num_nodes)
    computes = F.when(
        n > 1, F.transform(F.sequence(F.lit(0).cast("bigint"), n - 2),
                           lambda i: F.concat(F.lit("Compute-"), i.cast("string"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_append(computes, F.lit("Leader"))


def hardware_metric_array() -> Column:
    return F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(u).alias("unit"))
                     for m, u in HARDWARE_METRICS])


def matches_inner_broadcast(c: str | Column) -> Column:
    """Plan node text matches ``%DS_BCAST_INNER%`` with ``_`` as a one-character wildcard."""
    return col(c).like("%DS_BCAST_INNER%")


def utc_instant(c: str | Column) -> Column:
    """Zone-aware instant of a zone-less UTC time, whatever the session time zone; event
    time for watermarks and windows."""
    return F.timestamp_micros(epoch_micros(c))


def utc_wall(c: str | Column) -> Column:
    """Zone-less UTC wall time of an instant, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), F.expr(_EPOCH))
