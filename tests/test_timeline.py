"""Queries active in each minute, and disk use of snapshots without tables, by hand."""

from __future__ import annotations

from datetime import datetime, timedelta
from clusterscope.operators.logs import concurrency_timeline

SUMMARY = "cluster string, first_start timestamp_ntz, last_end timestamp_ntz"


def test_active_queries_by_minute(spark):
    day = datetime(2026, 3, 1)

    def at(hour, minute, second=0, days=0):
        return day + timedelta(days=days, hours=hour, minutes=minute, seconds=second)

    rows = [("a", at(23, 58, 30), at(0, 1, days=1)), ("a", at(23, 59), at(23, 59, 59)),
            ("a", at(0, 5, days=1), None), ("a", at(12, 0), at(11, 0)), ("a", None, None),
            ("b", at(0, 0), at(0, 0, days=400))]
    found = concurrency_timeline(spark.createDataFrame(rows, SUMMARY))
    assert sorted(tuple(r) for r in found.where("cluster = 'a'").collect()) == [
        ("a", at(23, 58), 1), ("a", at(23, 59), 2), ("a", at(0, 0, days=1), 1),
        ("a", at(0, 1, days=1), 1), ("a", at(0, 5, days=1), 1)]
    long = found.where("cluster = 'b'")
    assert long.count() == long.distinct().count() == 400 * 1440 + 1
