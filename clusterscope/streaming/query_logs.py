"""Log rows of queries, read once from the logs and kept by ranges of query ids.

A poll's profile needs all that was logged for its queries up to the poll, however long ago. Reading the
logs anew for each batch would cost more with every day. Instead, each log file is read once, when it has
appeared, and its rows are stored with the few columns that profiles use. Query ids of a cluster rise
with time, so the queries of a batch of polls lie in few ranges, and only those are opened. Polls that come
late find the rows of their time as well.

Log files must be added, not rewritten: a file that was read once is not read again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clusterscope.functions.columns import matches_inner_broadcast
from clusterscope.schemas import EVENT_TIME, SCHEMAS
from clusterscope.sources.telemetry import log_files

QUERIES_A_SLICE = 10_000
#: Columns kept of each log beside cluster and query.
KEPT = {"bcast_log": ("logged_ts", "rows"), "explain_log": ("logged_ts", "nodeid", "plannode"),
        "scan_log": ("starttime", "endtime", "perm_table_name", "is_rrscan", "rows")}


def _slice():
    return F.floor(F.col("query") / QUERIES_A_SLICE).cast("string")
