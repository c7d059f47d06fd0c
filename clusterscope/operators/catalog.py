"""Catalog lookups: user names as of a poll, and the latest user export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.asof import asof_latest


def user_rows(catalog: DataFrame) -> DataFrame:
    """``(cluster, export_ts, userid, username)`` of every user export."""
    return catalog.where(F.col("kind") == "user").select(
        "cluster", F.col("snapshot_ts").alias("export_ts"),
        F.col("oid").alias("userid"), F.col("name").alias("username"))


def name_users_at_polls(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``username`` to rows keyed by ``(cluster, snapshot_ts, userid)``: the name in
    the cluster's latest user export at or before the poll, NULL when absent.

    The export time is looked up once per distinct poll, then names join on the exact
    ``(cluster, export_ts, userid)`` key, so no poll is crossed with a whole export.
    """
    users = user_rows(catalog)
    exports = users.select("cluster", "export_ts")
    asof = asof_latest(rows.select("cluster", "snapshot_ts"), exports, ["cluster"],
                       "snapshot_ts", "export_ts", "export_ts")
    return (rows.join(asof, ["cluster", "snapshot_ts"], "left")
            .join(users, ["cluster", "export_ts", "userid"], "left")
            .drop("export_ts"))


def latest_users(catalog: DataFrame) -> DataFrame:
    """User names of each cluster's latest user export: ``(cluster, userid, username)``."""
    users = user_rows(catalog)
    newest = (users.groupBy("cluster").agg(F.max("export_ts").alias("export_ts")))
    return users.join(newest, ["cluster", "export_ts"]).select("cluster", "userid", "username")
