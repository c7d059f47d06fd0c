"""Which tables are filled from which, read from the SQL that users ran."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.text import COMMENT, STRING_LITERAL
from clusterscope.plans.storage import job_dir, materialize

PLACE = ["cluster", "database"]
WORD = r"[^\s,;()]+"
TARGET = rf"^\s*+insert\s++into\s++({WORD})"
# The word after "from" is only looked at, as it may be a "join" itself.
SOURCE = rf"(?<![^\s,;()])(?:from|join)(?=\s++({WORD}))"


def table_loads(recents: DataFrame) -> DataFrame:
    """``(cluster, database, table_name, source_name)``: the tables that each INSERT reads directly.

    A table is a word with a dot; names of subqueries have none. Polls report a statement many times, so
    texts are made distinct before they are searched.
    """
    texts = recents.select("cluster", F.rtrim("db_name").alias("database"), F.rtrim("query").alias("text")).distinct()
    bare = F.lower(F.regexp_replace(F.regexp_replace("text", COMMENT, " "), STRING_LITERAL, " "))
    return (texts.withColumn("text", bare)
            .select(*PLACE, F.regexp_extract("text", TARGET, 1).alias("table_name"),
                    F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(SOURCE), F.lit(1)))).alias("source_name"))
            .where(F.col("table_name").contains(".") & F.col("source_name").contains(".")).distinct())


def table_lineage(recents: DataFrame) -> DataFrame:
    """All tables that fill a table, directly or through others, with the fewest loads between them.

    Each pass takes the pairs found last one load further and keeps those not seen before, so it ends after as
    many passes as the longest of these shortest chains has loads, also where tables fill each other in a circle.
    Passes are written to the shared folder, which keeps plans short and survives lost executors.
    """
    folder = job_dir(recents.sparkSession, "lineage")
    pair = [*PLACE, "table_name", "source_name"]
    loads = materialize(table_loads(recents).where("table_name != source_name"), os.path.join(folder, "loads"))
    further = loads.select(*PLACE, F.col("table_name").alias("through"), F.col("source_name").alias("next"))
    latest = loads.withColumn("steps", F.lit(1).cast("bigint"))
    found, steps = latest, 1
    while not latest.isEmpty():
        steps += 1
        reached = (latest.withColumnRenamed("source_name", "through").join(further, [*PLACE, "through"])
                   .where(F.col("next") != F.col("table_name"))
                   .select(*PLACE, "table_name", F.col("next").alias("source_name")).distinct()
                   .join(found, pair, "left_anti").withColumn("steps", F.lit(steps).cast("bigint")))
        latest = materialize(reached, os.path.join(folder, str(steps)))
        found = found.unionByName(latest)
    return found
