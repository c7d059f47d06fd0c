"""Ingest raw telemetry exports into clean, partitioned tables.

Each relation is read under its declared schema; a file whose columns or types differ
from the declaration is rejected rather than guessed at. Rows missing a required value
or carrying a timestamp outside 2000-01-01 .. 2100-01-01 go to a quarantine with the
table name, the reason and the row as JSON. Good rows are written once per exact copy,
partitioned by cluster and UTC date, replacing any earlier output of the same run target.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from clusterscope.schemas import EVENT_TIME, REQUIRED_COLUMNS, SCHEMAS, TELEMETRY_TABLES
from clusterscope.sources.telemetry import relation_path

MIN_TS = "TIMESTAMP_NTZ '2000-01-01 00:00:00'"
MAX_TS = "TIMESTAMP_NTZ '2100-01-01 00:00:00'"


class SchemaMismatch(ValueError):
    """An input file does not carry the declared columns and types."""


def check_schema(found: StructType, declared: StructType, relation: str) -> None:
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if sorted(want) != sorted(got):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{relation}: missing or mistyped {missing}, undeclared {extra}")


def bad_row_reason(df: DataFrame, relation: str) -> F.Column:
    """First reason a row is bad, or NULL for a good row."""
    checks = [(F.col(c).isNull(), f"null:{c}") for c in REQUIRED_COLUMNS[relation]]
    for field in SCHEMAS[relation].fields:
        if isinstance(field.dataType, TimestampNTZType):
            c = F.col(field.name)
            checks.append(((c < F.expr(MIN_TS)) | (c > F.expr(MAX_TS)),
                           f"time_range:{field.name}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason


def ingest_relation(spark: SparkSession, relation: str, source: str, target: str) -> tuple:
    path = relation_path(source, relation)
    # The merged schema has every column that any file has; Spark fails where types conflict.
    check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, SCHEMAS[relation], relation)
    df = spark.read.schema(SCHEMAS[relation]).parquet(path)
    tagged = df.withColumn("_reason", bad_row_reason(df, relation))

    quarantine = os.path.join(target, "_quarantine", relation)
    (tagged.where(F.col("_reason").isNotNull())
     .select(F.lit(relation).alias("table"), F.col("_reason").alias("reason"),
             F.to_json(F.struct(*df.columns)).alias("row"))
     .write.mode("overwrite").parquet(quarantine))

    # Rebalancing on the partition columns lets adaptive execution split a hot cluster-day
    # over several tasks and merge small ones, so files stay few and evenly sized.
    clean = os.path.join(target, relation)
    good = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates()
    (good.withColumn("date", F.to_date(EVENT_TIME[relation]))
     .hint("rebalance", "cluster", "date")
     .write.mode("overwrite").partitionBy("cluster", "date").parquet(clean))

    rows_read = df.count()
    rows_bad = spark.read.parquet(quarantine).count()
    rows_written = spark.read.parquet(clean).count()
    return relation, rows_read, rows_bad, rows_read - rows_bad - rows_written, rows_written


def ingest_telemetry(spark: SparkSession, source: str, target: str,
                     relations: Iterable[str] = TELEMETRY_TABLES, parallel: int = 4
                     ) -> DataFrame:
    """Validate, quarantine, deduplicate and write each relation; returns one summary row
    per relation: rows read, bad, dropped as exact copies, and written.

    Relations are submitted from ``parallel`` driver threads, so small relations share
    the cluster instead of queueing behind large ones.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        stats = list(pool.map(lambda r: ingest_relation(spark, r, source, target), relations))
    return spark.createDataFrame(
        stats, "table string, rows_read bigint, rows_bad bigint, rows_repeated bigint, "
               "rows_written bigint")
