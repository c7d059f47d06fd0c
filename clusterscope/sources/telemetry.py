"""Readers for exported warehouse telemetry and live system relations."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clusterscope.schemas import EVENT_TIME, SCHEMAS


def relation_path(base: str, relation: str) -> str:
    """Location of one relation under an export folder (``<base>/<relation>.parquet``)."""
    return os.path.join(base, f"{relation}.parquet")


def read_telemetry(spark: SparkSession, relation: str, path: str, stream: bool = False,
                   fmt: str = "parquet", options: Mapping[str, str] | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """Read one telemetry relation under its declared schema.

    ``stream=True`` returns a streaming DataFrame over the files of the folder ``path``
    (file streams watch folders and need a declared schema); ``file_glob`` restricts the
    files picked up, e.g. ``scan_log*.parquet``.
    """
    schema: StructType = SCHEMAS[relation]
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path)


def read_telemetry_stream(spark: SparkSession, relation: str, folder: str,
                          file_glob: str | None = None, max_files: int | None = None
                          ) -> DataFrame:
    """Streaming read of a relation's files, at most ``max_files`` new files per micro-batch.
    By default these are the files ``<relation>*.parquet`` in ``folder``, or, where the relation
    has a folder of its own there, all files in that."""
    opts = {"maxFilesPerTrigger": str(max_files)} if max_files else None
    own = relation_path(folder, relation)
    if not path_exists(spark, own):
        own = os.path.join(folder, relation)
    if not file_glob and is_folder(spark, own):
        return read_telemetry(spark, relation, own, stream=True, options=opts)
    return read_telemetry(spark, relation, folder, stream=True, options=opts,
                          file_glob=file_glob or f"{relation}*.parquet")


def log_files(spark: SparkSession, relation: str, base: str) -> DataFrame:
    """Streaming read of a relation's files in an export folder, whether the relation is one file, a
    folder of files, or a folder that ``sources.ingest`` wrote."""
    path = relation_path(base, relation)
    if not path_exists(spark, path):
        return read_telemetry(spark, relation, os.path.join(base, relation), stream=True)
    if is_folder(spark, path):
        return read_telemetry(spark, relation, path, stream=True)
    return read_telemetry(spark, relation, base, stream=True, file_glob=f"{relation}.parquet")


def exact_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are exact copies of another row.

    The whole row is the key. A map-side partial aggregate collapses copies before the
    shuffle, so even a large group of copies does not reach one task whole.
    """
    return df.dropDuplicates()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class Telemetry:
    """Lazily opened telemetry relations of one folder.

    ``layout="export"`` reads raw exports (``<base>/<relation>.parquet``);
    ``tables.clean(r)`` then drops exact copies. ``layout="clean"`` reads the output of
    ``sources.ingest`` (``<base>/<relation>/cluster=../date=..``), which is already free of
    copies, so ``clean`` costs nothing and the whole-row shuffle happens once at ingest
    instead of in every job. ``layout="auto"`` picks per relation: the export file when it
    exists, else the ingested folder.
    """

    def __init__(self, spark: SparkSession, base: str, layout: str = "auto"):
        if layout not in ("auto", "export", "clean"):
            raise ValueError(f"unknown layout {layout!r}")
        self.spark = spark
        self.base = base
        self.layout = layout
        self._raw: dict[str, DataFrame] = {}

    def _layout(self, relation: str) -> str:
        if self.layout != "auto":
            return self.layout
        return "export" if path_exists(self.spark, relation_path(self.base, relation)) \
            else "clean"

    def __getitem__(self, relation: str) -> DataFrame:
        if relation not in self._raw:
            if self._layout(relation) == "export":
                df = read_telemetry(self.spark, relation, relation_path(self.base, relation))
            else:
                schema = StructType(SCHEMAS[relation].fields + [StructField("date", DateType())])
                df = (self.spark.read.schema(schema).parquet(os.path.join(self.base, relation))
                      .select(*SCHEMAS[relation].fieldNames()))
            self._raw[relation] = df
        return self._raw[relation]

    def is_clean(self, relation: str) -> bool:
        """Whether the stored relation is free of exact copies."""
        return self._layout(relation) == "clean"

    def clean(self, relation: str, hashed: str | None = None) -> DataFrame:
        """The relation without exact copies. A long text that only tells rows apart can be ``hashed``,
        so rows stay small while copies are sought."""
        df = self[relation]
        if hashed:
            df = df.withColumn(hashed, F.xxhash64(hashed))
        return df if self._layout(relation) == "clean" else exact_rows(df)

    def between(self, relation: str, lo=None, hi=None, clean: bool = True) -> DataFrame:
        """Rows whose event time lies in ``[lo, hi]`` (either bound may be None).

        On ingested tables the bounds also select ``date`` partitions, so only the days in
        range are listed and read; on exports they reach the Parquet row-group statistics.
        """
        column = EVENT_TIME[relation]
        cond = F.lit(True)
        day_cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= F.lit(lo).cast("timestamp_ntz"))
            day_cond = day_cond & (F.col("date") >= F.to_date(F.lit(lo).cast("timestamp_ntz")))
        if hi is not None:
            cond = cond & (F.col(column) <= F.lit(hi).cast("timestamp_ntz"))
            day_cond = day_cond & (F.col("date") <= F.to_date(F.lit(hi).cast("timestamp_ntz")))
        if self._layout(relation) == "clean":
            schema = StructType(SCHEMAS[relation].fields + [StructField("date", DateType())])
            df = (self.spark.read.schema(schema).parquet(os.path.join(self.base, relation))
                  .where(day_cond & cond).select(*SCHEMAS[relation].fieldNames()))
            return df
        df = self[relation].where(cond)
        return exact_rows(df) if clean else df


def read_system_table(spark: SparkSession, relation: str, cluster: str, snapshot_ts,
                      url: str | None = None, properties: Mapping[str, str] | None = None,
                      fmt: str = "jdbc", path: str | None = None,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None
                      ) -> DataFrame:
    """Read one warehouse system relation and stamp every row with ``K``.

    ``fmt='jdbc'`` reads ``relation`` over a database connection at ``url``; log relations
    can be split by ``partition_column`` into ``num_partitions`` parallel range reads.
    Any other ``fmt`` reads an exported copy of the relation at ``path``. The poll key
    columns ``cluster`` and ``snapshot_ts`` replace any columns of the same name.
    """
    if fmt == "jdbc":
        if url is None:
            raise ValueError("a JDBC read needs a url")
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", relation)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound))
                      .option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions or 1)))
        df = reader.load()
    else:
        if path is None:
            raise ValueError("a file read needs a path")
        df = spark.read.format(fmt).options(**(properties or {})).load(path)
    body = [c for c in df.columns if c not in ("cluster", "snapshot_ts")]
    return df.select(
        F.lit(cluster).alias("cluster"),
        F.lit(snapshot_ts).cast("timestamp_ntz").alias("snapshot_ts"),
        *body,
    )
