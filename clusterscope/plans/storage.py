"""Where jobs keep intermediate and output data.

On a cluster, work folders live under the shared folder named by the session's
``spark.checkpoint.dir``; a machine-local folder would vanish with its executor. Only a
local session without that setting gets a fresh temporary folder of its own; any other
session without it is an error.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master or ""):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                             "executors share")
        root = tempfile.mkdtemp(prefix="clusterscope-")
        sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job under the shared root."""
    folder = os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _made.add(folder)
    return folder


def discard(spark: SparkSession, folder: str, name: str) -> None:
    """Remove the intermediate table ``name`` of a folder that ``job_dir`` made in this process, once
    nothing reads it any more. Any other folder is refused."""
    if folder not in _made or os.path.basename(name) != name or name in ("", ".", ".."):
        raise ValueError(f"{folder}/{name} was not made by this run")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table, cutting the lineage so
    that several sinks read the result instead of recomputing it. Nothing needs the shuffle files of the
    write after that, so they go at once and long jobs don't fill the executors' disks."""
    conf = df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES, "false")
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)
