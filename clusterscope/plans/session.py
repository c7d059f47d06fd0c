"""Spark session settings the jobs are designed for.

* Session time zone UTC: telemetry times are zone-less UTC, and streams cast them to
  zone-aware time for watermarks.
* Adaptive execution: joins become broadcasts only when a side's runtime size is below
  the threshold, skewed join partitions are split, and small shuffle partitions are
  coalesced, so one setting of ``spark.sql.shuffle.partitions`` serves small and large
  inputs. Set it to about the largest shuffle's bytes divided by the advisory partition
  size (for 100 TB of scan log, on the order of 400,000 at 256 MB), and let adaptive
  execution merge partitions down for the smaller stages.
* ``maxPartitionBytes`` keeps scan tasks at a size an executor core handles in memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def build_session(app: str = "clusterscope", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, master: str | None = None,
                  extra: Mapping[str, str] | None = None) -> SparkSession:
    """A session with the settings above. ``checkpoint_dir`` must be a shared folder on a
    cluster; jobs keep their outputs and stream state under it when given no target."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
