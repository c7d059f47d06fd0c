"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces links by links to the smallest neighbour, so the number of steps grows with
the logarithm of the longest path, and no step gathers a node's neighbours in one place: it
takes their minimum with a partial aggregate and joins it back. Every step is written to the
shared folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.plans.storage import job_dir, materialize


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(node, other, smallest): each pair with the smallest node next to or at ``node``."""
    least = (pairs.groupBy("node").agg(F.min("other").alias("smallest"))
             .select("node", F.least("node", "smallest").alias("smallest")))
    return pairs.join(least, "node")


def connected_components(links: DataFrame, max_steps: int = 60) -> DataFrame:
    """(node, component) of every node in ``links`` (node, other); the component is its
    smallest node. Links to NULL or to the node itself say nothing and are left out. Raises
    an error if the links don't settle within ``max_steps``."""
    spark = links.sparkSession
    folder = job_dir(spark, "components")
    links = (links.where(F.col("node") != F.col("other"))
             .select(F.greatest("node", "other").alias("node"),
                     F.least("node", "other").alias("other")).distinct())
    links = materialize(links, os.path.join(folder, "0"))
    before = None
    for step in range(1, max_steps + 1):
        both = links.union(links.select("other", "node"))
        large = (_to_smallest(both).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("smallest").alias("other")))
        star = _to_smallest(large.distinct())
        small = (star.select("node", F.col("smallest").alias("other"))
                 .union(star.select("other", "smallest"))
                 .where(F.col("node") != F.col("other")).distinct())
        links = materialize(small, os.path.join(folder, str(step)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
                          ).first()
        if state == before:
            roots = links.select(F.col("other").alias("node")).distinct()
            return (links.select("node", F.col("other").alias("component"))
                    .union(roots.select("node", F.col("node").alias("component"))))
        before = state
    raise RuntimeError(f"links did not settle within {max_steps} steps")
