"""Workload groups: k-means over per-query scan features, run to a stable fixed point.

Each Lloyd iteration is one distributed pass (assign every query to its nearest
centroid with built-in expressions, then average per group); only the ``k`` centroids
travel to the driver between passes. The loop stops when the centroids reproduce
themselves exactly, so every query sits in the group with the nearest centroid (ties to
the smaller group id) and every centroid is the mean of its members.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.columns import epoch_micros

FEATURES = ("f1", "f2", "f3")


def workload_features(summary: DataFrame) -> DataFrame:
    """Standardised features per query from its scan summary: log rows read, log
    duration in seconds (0 without a finished scan; negative spans count as 0) and tables
    touched, each centred and scaled by the population standard deviation over all
    queries (a zero deviation gives 0)."""
    secs = F.when(F.col("last_end").isNotNull(),
                  F.greatest((epoch_micros("last_end") - epoch_micros("first_start")) / 1e6,
                             F.lit(0.0))).otherwise(F.lit(0.0))
    raw = summary.select("cluster", "query",
                         F.log10(1 + F.col("rows_scanned").cast("double")).alias("f1"),
                         F.log10(1 + secs).alias("f2"), F.col("tables").cast("double").alias("f3"))
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    stats = raw.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                    *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).first()
    cols = []
    for f in FEATURES:
        mean, sd = stats[f"m_{f}"] or 0.0, stats[f"s_{f}"] or 0.0
        cols.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f) if sd > 0
                    else F.lit(0.0).alias(f))
    return raw.select("cluster", "query", *cols)


def _assign(points: DataFrame, centroids: list[tuple[float, float, float]]) -> DataFrame:
    dists = F.array(*[
        F.sqrt(sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(FEATURES)))
        for c in centroids])
    return points.withColumn("_d", dists).withColumn(
        "group_id", (F.array_position("_d", F.array_min("_d")) - 1).cast("bigint")
    ).withColumn("distance", F.array_min("_d")).drop("_d")


def _group_means(assigned: DataFrame, k: int) -> dict[int, tuple[float, ...]]:
    """Mean features per non-empty group in one global aggregate (a single small result
    row, no shuffle by group)."""
    aggs = []
    for g in range(k):
        member = F.col("group_id") == g
        aggs.append(F.count_if(member).alias(f"n{g}"))
        aggs += [F.avg(F.when(member, F.col(f))).alias(f"{f}_{g}") for f in FEATURES]
    row = assigned.agg(*aggs).first()
    return {g: tuple(row[f"{f}_{g}"] for f in FEATURES) for g in range(k) if row[f"n{g}"] > 0}


def _initial_centroids(points: DataFrame, k: int, seed: int) -> list[tuple[float, ...]]:
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=1e-12,
                   initSteps=2).fit(vec)
    return [tuple(float(x) for x in c) for c in model.clusterCenters()]


def workload_groups(summary: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 200
                    ) -> DataFrame:
    """Partition queries into ``k`` workload groups by scan volume, duration and breadth.

    Returns ``(cluster, query, group_id, c1, c2, c3, distance)``.
    """
    points = workload_features(summary)
    centroids = _initial_centroids(points, k, seed)
    # Fewer distinct centres than k: the copies start empty and are reseeded below.
    centroids += [centroids[0]] * (k - len(centroids))
    for _ in range(max_iter):
        assigned = _assign(points, centroids)
        means = _group_means(assigned, len(centroids))
        new = list(centroids)
        for g, c in means.items():
            new[g] = c
        empty = [g for g in range(len(centroids)) if g not in means]
        if empty:
            # Reseed empty groups with the points farthest from their own centroids.
            far = assigned.orderBy(F.col("distance").desc(), "cluster", "query").limit(
                len(empty)).collect()
            for g, row in zip(empty, far):
                new[g] = (row["f1"], row["f2"], row["f3"])
        settled = not empty and all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
                                    for old, now in zip(centroids, new) for x, y in zip(old, now))
        centroids = new
        if settled:  # sums taken in another order may differ in the last digits
            break
    else:
        raise RuntimeError(f"groups did not settle within {max_iter} passes")
    final = _assign(points, centroids)
    cent = F.array(*[F.struct(*[F.lit(v).alias(f"c{i + 1}") for i, v in enumerate(c)])
                     for c in centroids])
    return (final.withColumn("_c", F.element_at(cent, F.col("group_id").cast("int") + 1))
            .select("cluster", "query", "group_id", "_c.c1", "_c.c2", "_c.c3", "distance"))
