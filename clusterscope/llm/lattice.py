"""Near copies among embedding vectors, found by lattice hashing.

Unit vectors are projected at random to eight dimensions, once for each table, and rounded to the
nearest point of the E8 lattice. Close vectors tend to fall in one lattice cell or in
neighbouring ones, so each vector is stored under its own cell and looked up there and in the
nearest of the 240 cells around. Pairs that meet are compared by 128 random signs, which drops
most chance meetings inside the join, and then by their exact cosine in double precision.

With the default settings a pair at a cosine of 0.93 is found with a chance above 0.99, and closer
pairs nearly always. Only vectors with the same label are compared. Equal vectors are one entry of
the join, counted with their number.

Defined cases: a vector that is NULL, all zeros, or holds NULL or non-finite numbers links with
nothing, as does a row without a label; vectors of different lengths don't link; repeated rows are
copies of each other; other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.components import connected_components
from clusterscope.llm.words import mix
from clusterscope.plans.storage import job_dir, materialize

MIN_COSINE = 0.93
TABLES = 8
PROBES = 12
CELL = 1.2
SIGN_BITS = 128
#: Signs differ with the chance angle / pi; this is 4.7 standard deviations above the mean at 0.93.
MAX_SIGNS = 33
_TURN = np.uint64(0x9E3779B97F4A7C15)


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8."""
    found = []
    for i, j in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            vector = np.zeros(8)
            vector[[i, j]] = signs
            found.append(vector)
    halves = [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(found + halves)


AROUND = _neighbours()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    near = np.rint(points)
    error = points - near
    rows = np.flatnonzero(near.sum(1).astype(np.int64) & 1)
    worst = np.abs(error[rows]).argmax(1)
    near[rows, worst] += np.where(error[rows, worst] >= 0, 1, -1)
    return near


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: even-sum whole numbers, or those moved by a half."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(1) <= ((points - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def _hash_rows(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    total = start
    for column in np.moveaxis(np.rint(rows * 2).astype(np.int64).view(np.uint64), -1, 0):
        total = (total ^ column) * _TURN
        total = total ^ (total >> np.uint64(29))
    return mix(total)


def lattice_keys(vectors: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors, keys of shape (rows, tables, 1 + probes), the own cell first; and signs of
    shape (rows, 2)."""
    random = np.random.default_rng(vectors.shape[1])
    start = mix(labels.astype(np.int64).view(np.uint64) + np.uint64(vectors.shape[1]))
    keys = np.empty((len(vectors), TABLES, 1 + PROBES), np.uint64)
    for table in range(TABLES):
        points = vectors @ random.normal(size=(vectors.shape[1], 8)) / CELL
        own = nearest_lattice_points(points)
        nearest = np.argpartition(-((points - own) @ AROUND.T), PROBES, axis=1)[:, :PROBES]
        cells = np.concatenate([own[:, None], own[:, None] + AROUND[nearest]], 1)
        keys[:, table] = _hash_rows(cells, (start + np.uint64(table))[:, None])
    signs = vectors @ random.normal(size=(vectors.shape[1], SIGN_BITS)) > 0
    return keys, np.packbits(signs, axis=1).view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("vector")
        values, ends = lists.values.to_numpy().astype(np.float64), lists.offsets.to_numpy()
        sizes, names = np.diff(ends), batch.column("node").to_numpy()
        labels = batch.column("label").to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, len(rows) // 2048 + 1):
                vectors = values[ends[part][:, None] + np.arange(size)]
                vectors /= np.abs(vectors).max(1, keepdims=True, initial=1e-300)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                keys, signs = lattice_keys(vectors, labels[part])
                each = keys.shape[1] * keys.shape[2]
                own = np.zeros(keys.shape, bool)
                own[:, :, 0] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.reshape(-1).view(np.int64)), pa.array(np.repeat(names[part], each)),
                     pa.array(np.repeat(signs[:, 0], each)), pa.array(np.repeat(signs[:, 1], each)),
                     pa.array(own.reshape(-1))], ["key", "node", "signs", "more_signs", "own"])


def _close(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (batch.column(c).flatten().to_numpy().astype(np.float64) for c in ("vector", "other_vector"))
            starts = batch.column("vector").offsets.to_numpy()[:-1] - batch.column("vector").offsets[0].as_py()
            dot, left, right = (np.add.reduceat(x * y, starts) for x, y in ((a, b), (a, a), (b, b)))
            yield batch.select(["node", "other"]).filter(
                pa.array(dot / (np.sqrt(left) * np.sqrt(right)) >= min_cosine))
    return run


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links (other vectors linked directly) and component_id (smallest vec_id that
    links reach) of every row of ``vectors`` (vec_id, embedding, label)."""
    folder = job_dir(vectors.sparkSession, "lattice")
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding", F.when(
        F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")).alias("node"))
    distinct = materialize(
        rows.where("node is not null").groupBy("node")
        .agg(F.first("label").cast("long").alias("label"), F.first("embedding").alias("vector"),
             F.min("vec_id").alias("first"), F.count("*").alias("n")), os.path.join(folder, "distinct"))
    keyed = distinct.select("node", "label", "vector").mapInArrow(
        _keys, "key long, node long, signs long, more_signs long, own boolean")
    homes = keyed.where("own").select("key", *(F.col(c).alias(f"other_{c}") for c in ("node", "signs", "more_signs")))
    differing = (F.bit_count(F.col("signs").bitwiseXOR(F.col("other_signs")))
                 + F.bit_count(F.col("more_signs").bitwiseXOR(F.col("other_more_signs"))))
    met = (keyed.join(homes, (keyed["key"] == homes["key"]) & (F.col("node") != F.col("other_node"))
                      & (differing <= MAX_SIGNS))
           .select(F.least("node", "other_node").alias("node"),
                   F.greatest("node", "other_node").alias("other")).distinct())
    links = materialize(
        met.join(distinct.select("node", "vector"), "node")
        .join(distinct.select(F.col("node").alias("other"), F.col("vector").alias("other_vector")), "other")
        .where(F.size("vector") == F.size("other_vector"))
        .select("node", "other", "vector", "other_vector")
        .mapInArrow(_close(min_cosine), "node long, other long"), os.path.join(folder, "links"))
    both = links.union(links.select("other", "node"))
    degrees = (both.join(distinct.select(F.col("node").alias("other"), "n"), "other")
               .groupBy("node").agg(F.sum("n").alias("linked")))
    parts = connected_components(links)
    grouped = (distinct.select("node", "first", "n").join(parts, "node", "left").join(degrees, "node", "left")
               .select("node", "first", F.coalesce("component", "node").alias("component"),
                       (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    members = materialize(grouped.join(smallest, "component").select("node", "n_links", "component_id"),
                          os.path.join(folder, "members"))
    return (rows.select("vec_id", "node").join(members, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
