"""Whitening of embedding vectors, from exact covariances.

Vectors are rounded to whole numbers. The covariance is that of the distinct rounded vectors: Spark sums the
squares of every dimension and of the sum of every two dimensions, each centred on whole numbers
next to the means, which keeps the squares small and all sums exact. The covariance of two
dimensions is then half of what the variance of their sum has beyond their own variances. The driver gets
these sums, whose number depends on the dimensions alone, and finds the eigenvectors.

Defined cases: a vector that is NULL or empty, or holds NULL or non-finite entries or entries beyond
``LARGEST``, gives no row; vectors of different lengths are whitened apart, each length by its own
covariance; repeated rows each give their rows and count once for the covariance; directions in which the
vectors don't differ can't be scaled to a variance of one and are left out; other columns are not read.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.plans.storage import job_dir, materialize

SCALE = 64
SHIFT = 1_000_000
LARGEST = 2.0 ** 40
MAX_COMPONENTS = 16
#: Share of the largest eigenvalue under which a direction counts as constant.
FLAT = 1e-12
#: Squares and their sums over a piece of 2,048 rows are exact in 64 bits up to this.
_SAFE = 1 << 24
_ROWS = 2048
_SUMS = "size int, a int, b int, total decimal(38,0)"


@dataclass
class Whitening:
    """What maps rounded vectors of one length to components."""

    n: int
    sums: list[int]
    centre: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def offsets(self) -> np.ndarray:
        """The means less the centre."""
        return np.array([(s - self.n * int(c)) / self.n for s, c in zip(self.sums, self.centre)])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = (vectors - self.centre).astype(np.float64) - self.offsets()
        return centred @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The squared distance from the mean times n squared, exactly."""
        centred = vectors - self.centre
        rest = [s - self.n * int(c) for s, c in zip(self.sums, self.centre)]
        if self.n * int(np.abs(centred).max(initial=0) + 1) < 1 << 28:
            scaled = centred * self.n - np.array(rest)
            if len(rest) * int(np.abs(scaled).max(initial=0)) ** 2 < 1 << 62:
                return (scaled * scaled).sum(1).tolist()
        return [sum((self.n * x - r) ** 2 for x, r in zip(row, rest)) for row in centred.tolist()]


def rounded(vector):
    """Entries as whole numbers, or NULL where the vector can't be used."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE) + SHIFT))


def _pieces(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, vectors) of the lists, each piece with vectors of one length."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    sizes = np.diff(ends)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for part in np.array_split(rows, len(rows) // _ROWS + 1):
            yield part, values[ends[part][:, None] + np.arange(size)]


def _totals(measure):
    """Sums by (size, a, b) over a partition of what ``measure`` gives as a square array for a piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(int)
        for batch in batches:
            for _, vectors in _pieces(batch.column("x")):
                # Python's whole numbers don't overflow, however many pieces there are.
                found[vectors.shape[1]] = found[vectors.shape[1]] + measure(vectors)
        for size, totals in found.items():
            a, b = np.nonzero(np.ones(totals.shape, bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), size, np.int32)), pa.array(a.astype(np.int32)),
                 pa.array(b.astype(np.int32)),
                 pa.array([int(t) for t in totals[a, b]], pa.decimal128(38, 0))], ["size", "a", "b", "total"])
    return run


def _collect(vectors: DataFrame, measure) -> dict[int, dict[tuple[int, int], int]]:
    """Totals of all rows for each length of vector; their number depends on the lengths alone."""
    rows = (vectors.mapInArrow(_totals(measure), _SUMS)
            .groupBy("size", "a", "b").agg(F.sum("total").alias("total")).collect())
    found = defaultdict(dict)
    for row in rows:
        found[row["size"]][row["a"], row["b"]] = int(row["total"])
    return found


def _plain_sums(vectors: np.ndarray) -> np.ndarray:
    """One row: the number of vectors, then the sum of each dimension."""
    if np.abs(vectors).max() > 1 << 50:
        vectors = vectors.astype(object)
    return np.concatenate(([len(vectors)], vectors.sum(0))).astype(object)[None]


def pair_squares(centred: np.ndarray) -> np.ndarray:
    """Summed squares of each dimension on the diagonal, of the sum of two dimensions above it."""
    if np.abs(centred).max(initial=0) >= _SAFE:
        centred = centred.astype(object)
    size = centred.shape[1]
    columns = np.ascontiguousarray(centred.T)
    totals = np.zeros((size, size), object)
    for i in range(size):
        totals[i, i] = int((columns[i] * columns[i]).sum())
        both = columns[i] + columns[i + 1:]
        totals[i, i + 1:] = (both * both).sum(1)
    return totals


def covariance(n: int, sums: list[int], centre: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from exact sums, each entry rounded once."""
    rest = [s - n * c for s, c in zip(sums, centre)]
    size = len(sums)
    variances = [n * squares[i, i] - rest[i] ** 2 for i in range(size)]
    found = np.empty((size, size))
    for i in range(size):
        found[i, i] = variances[i] / n ** 2
        for j in range(i + 1, size):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            found[i, j] = found[j, i] = (both - variances[i] - variances[j]) / (2 * n ** 2)
    return found


def fit_whitening(vectors: DataFrame, max_components: int = MAX_COMPONENTS) -> dict[int, Whitening]:
    """The whitening for each length of the rounded vectors ``x``, fitted to the distinct ones."""
    folder = job_dir(vectors.sparkSession, "whitening")
    distinct = materialize(vectors.select("x").distinct(), os.path.join(folder, "distinct"))
    sums = {size: [found[0, i] for i in range(size + 1)] for size, found in _collect(distinct, _plain_sums).items()}
    centres = {size: np.array([(2 * s + n) // (2 * n) for s in rest]) for size, (n, *rest) in sums.items()}
    squares = _collect(distinct, lambda x: pair_squares(x - centres[x.shape[1]]))
    models = {}
    for size, (n, *rest) in sums.items():
        matrix = covariance(n, rest, centres[size].tolist(), squares[size])
        values, directions = np.linalg.eigh(matrix)
        best = [i for i in range(size)[::-1] if values[i] > FLAT * values[-1]][:max_components]
        models[size] = Whitening(n, rest, centres[size], directions[:, best], values[best], float(np.trace(matrix)))
    _measure(distinct, models)
    return models


def _measure(distinct: DataFrame, models: dict[int, Whitening]) -> None:
    """Set each model's largest difference between the covariance of its output and the identity."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for _, vectors in _pieces(batch.column("x")):
                size = vectors.shape[1]
                white = np.column_stack([np.ones(len(vectors)), models[size].apply(vectors)])
                found[size] = found.get(size, 0) + white.T @ white
        for size, totals in found.items():
            a, b = np.indices(totals.shape).reshape(2, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), size, np.int32)), pa.array(a), pa.array(b),
                                              pa.array(totals.reshape(-1))], ["size", "a", "b", "total"])

    rows = (distinct.mapInArrow(moments, "size int, a int, b int, total double")
            .groupBy("size", "a", "b").agg(F.sum("total").alias("total")).collect())
    for size, model in models.items():
        totals = np.zeros((len(model.eigenvalues) + 1,) * 2)
        for row in rows:
            if row["size"] == size:
                totals[row["a"], row["b"]] = row["total"] / model.n
        spread = totals[1:, 1:] - np.outer(totals[0, 1:], totals[0, 1:])
        model.identity_error = float(np.abs(spread - np.eye(len(spread))).max(initial=0))


def whiten(vectors: DataFrame, max_components: int = MAX_COMPONENTS) -> DataFrame:
    """One row for each usable row of ``vectors`` (vec_id, embedding) and component, from 1 by falling
    eigenvalue: vec_id, component, n (distinct vectors), deviation (the summed squares of n times the
    rounded vector less the sums; NULL beyond 38 digits), whitened, explained (share of all variance), identity_error."""
    rows = vectors.select("vec_id", rounded(F.col("embedding")).alias("x")).where("x is not null")
    models = fit_whitening(rows, max_components)
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _pieces(batch.column("x")):
                model = models[x.shape[1]]
                k = len(model.eigenvalues)
                if not k or not len(part):
                    continue
                each = np.repeat(np.arange(len(part)), k)
                deviations = pa.array([d if d < 10 ** 38 else None for d in model.deviations(x)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(part[each])),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(len(each), model.n)), deviations.take(pa.array(each)),
                     pa.array(model.apply(x).reshape(-1)),
                     pa.array(np.tile(model.eigenvalues / model.trace, len(part))),
                     pa.array(np.full(len(each), model.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation decimal(38,0), "
                                "whitened double, explained double, identity_error double")
