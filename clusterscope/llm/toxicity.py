"""Toxicity scores from a linear classifier on character n-grams.

Every distinct n-gram of a lower-cased text is one hashed binary feature. A feature's value
is its naive Bayes log-count ratio (how much more often toxic texts hold it than others), and
a logistic regression learns one weight for each scaled feature. Fitting uses a sample of
at most ``rows_per_label`` labelled rows of either label, taken by a hash of the id; scoring
runs over every whole text, and needs only the fixed-size weight vector.

Defined cases: a NULL text counts as empty, and an empty text gets the score of the share of
toxic labels; a row with a NULL label teaches nothing; without both labels
every score is that share (0 when nothing is labelled); repeated rows are scored alike; other
columns of the input are never read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
BITS = 20
ROWS_PER_LABEL = 3000
RATE = np.float32(0.02)
PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[f]`` is the trained weight of feature ``f`` times its log-count ratio."""

    weights: np.ndarray
    bias: float
    lengths: tuple[int, ...] = LENGTHS


def ngram_features(text: str | None, lengths: tuple[int, ...] = LENGTHS, bits: int = BITS,
                   scratch: np.ndarray | None = None) -> np.ndarray:
    """The distinct hashed character n-grams of a text, each once, in no fixed order.
    ``scratch`` (int32, one cell a feature) may be reused between calls."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    last = np.empty(1 << bits, np.int32) if scratch is None else scratch
    found = []
    for at in range(0, max(1, len(chars)), PIECE):
        piece = chars[at:at + PIECE + max(lengths) - 1].astype(np.uint64)
        rolled, ids = piece, []
        for n in range(1, max(lengths) + 1):
            if n > 1:
                rolled = rolled[:-1] * _STEP + piece[n - 1:]
            if not len(rolled):
                break
            if n in lengths:
                mixed = (rolled ^ (rolled >> np.uint64(31))) * _SPREAD
                ids.append((mixed >> np.uint64(64 - bits)).astype(np.int32))
        if ids:
            every = np.concatenate(ids)
            order = np.arange(len(every), dtype=np.int32)
            last[every] = order  # the last place of each feature wins, so one place stays
            found.append(every[last[every] == order])
    if len(found) > 1:
        return np.unique(np.concatenate(found))
    return found[0] if found else np.empty(0, np.int32)


def fit_linear(rows: list[np.ndarray], labels: np.ndarray, share: float, bits: int = BITS,
               passes: int = 4, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias for binary feature rows. ``share`` is the share of label 1 among all
    labelled rows; the sample may hold another share, which the bias makes up for."""
    size = 1 << bits
    sizes = np.array([len(r) for r in rows])
    rows = [r for r, n in zip(rows, sizes) if n]
    y = labels[sizes > 0].astype(np.float32)
    prior = float(np.clip(share, 1e-6, 1 - 1e-6))
    base = float(np.log(prior / (1 - prior)))
    if not rows or y.min() == y.max():
        return np.zeros(size, np.float32), base
    counts = np.ones((2, size))
    for row, label in zip(rows, y):
        counts[int(label), row] += 1
    clean, toxic = counts / counts.sum(1, keepdims=True)
    ratio = np.log(toxic / clean).astype(np.float32)
    w, spread, bias = np.zeros(size, np.float32), np.ones(size, np.float32), 0.0
    shuffled = np.random.default_rng(0)
    for _ in range(passes):
        for at in shuffled.permutation(len(rows)):
            row = rows[at]
            scaled, own = ratio[row], w[row]
            z = float(np.clip((own * scaled).sum(dtype=np.float64) + bias, -30, 30))
            miss = 1 / (1 + math.exp(-z)) - y[at]
            slope = np.float32(miss) * scaled + np.float32(penalty) * own
            past = spread[row] + slope * slope
            spread[row] = past
            w[row] = own - RATE * slope / np.sqrt(past)
            bias -= RATE * miss
    sampled = float(y.mean())
    return w * ratio, bias + base - float(np.log(sampled / (1 - sampled)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL,
                 lengths: tuple[int, ...] = LENGTHS, bits: int = BITS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text)."""
    marked = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.select("doc_id"), "doc_id", "left_semi"))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    share = counts.get(1, 0) / total if total else 0.0
    chosen = None
    for label in (0, 1):
        part = (marked.where(F.col("toxic") == label)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label))
        chosen = part if chosen is None else chosen.union(part)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.empty(1 << bits, np.int32)
        for batch in batches:
            found = [ngram_features(t.as_py(), lengths, bits, scratch).tobytes()
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("toxic"), pa.array(found, pa.binary())],
                ["place", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            marks += batch.column("toxic").to_pylist()
            rows += [np.frombuffer(f.as_py(), np.int32) for f in batch.column("features")]
        weights, bias = fit_linear(rows, np.array(marks, np.int32), share, bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype(np.float32).tobytes()], pa.binary()), pa.array([bias], pa.float64())],
            ["weights", "bias"])

    # At most 2 * rows_per_label ids, so this side has a fixed bound. One task learns from them, in a
    # fixed order, so a repeated task gives the same model; the driver gets the weights only.
    fitted = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .dropDuplicates(["doc_id"])
              .select(F.xxhash64("doc_id").alias("place"), F.col("toxic").cast("int").alias("toxic"), "text")
              .mapInArrow(features, "place long, toxic int, features binary")
              .repartition(1).sortWithinPartitions("place").select("toxic", "features")
              .mapInArrow(fit, "weights binary, bias double").first())
    if fitted is None:
        return ToxicityModel(*fit_linear([], np.empty(0, np.int32), share, bits), lengths)
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"], lengths)


def _scorer(model: ToxicityModel):
    bits = int(len(model.weights)).bit_length() - 1
    scratch = np.empty(1 << bits, np.int32)

    def score(text: str | None) -> float:
        z = model.bias + float(model.weights[
            ngram_features(text, model.lengths, bits, scratch)].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(z, -700, 700))))
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(shared.value)
        for batch in batches:
            scores = [score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                                "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` scored below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(shared.value)
        for batch in batches:
            keep = [score(t.as_py()) < threshold for t in batch.column("text")]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
