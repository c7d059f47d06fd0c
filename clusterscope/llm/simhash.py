"""Near-duplicate documents by SimHash fingerprints and fuzzy hashing with a Golay code.

A fingerprint has 64 bits; each is 1 when it is set in over half the hashes of the text's word
shingles. Documents link when their fingerprints differ in at most three bits.

To find such pairs without comparing all, a fingerprint is cut into segments of 23, 23 and 18
bits. The binary Golay code is perfect: each 23-bit word lies within three bits of exactly one
codeword. A word and its one-bit neighbours decode to one codeword or to six, so two words at
most one bit apart always share the codeword of either. Three errors leave at most one segment
with two or more, so some pair of segments has at most one error in each; the keys are pairs
of codeword indices. One side of the join carries its own codewords, the other side also those
nearby, and the bits are counted before a pair leaves the join.

Equal fingerprints are joined first, so copies never form pairs. Distinct fingerprints are
linked through the smallest one in reach (see ``components``).

Defined cases: a NULL or blank text has fingerprint zero and links like any other; a text with
fewer words than a shingle is one shingle; repeated rows are copies; a NULL doc_id keeps its
row; other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.components import connected_components
from clusterscope.plans.storage import job_dir, materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 23), (23, 23), (46, 18))
CHUNK = 1 << 16


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each single bit, and the error pattern (three bits at most) that
    belongs to each remainder."""
    bits = np.array([_remainder(1 << b) for b in range(23)], np.int32)
    errors = np.zeros(2048, np.int32)
    for weight in (1, 2, 3):
        for places in combinations(range(23), weight):
            errors[np.bitwise_xor.reduce(bits[list(places)])] = sum(1 << p for p in places)
    return bits, errors


_BITS, _ERRORS = _golay_tables()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """For 23-bit words, a row of 24 indices: that of the word's own nearest codeword, then
    those nearest to its 23 one-bit neighbours."""
    words = words.astype(np.int32)
    rest = np.zeros_like(words)
    for b in range(23):
        rest ^= np.where(words >> b & 1, _BITS[b], 0)
    near = np.concatenate([words[:, None], words[:, None] ^ (1 << np.arange(23, dtype=np.int32))], 1)
    rests = np.concatenate([rest[:, None], rest[:, None] ^ _BITS], 1)
    return (near ^ _ERRORS[rests]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, own): the join keys of each fingerprint; ``own`` marks the keys made of its
    own codewords only."""
    own, near = [], []
    for start, width in SEGMENTS:
        indices = codeword_indices((prints >> np.uint64(start)) & np.uint64((1 << width) - 1))
        own.append(indices[:, 0].astype(np.int64))
        others = np.sort(np.where(indices == indices[:, :1], -1, indices), 1)
        fresh = np.concatenate([others[:, :1] >= 0,
                                (others[:, 1:] != others[:, :-1]) & (others[:, 1:] >= 0)], 1)
        row, at = np.nonzero(fresh)
        near.append((row, others[row, at].astype(np.int64)))
    every = np.arange(len(prints))
    rows, keys, marks = [], [], []

    def add(pair: int, row: np.ndarray, left: np.ndarray, right: np.ndarray, mark: bool) -> None:
        rows.append(row)
        keys.append(pair << 24 | left << 12 | right)
        marks.append(np.full(len(row), mark))

    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        add(pair, every, own[a], own[b], True)
        add(pair, near[a][0], near[a][1], own[b][near[a][0]], False)
        add(pair, near[b][0], own[a][near[b][0]], near[b][1], False)
    # One error in either segment can only be the whole difference where the third has one too,
    # so the first pair is enough for it.
    counts = np.bincount(near[1][0], minlength=len(prints))
    begins = np.cumsum(counts) - counts
    repeat = counts[near[0][0]]
    left_row = np.repeat(near[0][0], repeat)
    offset = np.arange(len(left_row)) - np.repeat(np.cumsum(repeat) - repeat, repeat)
    add(0, left_row, np.repeat(near[0][1], repeat), near[1][1][begins[left_row] + offset], False)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(marks)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text. Words are split at ASCII white space, A-Z are
    lower-cased, and repeated shingles count each time."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, total = xxhash.xxh64_intdigest, len(words) - shingle_words + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = words[at:at + CHUNK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, print) of every row; ``text_key`` is a hash of the text, and ``print`` the
    fingerprint as a signed long."""
    kept = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")],
                             np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(found.view(np.int64))],
                ["doc_id", "text_key", "print"])

    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                                "text_key long, print long")


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (node, other) of distinct ``print`` values at most ``max_bits`` (up to 3) apart,
    each once."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the code finds differences of up to 3 bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy(zero_copy_only=False)
            row, key, own = fuzzy_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.astype(np.int32)), pa.array(values[row]), pa.array(own)],
                ["key", "print", "own"])

    keyed = prints.select("print").mapInArrow(run, "key int, print long, own boolean")
    homes = keyed.where("own").select("key", F.col("print").alias("other"))
    found = keyed.select("key", F.col("print").alias("node")).join(
        homes, (keyed["key"] == homes["key"]) & (F.col("node") < F.col("other"))
        & (F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_bits))
    return found.select("node", "other").distinct()


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all rows, and (print, component, component_id) of each distinct one:
    the smallest fingerprint and the smallest doc_id that links reach."""
    folder = job_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, shingle_words), os.path.join(folder, "prints"))
    distinct = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")),
                           os.path.join(folder, "distinct"))
    parts = connected_components(close_prints(distinct, max_bits))
    grouped = (distinct.join(parts.withColumnRenamed("node", "print"), "print", "left")
               .select("print", "first", F.coalesce("component", "print").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    members = materialize(grouped.join(smallest, "component").select("print", "component", "component_id"),
                          os.path.join(folder, "members"))
    return prints, members


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) of every row; component_id is the smallest doc_id that
    links reach, the row's own included."""
    prints, members = _groups(docs, shingle_words, max_bits)
    return prints.join(members, "print").select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest doc_id, or one without a doc_id
    where the group has no other. Different texts under one doc_id are in groups of their own."""
    prints, members = _groups(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    kept = (prints.join(members, "print").groupBy("component").agg(first.alias("first"))
            .select(F.xxhash64("first.doc_id").alias("id_key"), "first.text_key"))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id_key"),
                        F.xxhash64("text").alias("text_key"))
    keys = ["id_key", "text_key"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
