"""Benchmark passages in training documents, found with spaced seeds.

A mask says which words of a short span count; the others may differ. Every span of every
benchmark item is hashed under every mask, and so is every span of every document. Equal
hashes are joined and give a diagonal, that is, how far the item is shifted against the
document. On each diagonal the words are compared, and the longest stretch of which at least 80 %
are equal is a leak when it has at least ``min_words`` words, or is the whole item when that is
shorter. Words may differ anywhere in it, also at its ends.

Documents send only spans whose hash may occur in the benchmark to the join. That is told by
a bitmap of fixed size, whatever the size of the benchmark; more items only let more spans
through.

Defined cases: NULL or blank texts and items hold nothing; items shorter than the shortest mask
(7 words) are too short to tell a leak from chance and match nothing; equal items are each
reported; repeated documents are each reported; an empty benchmark leaves all documents clean;
other columns are passed through by ``drop_contaminated`` and not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.llm.words import mix, word_hashes
from clusterscope.plans.storage import job_dir, materialize

#: 1: the word counts, 0: it may differ. The first finds passages in which every fifth word differs.
MASKS = ("1111011", "1101100101", "1110100011", "1001101011")
MIN_WORDS = 13
MIN_SHARE = 0.8
FILTER_BITS = 25
_TURN = np.uint64(0x9E3779B97F4A7C15)
_MATCHES = "key long, hash long, place int"


def seed_hashes(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of every span of ``words`` under every mask."""
    hashes, places = [], []
    for number, mask in enumerate(masks, 1):
        spans = len(words) - len(mask) + 1
        if spans <= 0:
            continue
        total = np.full(spans, number, np.uint64)
        for at, counts in enumerate(mask):
            if counts == "1":
                total = total * _TURN + words[at:at + spans]
        hashes.append(mix(total))
        places.append(np.arange(spans, dtype=np.int32))
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    return np.concatenate(hashes), np.concatenate(places)


def best_stretch(equal: np.ndarray, min_share: float = MIN_SHARE) -> tuple[int, int]:
    """(start, end) of the stretch with the highest sum, where an equal word counts
    ``1 - min_share`` and a differing one ``-min_share``; it starts and ends with equal words. Of
    stretches that balance alike, the longer one counts."""
    min_share -= 1e-4
    sums = np.concatenate(([0.0], np.cumsum(np.where(equal, 1 - min_share, -min_share))))
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    return int(np.argmin(sums[:end + 1])), end


def longest_stretch(equal: np.ndarray, min_share: float = MIN_SHARE, equal_ends: bool = False) -> tuple[int, int]:
    """(start, end) of the longest stretch of which at least ``min_share`` are equal words; with
    ``equal_ends``, of those that start and end with one."""
    sums = np.concatenate(([0.0], np.cumsum(equal))) - np.arange(len(equal) + 1) * min_share
    starts = sums = np.round(sums, 6)
    ends = np.arange(len(sums))
    if equal_ends:
        starts, ends = np.where(np.append(equal, False), sums, np.inf), np.flatnonzero(equal) + 1
    if not len(ends):
        return 0, 0
    # The first place with a sum that low is the farthest start for an end.
    first = np.searchsorted(-np.minimum.accumulate(starts), -sums[ends])
    best = int(np.argmax(ends - first))
    return int(first[best]), int(ends[best])


def _spans(masks: tuple[str, ...], allowed: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, places = [], [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                found, place = seed_hashes(word_hashes(text.as_py()), masks)
                if allowed is not None:
                    top = found >> np.uint64(64 - FILTER_BITS)
                    may = allowed[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8) & 1 > 0
                    found, place = found[may], place[may]
                keys.append(np.full(len(found), key, np.int64))
                hashes.append(found.view(np.int64))
                places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (keys, hashes, places)],
                ["key", "hash", "place"])
    return run


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """2^FILTER_BITS bits: those of the leading bits of all hashes. Spark merges them into
    pages of 4 KB, so the driver receives 4 MB at most."""
    top = hashes.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("top"))
    pages = (top.groupBy((F.col("top") / 32768).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(F.col("top") % 32768).alias("bits")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in pages:
        bits[row["page"] * 4096:(row["page"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _candidates(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """(key, shifts): for each document key, the distinct (text, shift) of items that share a
    seed with it. Items with the same text are one here."""
    items = (benchmark.where(F.col("text").isNotNull()).select("text").distinct()
             .select(F.xxhash64("text").alias("key"), "text"))
    folder = job_dir(docs.sparkSession, "decontaminate")
    seeds = materialize(items.mapInArrow(_spans(masks, None), _MATCHES),
                        os.path.join(folder, "seeds"))
    allowed = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _spans(masks, allowed.value)(batches)

    hits = docs.select("key", "text").mapInArrow(spans, _MATCHES)
    shifts = (hits.join(seeds.select(F.col("key").alias("item"), "hash",
                                     F.col("place").alias("at")), "hash")
              .select("key", "item", (F.col("place") - F.col("at")).alias("shift")).distinct())
    return (shifts.join(items.select(F.col("key").alias("item"), F.col("text").alias("passage")),
                        "item")
            .groupBy("key").agg(F.collect_list(F.struct("passage", "shift")).alias("shifts")))


def _leaks(text: str | None, shifts: list[dict], min_words: int, min_share: float):
    """(passage, start, words, equal words) of each leak; the best one for each passage."""
    words, best = word_hashes(text), {}
    for shift in shifts:
        item = word_hashes(shift["passage"])
        low, high = max(0, shift["shift"]), min(len(words), shift["shift"] + len(item))
        equal = words[low:high] == item[low - shift["shift"]:high - shift["shift"]]
        start, end = longest_stretch(equal, min_share)
        if end - start >= min(min_words, len(item)):
            found = (int(equal[start:end].sum()), low + start, end - start)
            best[shift["passage"]] = max(best.get(shift["passage"], (0, 0, 0)), found)
    return [(passage, start, size, equal) for passage, (equal, start, size) in best.items()]


def _keyed(docs: DataFrame) -> DataFrame:
    # A shared key can't cause a wrong result: every candidate is compared with the text itself.
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
               min_share: float = MIN_SHARE, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """One row for each document and benchmark item it holds: doc_id, item_id, start_word,
    n_words, n_equal (words of the document, from 0)."""
    keyed = _keyed(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *leak) for doc, text, shifts in zip(*(batch.column(c).to_pylist() for c in (
                "doc_id", "text", "shifts"))) for leak in _leaks(text, shifts, min_words, min_share)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("doc_id").type),
                 pa.array(columns[1], pa.string()),
                 *(pa.array(c, pa.int32()) for c in columns[2:])],
                ["doc_id", "text", "start_word", "n_words", "n_equal"])

    found = (keyed.join(_candidates(keyed, benchmark, masks), "key")
             .select("doc_id", "text", "shifts")
             .mapInArrow(verify, f"doc_id {kind}, text string, start_word int, n_words int, n_equal int"))
    return (found.join(benchmark.select("item_id", "text"), "text")
            .select("doc_id", "item_id", "start_word", "n_words", "n_equal"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                      min_share: float = MIN_SHARE, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    keyed = _keyed(docs)
    shifts = _candidates(keyed, benchmark, masks)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(
                [key for key, text, found in zip(*(batch.column(c).to_pylist() for c in (
                    "key", "text", "shifts"))) if _leaks(text, found, min_words, min_share)],
                pa.int64())], ["key"])

    leaking = (keyed.join(shifts, "key").select("key", "text", "shifts")
               .mapInArrow(verify, "key long").distinct())
    leaking = materialize(leaking, os.path.join(job_dir(docs.sparkSession, "decontaminate"), "keys"))
    return docs.join(leaking, F.xxhash64(docs["doc_id"], docs["text"]) == leaking["key"], "left_anti")
