"""Token ids of documents in compact, block-wise readable files.

Texts are put in order of doc_id, tokenized, and closed with an end id. The ids are then written
with one canonical Huffman code, made from the counts of all ids and limited in length. A file
row is a block of whole documents that decodes by itself: their ids and lengths, the number
of ids before the block, the code bits, and the bit offset of every ``STEP``-th id. A reader
starts at all these offsets at once and finds each id with one table look-up.

The folder ``blocks`` holds the blocks, with a subfolder for each range of doc_id in ascending
order; the folder ``code`` holds the code length of each id, from which the codes follow.

Defined cases: a NULL text is empty and has only the end id; rows without a doc_id come first;
rows that repeat a doc_id are all kept, side by side; other columns are not read; no rows give
empty tables.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterscope.plans.storage import job_dir

BLOCK_IDS = 1 << 18
STEP = 256
MAX_LENGTH = 16
CACHED_WORDS = 1_000_000
#: A comma or full stop that ends a word after a letter or digit is a word of its own.
STOP = re.compile(rb"(?<=[a-z0-9])([.,])(?=[ \n])")


class Encoder:
    """Encodes texts to arrays of ids. With ``by_word``, each distinct word between ASCII white
    space is encoded once and remembered; that gives the same ids for tokenizers that ignore
    case and white space and end words at punctuation, and only for those."""

    def __init__(self, data: str, by_word: bool):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.by_word = Tokenizer.from_str(data), by_word
        self.known: dict[bytes, bytes] = {}
        letters = "abcdefghijklmnopqrstuvwxyz"
        #: Whether words of these letters reach the vocabulary unchanged.
        self.plain = self._full([letters]) == [self._direct(letters)]

    def _full(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _direct(self, word: str) -> bytes:
        ids = [t.id for t in self.tokenizer.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        direct = {w for w in words if w.isalpha() and w.islower()} if self.plain else set()
        rest = list(words - direct)
        found = dict(zip(rest, self._full([w.decode("utf-8", "surrogatepass") for w in rest])))
        found.update((w, self._direct(w.decode())) for w in direct)
        return found

    def __call__(self, text: str) -> np.ndarray:
        if not self.by_word:
            return np.frombuffer(self._full([text])[0], "<u4")
        data = text.encode("utf-8", "surrogatepass")
        if b"<|" not in data:  # may start a special token, which is told by its case
            data = STOP.sub(rb" \1", data.lower())
        words, known = data.split(), self.known
        ids = list(map(known.get, words))
        if None in ids:
            found = self._learn({w for w, i in zip(words, ids) if i is None})
            ids = [found[w] if i is None else i for w, i in zip(words, ids)]
            if len(known) + len(found) <= CACHED_WORDS:
                known.update(found)
        return np.frombuffer(b"".join(ids), "<u4")


@lru_cache(maxsize=1)
def encoder(data: str, by_word: bool) -> Encoder:
    """The encoder of this worker process; its words stay known from task to task."""
    return Encoder(data, by_word)


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """The best code length of each id under a limit, by merging packages; 0 for ids that don't
    occur. The limit grows if the ids don't fit in it."""
    ids = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(ids) < 2:
        lengths[ids] = 1
        return lengths
    limit = max(limit, int(len(ids) - 1).bit_length())
    order = ids[np.argsort(counts[ids], kind="stable")]
    leaves = counts[order].astype(np.float64)
    packages, single = np.empty(0), []
    for _ in range(limit):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        single.append(rank < len(leaves))
        both = both[rank]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(ids) - 2
    for leaf in reversed(single):
        used = int(leaf[:take].sum())
        lengths[order[:used]] += 1
        take = 2 * (take - used)
    return lengths


class Code:
    """The canonical code for given lengths: shorter codes first, ids in order within a length."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        sizes = np.int64(1) << (self.width - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = (np.cumsum(sizes) - sizes) >> (self.width - self.lengths[order])
        self.table = np.zeros(1 << self.width, np.uint32)
        self.table[:sizes.sum()] = np.repeat(order, sizes)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit offset of every ``STEP``-th."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        total = int(ends[-1]) if len(ids) else 0
        shifted = self.codes[ids] << (64 - 32 - sizes + 32 - (starts & 31) - 1)
        word, n = starts >> 5, (total >> 5) + 2
        # Codes don't overlap, so adding up their parts sets each bit once.
        out = np.bincount(word, weights=(shifted >> 31).astype(np.float64), minlength=n)
        out += np.bincount(word + 1, weights=((shifted & 0x7FFFFFFF) << 1).astype(np.float64),
                           minlength=n + 1)[:n]
        return (out.astype(np.uint64).astype(">u4").tobytes()[:(total + 7) // 8],
                starts[::STEP].astype(np.int64))

    def decode(self, data: bytes, offsets: np.ndarray, n_ids: int) -> np.ndarray:
        """The first ``n_ids`` ids, read from all ``offsets`` side by side."""
        raw = np.frombuffer(data + bytes(STEP * self.width // 8 + 8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, found = offsets.copy(), np.empty((len(offsets), STEP), np.uint32)
        for step in range(min(STEP, n_ids)):
            bits = window[at >> 3] >> (32 - self.width - (at & 7)).astype(np.uint32)
            found[:, step] = self.table[bits & ((1 << self.width) - 1)]
            at += self.lengths[found[:, step]]
        return found.reshape(-1)[:n_ids]


_STAGED = "range int, before long, doc_ids array<{0}>, sizes array<int>, ids binary"
_BLOCKS = ("range int, before long, doc_ids array<{0}>, sizes array<int>, bits binary, "
           "offsets array<long>")


def _tokenize(data: str, end_id: int, by_word: bool, kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, place = encoder(data, by_word), np.array([end_id], "<u4"), None
        docs, sizes, parts, held, before = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([place], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([docs], pa.list_(kind)), pa.array([sizes], pa.list_(pa.int32())),
                 pa.array([b"".join(parts)], pa.binary())],
                ["range", "before", "doc_ids", "sizes", "ids"])

        for batch in batches:
            for row, doc, text in zip(*(batch.column(c) for c in ("range", "doc_id", "text"))):
                if held >= BLOCK_IDS or place is not None and row.as_py() != place:
                    yield block()
                    before = before + held if row.as_py() == place else 0
                    docs, sizes, parts, held = [], [], [], 0
                place = row.as_py()
                ids = np.concatenate([encode(text.as_py() or ""), end])
                docs.append(doc.as_py())
                sizes.append(len(ids))
                parts.append(ids.tobytes())
                held += len(ids)
        if docs:
            yield block()
    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            found[:len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())],
                                     ["id", "n"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      by_word: bool = False, max_length: int = MAX_LENGTH) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text) under ``folder``. ``tokenizer`` is a
    file of the tokenizers library, read once on the driver."""
    spark, doc_id = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    with open(tokenizer, encoding="utf-8") as file:
        data = spark.sparkContext.broadcast(file.read())
    kind = pa.string() if doc_id == "string" else pa.int32() if doc_id == "int" else pa.int64()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tokenize(data.value, end_id, by_word, kind)(batches)

    staging = os.path.join(job_dir(spark, "token-files"), "ids")
    order = ["doc_id", F.xxhash64("text")]  # rows that share a doc_id may fill several ranges
    (docs.select("doc_id", "text").repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .select(F.spark_partition_id().alias("range"), "doc_id", "text")
     .mapInArrow(tokenize, _STAGED.format(doc_id))
     .write.option("compression", "zstd").parquet(staging))
    staged = spark.read.parquet(staging)
    # One row for each id of the vocabulary at most.
    counted = staged.select("ids").mapInArrow(_count, "id int, n long").groupBy("id").agg(
        F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max([0, *(r["id"] for r in counted)]), np.int64)
    for row in counted:
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts, max_length)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)],
                          "id int, bits int").coalesce(1).write.parquet(os.path.join(folder, "code"))
    shared = spark.sparkContext.broadcast(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for at in range(batch.num_rows):
                bits, offsets = code.encode(np.frombuffer(batch.column("ids")[at].as_buffer(), "<u4"))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, 1) for c in ("range", "before", "doc_ids", "sizes")),
                     pa.array([bits], pa.binary()), pa.array([offsets], pa.list_(pa.int64()))],
                    ["range", "before", "doc_ids", "sizes", "bits", "offsets"])

    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    # A row for each range, of which there are as many as tasks.
    ranges = (staged.groupBy("range").agg(F.sum(size).alias("n"))
              .select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("first")))
    (staged.mapInArrow(encode, _BLOCKS.format(doc_id)).join(F.broadcast(ranges), "range")
     .withColumn("before", F.col("before") + F.col("first")).drop("first")
     .write.partitionBy("range").option("compression", "none").parquet(os.path.join(folder, "blocks")))


def read_token_files(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """(doc_id, start, ids) of every document: the number of ids before it, and its ids. With
    ``digest``, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers) in place
    of the ids."""
    blocks = spark.read.parquet(os.path.join(folder, "blocks")).drop("range")
    rows = spark.read.parquet(os.path.join(folder, "code")).collect()
    lengths = np.zeros(1 + max([0, *(r["id"] for r in rows)]), np.uint8)
    for row in rows:
        lengths[row["id"]] = row["bits"]
    shared = spark.sparkContext.broadcast(lengths)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(shared.value)
        for batch in batches:
            for at in range(batch.num_rows):
                sizes = batch.column("sizes")[at].values.to_numpy()
                ids = code.decode(batch.column("bits")[at].as_py(),
                                  batch.column("offsets")[at].values.to_numpy(), int(sizes.sum()))
                ends = np.cumsum(sizes, dtype=np.int64)
                starts = ends - sizes
                each = [ids[a:b] for a, b in zip(starts, ends)]
                found = ({"n_tokens": pa.array(sizes, pa.int64()),
                          "ids_crc32": pa.array([zlib.crc32(i.tobytes()) for i in each], pa.int64())}
                         if digest else {"ids": pa.array(each, pa.list_(pa.int32()))})
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_ids")[at].values,
                     "start": pa.array(starts + batch.column("before")[at].as_py()), **found})

    doc_id = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {doc_id}, start long, "
                             + ("n_tokens long, ids_crc32 long" if digest else "ids array<int>"))
