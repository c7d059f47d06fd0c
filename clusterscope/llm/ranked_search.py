"""The highest-scoring documents for each of a set of query texts, by a dual-tree search.

A term is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased. A document scores by how
often it holds the query's terms, how rare they are, and how long it is, all in whole numbers, so results don't
depend on the order of sums.

Documents become lists of those terms that the queries use. Tasks search them in pieces. Over each piece stands a
tree whose nodes hold the largest value of every term below them, and over the queries another one. The product of
two nodes bounds the score of every document under the one for every query under the other. Where it is below the
weakest k-th best score of these queries, the whole batch is passed over; nothing that could be among the best is. A
search of every 64th document first gives each query a score to beat; it saves work and changes no result.

Queries are searched in blocks of bounded size, so what the tasks are sent doesn't grow with their number.

Defined cases: a NULL or blank text has no terms, finds nothing and is not found; equal scores rank by ascending
doc_id, NULLs first; repeated documents each take a rank, and repeated queries each get their rows; other columns
are not read.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterscope.llm.words import byte_table, word_hashes
from clusterscope.plans.storage import job_dir, materialize

BEST = 50
TERMS = byte_table(bytes(b for b in range(128) if chr(b) not in ascii_letters + digits))
BLOCK_ITEMS = 1000
BLOCK_CHARS = 1 << 22
PILOT_SHARE = 64
FAN = 4
BATCH = 16
COMMON = 12
#: Numbers in the table of a piece: documents times terms.
CELLS = 1 << 23
NO_ID = -(1 << 63)
_FOUND = "item int, doc_id long, score long"


def term_weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def length_factor(n_terms: int, n_docs: int, all_terms: int) -> int:
    """100 for a document of mean length, and half of that at least."""
    return 50 + 50 * n_terms * n_docs // all_terms


@dataclass
class Node:
    """Queries ``items`` with the terms that any of them has, and the largest weight of each. A lowest
    node also has the weights of each query."""

    items: np.ndarray
    terms: np.ndarray
    largest: np.ndarray
    weights: np.ndarray | None = None
    below: list[Node] = field(default_factory=list)


def item_tree(items: list[np.ndarray], weights: np.ndarray) -> Node:
    """A tree over queries, given as sorted term numbers. Queries with the same common terms lie together."""
    order = sorted(range(len(items)), key=lambda i: items[i][np.argsort(weights[items[i]], kind="stable")[:4]].tolist())
    level = []
    for at in range(0, len(order), FAN):
        group = np.array(order[at:at + FAN])
        terms = np.unique(np.concatenate([items[i] for i in group]))
        own = np.stack([np.isin(terms, items[i], assume_unique=True) * weights[terms] for i in group])
        level.append(Node(group, terms, own.max(0), own))
    while len(level) > 1:
        groups = [level[at:at + FAN] for at in range(0, len(level), FAN)]
        level = []
        for group in groups:
            terms = np.unique(np.concatenate([n.terms for n in group]))
            # Weights belong to terms, so the largest is the term's own.
            level.append(Node(np.concatenate([n.items for n in group]), terms, weights[terms], below=group))
    return level[0]


class BestScores:
    """The ``k`` best documents of each query so far."""

    def __init__(self, k: int, to_beat: np.ndarray):
        self.k, self.to_beat = k, to_beat.astype(np.float64)
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0), np.empty(0, np.int64)) for _ in to_beat]

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.to_beat[item]) & (scores > 0)
        if not good.any():
            return
        scores = np.concatenate([self.found[item][0], scores[good]])
        ids = np.concatenate([self.found[item][1], ids[good]])
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[item] = scores[best], ids[best]
        if len(best) == self.k:
            self.to_beat[item] = max(self.to_beat[item], scores[best[-1]])


def _document_levels(values: np.ndarray) -> list[np.ndarray]:
    """The largest value of every term under each node, from batches of documents up to one node."""
    levels = [np.maximum.reduceat(values, np.arange(0, len(values), BATCH), axis=0)]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
    return levels


def _below(places: np.ndarray, fan: int, n: int) -> np.ndarray:
    """The numbers of what lies under some nodes of a level."""
    places = (places[:, None] * fan + np.arange(fan)).reshape(-1)
    return places[places < n]


def alike(values: np.ndarray, common: np.ndarray) -> np.ndarray:
    """An order of documents that puts those with the same ``common`` terms side by side, which keeps bounds low."""
    return np.argsort((values[:, common] > 0) @ (1 << np.arange(len(common))[::-1]), kind="stable")


def search_piece(root: Node, values: np.ndarray, ids: np.ndarray, best: BestScores) -> None:
    """Bring ``best`` up to date with documents, given as the value of each term in each of them. All numbers are
    whole and below 2^53, so doubles hold them exactly."""
    levels = _document_levels(values)
    waiting = [(root, len(levels) - 1, np.zeros(1, np.int64))]
    while waiting:
        node, level, places = waiting.pop()
        bounds = levels[level][np.ix_(places, node.terms)] @ node.largest
        places = places[bounds >= max(best.to_beat[node.items].min(), 1)]
        if not len(places):
            continue
        if level == 0 and not node.below:
            rows = _below(places, BATCH, len(values))
            scores = values[np.ix_(rows, node.terms)] @ node.weights.T
            for at, item in enumerate(node.items):
                best.add(item, scores[:, at], ids[rows])
            continue
        if level:
            level -= 1
            places = _below(places, FAN, len(levels[level]))
        waiting.extend((below, level, places) for below in node.below or [node])


def _term_lists(vocabulary):
    """(doc_id, n_terms, terms, counts) of each document with terms; only those of the vocabulary are listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                hashes = word_hashes(text.as_py(), TERMS)
                at = np.searchsorted(vocabulary.value, hashes)
                at[at == len(vocabulary.value)] = 0
                used, times = np.unique(at[vocabulary.value[at] == hashes], return_counts=True)
                sizes.append(len(hashes))
                terms.append(used.astype(np.int32))
                counts.append(times.astype(np.int32))
            if not sizes:
                continue
            ends = pa.array(np.cumsum([0, *map(len, terms)]).astype(np.int32))
            found = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (terms, counts))],
                ["doc_id", "n_terms", "terms", "counts"])
            yield found.filter(pa.array(np.array(sizes) > 0))
    return run


def _holding(n_terms: int):
    """How many documents of a partition hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "n"])
    return run


def _search(tree, common: np.ndarray, n_terms: int, n_docs: int, all_terms: int, k: int, to_beat: np.ndarray):
    """The best ``k`` documents of each query in a partition, as far as they may be among the best of all."""
    rows = max(CELLS // n_terms, FAN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestScores(k, to_beat)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                sizes = np.diff(part.column("terms").offsets.to_numpy())
                factors = np.array([length_factor(n, n_docs, all_terms) for n in part.column("n_terms").to_pylist()])
                of = np.repeat(np.arange(len(sizes)), sizes)
                values = np.zeros((len(sizes), n_terms))
                values[of, terms] = 1_000_000_000 * counts // (1000 * counts + 20 * factors[of])
                order = alike(values, common)
                search_piece(tree.value, values[order], part.column("doc_id").to_numpy()[order], best)
        for item, (scores, ids) in enumerate(best.found):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, np.int32)), pa.array(ids),
                                                  pa.array(scores.astype(np.int64))], ["item", "doc_id", "score"])
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: list[str], k: int, folder: str) -> DataFrame:
    """(text, rank, doc_id, score) for a bounded number of query texts."""
    spark = docs.sparkSession
    hashes = [np.unique(word_hashes(text, TERMS)) for text in texts]
    vocabulary = np.unique(np.concatenate(hashes))
    lists = materialize(
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
        .mapInArrow(_term_lists(spark.sparkContext.broadcast(vocabulary)),
                    "doc_id long, n_terms long, terms array<int>, counts array<int>"), os.path.join(folder, "terms"))
    n_docs, all_terms = lists.agg(F.count("*"), F.sum("n_terms")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in (lists.select("terms").mapInArrow(_holding(len(vocabulary)), "term int, n long")
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        holding[row["term"]] = row["n"]
    weights = np.array([term_weight(n_docs, int(n)) for n in holding], np.float64)
    common = np.argsort(-holding, kind="stable")[:COMMON]
    tree = spark.sparkContext.broadcast(item_tree([np.searchsorted(vocabulary, h) for h in hashes], weights))

    def search(rows: DataFrame, to_beat: np.ndarray) -> DataFrame:
        return _ranked(rows.mapInArrow(
            _search(tree, common, len(vocabulary), n_docs, all_terms, k, to_beat), _FOUND), k)

    to_beat = np.zeros(len(texts))
    for row in search(lists.where(F.pmod(F.xxhash64("doc_id"), F.lit(PILOT_SHARE)) == 0), to_beat).where(f"rank = {k}").collect():
        to_beat[row["item"]] = row["score"]
    named = spark.createDataFrame(list(enumerate(texts)), "item int, text string")
    return materialize(search(lists, to_beat).join(named, "item")
                       .select("text", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"),
                       os.path.join(folder, "ranked"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best of ``docs`` (doc_id, text) for each row of ``items``
    (item_id, text); fewer where fewer score above 0. Document ids are whole numbers."""
    folder = job_dir(docs.sparkSession, "search")
    texts = materialize(items.select("text").where(F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")).distinct(),
                        os.path.join(folder, "texts"))
    count, chars = texts.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-count // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    found = []
    for block in range(blocks):
        members = [r["text"] for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        if members:
            found.append(_search_block(docs, members, k, os.path.join(folder, str(block))))
    if not found:
        found = [docs.sparkSession.createDataFrame([], "text string, rank int, doc_id long, score long")]
    return (items.select("item_id", "text").join(reduce(DataFrame.union, found), "text")
            .select("item_id", "rank", "doc_id", "score"))
