"""Lines that many documents repeat, dropped from all of them or all but the first.

Each line is known by hashes of its key: the line without ASCII white space at its ends, with A-Z
lower-cased. The hashes, not the texts, are range-partitioned and sorted by document and place within
each key, so one pass over a partition sees where a key first occurs in each document, and in
how many documents it does. What comes back for a document is a compressed bitmap of its lines:
the places where the bitmap changes between kept and dropped, starting with kept.

Keys that hold a thousandth of all lines or more would overfill a partition. There are a thousand of
them at most; a frequent-items sketch finds them, they are counted exactly by partial aggregates, and
their counts are sent to the lines. All of this is built-in Spark expressions.

Defined cases: a NULL text is an empty one, and an empty text is one empty line; a document is
known by its id and text together, so rows that repeat both count as one document and get the same
bitmap, and rows without an id are told apart by their texts; other columns are not read.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterscope.plans.storage import job_dir, materialize

BLANKS = " \t\n\v\f\r"
MIN_DOCUMENTS = 10
MAX_COMMON_KEYS = 1000
SKETCH_ITEMS = 20000
_KEY = ["key", "check"]
_DOC = ["doc_id", "digest"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines the same one."""
    bare = F.btrim(line, F.lit(BLANKS))
    return (F.when(F.octet_length(bare) == F.length(bare), F.lower(bare))
            .otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase)))


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, digest, place, key, check) of every line whose key has ``min_chars``. A second hash
    keeps apart keys that chance gives the same first one."""
    keys = F.transform(_lines(F.col("text")), line_key)
    hashes = F.transform(keys, lambda k: F.when(F.length(k) >= min_chars, F.struct(
        F.xxhash64(k).alias("key"), F.xxhash64(F.lit(1), k).alias("check"))))
    return (_identified(docs).select(*_DOC, F.posexplode(hashes).alias("place", "hashes"))
            .where("hashes is not null").select(*_DOC, "place", "hashes.key", "hashes.check"))


def _common_keys(lines: DataFrame) -> DataFrame:
    """Keys that hold a thousandth of all lines or more, and perhaps some just below."""
    found = lines.agg(F.expr(f"approx_top_k(key, {MAX_COMMON_KEYS}, {SKETCH_ITEMS})").alias("top"),
                      F.count("*").alias("n"))
    return (found.select(F.explode("top").alias("top"), "n")
            .where(F.col("top.count") * MAX_COMMON_KEYS >= F.col("n")).select("top.item"))


def _dropped(lines: DataFrame, common: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """(doc_id, digest, place) of every line to drop."""
    at_common = F.broadcast(common)  # MAX_COMMON_KEYS rows at most
    usual = lines.join(at_common, F.col("key") == F.col("item"), "left_anti").repartitionByRange("key")
    key = Window.partitionBy(*_KEY)
    order = key.orderBy(*_DOC, "place")
    document = F.struct(*_DOC)
    usual = (usual.withColumn("new", (~document.eqNullSafe(F.lag(document).over(order))).cast("int"))
             .withColumn("first", F.row_number().over(order) == 1)
             .withColumn("n_docs", F.sum("new").over(key)))
    hot = lines.join(at_common, F.col("key") == F.col("item"), "left_semi")
    counts = (hot.groupBy(*_KEY, *_DOC).agg(F.min("place").alias("place"))
              .groupBy(*_KEY).agg(F.count("*").alias("n_docs"),
                                  F.min(F.struct(*_DOC, "place")).alias("start")))
    hot = (hot.join(F.broadcast(counts), _KEY)
           .withColumn("first", F.struct(*_DOC, "place").eqNullSafe(F.col("start"))))
    drop = F.col("n_docs") >= min_documents
    if keep_first:
        drop = drop & ~F.col("first")
    return usual.where(drop).select(*_DOC, "place").union(hot.where(drop).select(*_DOC, "place"))


def _changes(places: Column) -> Column:
    """The places where a bitmap changes, from the sorted places of its dropped lines."""
    starts = F.filter(places, lambda p, i: (i == 0) | (F.get(places, i - 1) != p - 1))
    after = F.filter(places, lambda p, i: (i == F.size(places) - 1) | (F.get(places, i + 1) != p + 1))
    return F.array_sort(F.concat(starts, F.transform(after, lambda p: p + 1)))


def line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                 keep_first: bool = False) -> DataFrame:
    """(doc_id, digest, changes) of each document that loses lines: those whose key has
    ``min_chars`` characters and occurs in ``min_documents`` documents. With ``keep_first``, a key's
    first line, by document and place, stays."""
    folder = job_dir(docs.sparkSession, "lines")
    lines = materialize(_hashed_lines(docs, min_chars), os.path.join(folder, "lines"))
    common = materialize(_common_keys(lines), os.path.join(folder, "common"))
    return (_dropped(lines, common, min_documents, keep_first)
            .groupBy(*_DOC).agg(F.sort_array(F.collect_set("place")).alias("places"))
            .select(*_DOC, _changes(F.col("places")).alias("changes")))


def _kept(lines: Column, changes: Column) -> Column:
    """The kept ones among ``lines``, run by run."""
    edges = F.concat(F.array(F.lit(0)), changes, F.when(F.size(changes) % 2 == 0, F.array(F.size(lines)))
                     .otherwise(F.array().cast("array<int>")))
    # A list of one value lets the runs share it instead of computing it once each.
    return F.flatten(F.flatten(F.transform(F.array(F.struct(lines.alias("lines"), edges.alias("edges"))), lambda a:
        F.transform(F.sequence(F.lit(0), F.floor(F.size(a["edges"]) / 2).cast("int") - 1), lambda i: F.slice(
            a["lines"], F.get(a["edges"], 2 * i) + 1,
            F.get(a["edges"], 2 * i + 1) - F.get(a["edges"], 2 * i))))))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, text (the kept lines), n_lines (before dropping) and n_dropped of every row of ``docs``."""
    marks = bitmaps.select(F.col("doc_id").alias("marked"), F.col("digest").alias("marked_digest"), "changes")
    joined = _identified(docs).join(marks, F.col("doc_id").eqNullSafe(F.col("marked"))
                                    & (F.col("digest") == F.col("marked_digest")), "left")
    lines = _lines(F.col("text"))
    kept = (joined.select("doc_id", "text", F.size(lines).cast("long").alias("n_lines"),
                          F.when(F.col("changes").isNotNull(), _kept(lines, F.col("changes"))).alias("kept")))
    return kept.select("doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), "n_lines",
                       F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0).cast("long")).alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                        keep_first: bool = False) -> DataFrame:
    """``apply_bitmaps`` with the bitmaps of ``docs`` themselves."""
    return apply_bitmaps(docs, line_bitmaps(docs, min_documents, min_chars, keep_first))
