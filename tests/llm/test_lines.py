"""Repeated lines against a plain count and the reference SQL."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from importlib import resources

import duckdb
import pytest
from pyspark.sql import functions as F

from clusterscope.llm import line_dedup, queries, sql
from conftest import compare_with_sql, data_root


def _slow(rows, min_documents, min_chars, keep_first):
    """(text, lines, dropped lines) of each row."""
    def key(line):
        bare = line.strip(" \t\n\v\f\r")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in bare)

    found = defaultdict(set)
    for doc, text in rows:
        for place, line in enumerate((text or "").split("\n")):
            found[key(line)].add(((doc is not None, doc or 0), text or "", place))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for place, line in enumerate(lines):
            places = found[key(line)]
            common = len(key(line)) >= min_chars and len({p[:2] for p in places}) >= min_documents
            first = min(places)[0::2] == ((doc is not None, doc or 0), place)
            if not common or keep_first and first:
                kept.append(line)
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("common_keys", [1000, 5])
@pytest.mark.parametrize("min_documents, min_chars, keep_first", [(3, 1, False), (2, 2, True), (1, 0, False)])
def test_lines_equal_a_plain_count(spark, monkeypatch, common_keys, min_documents, min_chars, keep_first):
    # A fifth of the lines counts as common, or a thousandth.
    monkeypatch.setattr(line_dedup, "MAX_COMMON_KEYS", common_keys)
    rng = random.Random(1)
    lines = ["", " ", "Über ", "über", "same", "\tSAME\r", "É", "é", "x", *(f"line {i}" for i in range(40))]
    rows = [(i, "\n".join(rng.choices(lines, weights=[9] * 9 + [1] * 40, k=rng.randint(1, 12)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "same\n" * 3000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, digest string")
    found = line_dedup.drop_repeated_lines(docs, min_documents, min_chars, keep_first).collect()
    assert sorted(map(tuple, found)) == sorted(_slow(rows, min_documents, min_chars, keep_first))


def test_repeated_rows_and_rows_without_ids(spark):
    rows = [(None, "a\nb"), (None, "a\nc"), (1, "a\nd"), (1, "a\nd"), (2, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs, 3).select("doc_id", "text").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(None, "b"), (None, "c"), (1, "d"), (1, "d"), (2, "d")]))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_bitmaps_hold_only_changes(spark):
    docs = spark.createDataFrame([(1, "a\n" * 500 + "b"), (2, "b\na\na\nc")], "doc_id long, text string")
    found = {r["doc_id"]: r["changes"] for r in line_dedup.line_bitmaps(docs, 2).collect()}
    assert found == {1: [0, 501], 2: [0, 3]}


def test_no_python_workers_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = line_dedup.drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_the_reference_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(data_root(), folder, 'documents.parquet')}'")
    found = queries.repeated_lines(spark, os.path.join(data_root(), folder))
    assert found.where(F.col("n_dropped") > 0).count()
    compare_with_sql(found, con, resources.files(sql).joinpath("kept_lines.sql").read_text())
