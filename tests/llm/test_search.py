"""Ranked search against a plain scoring of every pair and the reference SQL."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pytest

from clusterscope.llm import queries, ranked_search, sql
from conftest import compare_with_sql, data_root


def _terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _slow(docs, items, k):
    counts = [(doc, Counter(_terms(text))) for doc, text in docs if _terms(text)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = ranked_search.length_factor(sum(c.values()), n, total)
            score = sum(ranked_search.term_weight(n, holding[t]) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)) if t in c)
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return out


def _texts(rng, n):
    """Texts of two kinds with few words in common, some of them repeated."""
    kinds = [[f"a{i}" for i in range(60)], [f"é{i}" for i in range(60)] + ["a1"]]
    texts = [rng.choice([" ", "-", "\n"]).join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(
        kinds[i % 2], weights=[1 / (j + 1) for j in range(len(kinds[i % 2]))], k=rng.randint(1, 60))) for i in range(n)]
    return texts + texts[:n // 5]


@pytest.mark.parametrize("k, block", [(3, 1000), (50, 7)])
def test_results_equal_a_plain_scoring(spark, monkeypatch, k, block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(ranked_search, "CELLS", 1 << 13)
    monkeypatch.setattr(ranked_search, "PILOT_SHARE", 3)
    rng = random.Random(6)
    docs = [(i * 7 % 501, t) for i, t in enumerate(_texts(rng, 400))]
    docs += [(None, docs[0][1]), (7, docs[1][1]), (7, docs[1][1]), (900, None), (901, "..."), (902, "a1 " * 9000)]
    items = [*enumerate(_texts(rng, 20)), (3, "a1 a1 é5"), (50, None), (51, "?"), (52, "unknown"), (None, "a2")]
    found = ranked_search.search_documents(
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int"),
        spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int"), k).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _slow(docs, items, k)))


def test_batches_that_cannot_win_are_passed_over(monkeypatch):
    """Documents without any term of the query are never scored."""
    values = np.zeros((640, 4))
    values[:320, 0] = values[320:, 1] = 5
    tree = ranked_search.item_tree([np.array([0])], np.array([3.0, 1, 1, 1]))
    scored = []
    monkeypatch.setattr(ranked_search.BestScores, "add", lambda self, item, scores, ids: scored.extend(ids))
    ranked_search.search_piece(tree, values, np.arange(640), ranked_search.BestScores(5, np.zeros(1)))
    assert sorted(scored) == list(range(320))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_the_reference_sql(spark, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(data_root(), folder, table + '.parquet')}'")
    found = queries.ranked_documents(spark, os.path.join(data_root(), folder))
    assert compare_with_sql(found, con, resources.files(sql).joinpath("ranked_documents.sql").read_text()) > 0
