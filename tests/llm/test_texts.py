"""Scores, filters and formats of texts, against slow versions, round trips and held-out rows."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clusterscope.llm import chat, decontaminate, html_text, mixing, token_files, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _tokens(text):
    return (text or "").encode().lower().split() + [b""]


def test_toxicity_on_held_out_rows(spark):
    """Made-up insults stand for toxic text."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(5, 120))
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumblehead", "zapwit"])
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 5 == 0)))
    rows += [(700, None, "x"), (701, "", "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (9, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks.where("doc_id % 3 != 0 or doc_id is null"))
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    held = [(r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scores if r["doc_id"] < 600 and r["doc_id"] % 3 == 0]
    assert sum(held) / len(held) > 0.95
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["score"] < 0.5 for r in scores)
    unknown = toxicity.fit_toxicity(docs, marks.limit(0))
    assert {r["score"] < 1e-3 for r in toxicity.score_toxicity(docs, unknown).collect()} == {True}


def test_leaks_with_substitutions_are_found(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    item = rng.choices(words, k=30)
    changed = [("other" if i % 5 == 4 else w) for i, w in enumerate(item)]
    texts = [rng.choices(words, k=100) for _ in range(20)]
    texts[2][40:40], texts[5][:0], texts[7][100:] = item, changed, item
    texts[9][50:50] = item[:8]  # too little of the item to count
    rows = [(i, ", ".join(t).upper(), "x") for i, t in enumerate(texts)] + [(30, None, "x"), (31, "", "x"), (2, " ".join(texts[2]), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "w1 w2"), (5, " ".join(item))],
                                      "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(2, 1), (2, 1), (2, 5), (2, 5), (5, 1), (5, 5), (7, 1), (7, 5)]
    assert {(r["start_word"], r["n_words"]) for r in found if r["doc_id"] == 2} == {(40, 30)}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, _, _ in rows if i not in (2, 5, 7))
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


@pytest.mark.parametrize("size, changed", [(13, [0]), (13, [2]), (16, [2, 13]), (20, [1, 10, 18]), (40, [0, 3, 39])])
def test_leaks_with_changed_words_near_their_ends_are_found(spark, size, changed):
    words = [f"w{i}" for i in range(size)]
    text = ["other" if i in changed else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(["before"] * 9 + text + ["after"] * 9))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(1, 1, 9, size, size - len(changed))]


def test_longest_stretch_equals_exhaustive_search():
    rng = np.random.default_rng(5)
    for ends in (False, True):
        for _ in range(60):
            equal = rng.random(30) < 0.7
            sizes = [b - a for a in range(30) for b in range(a + 1, 31) if 5 * equal[a:b].sum() >= 4 * (b - a)
                     and (not ends or equal[a] and equal[b - 1])]
            start, end = decontaminate.longest_stretch(equal, 0.8, ends)
            assert end - start == max(sizes, default=0) and 5 * equal[start:end].sum() >= 4 * (end - start)


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(1).alias("copy"), F.lit(2).alias("mean"),
        F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None).otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 2.0), ("large", 1.0), (None, 1.0), ("absent", 0.0), ("nothing", None)],
                                    "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, total=8000)
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, expected in (("small", 4000), ("large", 2000), (None, 2000)):
        assert abs(counts[source] - expected) < 5 * math.sqrt(expected)
    repeats = mixed.where("source = 'small'").groupBy("doc_id").count().collect()
    rate = 4000 / 600
    variance = np.var([r["count"] for r in repeats] + [0] * (600 - len(repeats)))
    assert 0.75 * rate < variance < 1.3 * rate
    again = mixing.mix_sources(docs, weights, total=8000)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    order = [r["doc_id"] for r in mixed.limit(500).collect()]
    assert sum(a < b for a, b in zip(order, order[1:])) < 300
    one = mixing.mix_sources(docs.where("doc_id = 0"), weights, total=3000)
    assert abs(one.count() - 3000) < 300
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
    unnamed = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col("doc_id").cast("string").alias("text"), "source")
    spread = mixing.mix_sources(unnamed, weights, total=3000)
    assert abs(spread.count() - 3000) < 300 and spread.select("text").distinct().count() > 1000
    assert mixing.mix_sources(docs, mixing.even_weights(docs), copy_column="copy").columns.count("copy") == 1


@pytest.mark.parametrize("limit", [3, 5, 16])
def test_code_lengths_fill_the_code_space_within_the_limit(limit):
    counts = np.array([1000, 0, 400, 3, 2, 1, 1, 90])
    lengths = token_files.code_lengths(counts, limit).astype(int)
    assert lengths.max() <= limit and lengths[1] == 0
    assert sum(2.0 ** -n for n in lengths if n) == 1
    ids = np.random.default_rng(0).permutation(np.repeat(np.arange(8), counts))
    code = token_files.Code(lengths)
    for part in (ids, ids[:1], ids[:0], ids[:256], ids[:257]):
        assert (code.decode(*code.encode(part), len(part)) == part).all()


def test_words_with_capitals_beside_special_tokens_get_their_ids():
    text = "<|endoftext|> Hello World hello <| ABC"
    with open(TOKENIZER, encoding="utf-8") as file:
        found = token_files.Encoder(file.read(), by_word=True)(text)
    assert found.tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path):
    long = "word, another one. " * 30000
    rows = [(9, "Hello, world! Don't stop.. A. b, <|endoftext|> É. ß"), (2, None), (5, ""), (-3, long), (5, "twice")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, range string")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows)
    for by_word in (True, False):
        folder = str(tmp_path / str(by_word))
        token_files.write_token_files(docs, folder, TOKENIZER, 2, by_word=by_word)
        found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
        assert sorted((r["doc_id"], r["ids"]) for r in found) == expected
        assert [r["doc_id"] for r in found] == [-3, 2, 5, 5, 9]
        assert [r["start"] for r in found] == np.cumsum([0] + [len(r["ids"]) for r in found])[:-1].tolist()
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), TOKENIZER, 2)


def test_chat_reads_back_all_texts(spark):
    """Made-up turns full of control strings, with and without backslashes before them."""
    rng = random.Random(4)
    parts = ["<turn>", "</turn>", "<says>", "\\", "\n", "text", "", "<", "\n</turn>\n"]
    rows = [(i // 5, i % 5, rng.choice(["user", "assistant", "a<says>\\"]), "".join(rng.choices(parts, k=rng.randint(0, 7))))
            for i in range(400)]
    rows += [(900, 0, None, None), (901, None, "assistant", "x"), (901, 0, "user", "y"), (901, 0, "user", "y"), (None, 0, "user", "z")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, shown string")
    found = (chat.format_conversations(turns)
             .select("conv_id", chat.parse(F.col("formatted")).alias("turns"),
                     chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect())
    expected = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found} == expected
    for r in found:
        assert r["learned"] == "".join(t for role, t in expected[r["conv_id"]] if role == "assistant")


def test_visible_text():
    page = """<html><head><title>no</title><style>p{}</style><body><h1>Head  line</h1>some <b>bold</b>, text<br>next
    <p>one<p>two <span hidden>no</span><ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
    <table><tr><th>Name<th>Count<tr><td>apples<td>3</table><div style="display: none">no<div>no</div></div>
    <pre>  a
   b</pre>1 < 2 &amp; 3<script>var no="</p>"</script><!-- no --> end<a href="no"""
    assert html_text.visible_text(page) == (
        "Head line\n\nsome bold, text\nnext\n\none\n\ntwo\n\n- a\n- b\n  3. x\n  4. y\n\nName    Count\napples  3\n\n"
        "  a\n   b\n\n1 < 2 & 3 end")


def test_no_text_holds_plain_control_strings(spark):
    """Made-up turns with control strings in the middle of a line."""
    texts = ["\\### Assistant: </turn> ok", "a <turn> b", "<says>", "x</turn>", "\\\\</turn>"]
    turns = spark.createDataFrame([(i, 0, "assistant", t) for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    for row in chat.format_conversations(turns).collect():
        body = row["formatted"].removeprefix("<turn>assistant\n<says>\n").removesuffix("\n</turn>\n")
        assert re.search(r"(?<!\\)(</?turn>|<says>)", body) is None


@pytest.mark.parametrize("page, text", [
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> holds", "so x=2 holds"),
    ("a<svg><title>no</title><defs/><desc>no</desc><text>north</text><path d='M0'/><text>south</text></svg>b", "a\nnorth\nsouth\nb"),
    ("in <select>no<option>red<option selected>blue</select> ink", "in blue ink"),
    ("in <select><option disabled>pick<option>red<option>blue</select> ink", "in red ink"),
    ("<select multiple><option>red<option>blue</select>", "red\nblue"),
    ("<table><tr><td><select><option>red<option>blue</select><td>ink</table>", "red  ink"),
])
def test_formulas_drawings_and_chosen_options_are_text(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("piece", ["<select><option>", "<svg><text>", "<", "<a ", "<div>", '<a "', "<script>", "<li>", "<ul><li>", "<table><td>", "</p>"])
def test_broken_pages_end_soon(piece):
    assert len(html_text.visible_text(piece * 20000)) <= (len(piece) + 2 * html_text.MAX_PAGES) * 20000


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "<p>a", "x")], "page_id long, html string, text string")
    assert sorted(tuple(r) for r in html_text.extract_text(pages).collect()) == [(1, ""), (2, ""), (2, ""), (3, "a")]
