"""Near copies by fingerprint and by vector, and shared passages, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from clusterscope.llm import lattice, simhash
from clusterscope.llm.components import connected_components

VOCABULARY = [f"w{i}" for i in range(3000)]


def _words(rng: random.Random, n: int) -> list[str]:
    return rng.choices(VOCABULARY, k=n)


def _roots(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    rows = connected_components(spark.createDataFrame([*links, (None, 3)], "node long, other long")).collect()
    nodes = {n for pair in links[:-3] for n in pair} | {200, 201}
    assert {r["node"]: r["component"] for r in rows} == _roots(nodes, [p for p in links if p[0] != p[1]])


def test_every_print_within_three_bits_meets_in_the_join_keys():
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(500)]
    near = []
    for value in prints:
        for bit in rng.sample(range(64), rng.randint(1, 3)):
            value ^= 1 << bit
        near.append(value)
    row, key, own = simhash.fuzzy_keys(np.array(prints + near, np.uint64))
    every, homes = ([set() for _ in range(1000)] for _ in range(2))
    for r, k, o in zip(row.tolist(), key.tolist(), own.tolist()):
        every[r].add(k)
        if o:
            homes[r].add(k)
    assert all(every[i] & homes[i + 500] and every[i + 500] & homes[i] for i in range(500))


def _slow_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "two words", "TWO\twords"]
    for _ in range(25):
        words = _words(rng, rng.randint(3, 900))
        texts.append(" ".join(words))
        words[rng.randrange(len(words))] = "changed"
        texts.append("  ".join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    prints = {i: _slow_print(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = _roots(prints, links)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["print"] % 2 ** 64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_of_each_group_stays_whatever_its_ids(spark):
    rng = random.Random(6)
    first, second, third = (" ".join(_words(rng, 300)) for _ in range(3))
    rows = [(1, first), (1, second), (2, second), (None, first), (None, third), (None, third), (1, first)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_key string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted([(first, 1), (second, 1), (third, None)])


def test_lattice_points_are_nearest():
    points = np.random.default_rng(1).normal(size=(200, 8)) * 2
    own = lattice.nearest_lattice_points(points)
    others = own[:, None] + lattice.AROUND
    assert len(lattice.AROUND) == 240
    assert (((points - own) ** 2).sum(1) <= ((points[:, None] - others) ** 2).sum(2).min(1) + 1e-9).all()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 64))
    vectors = np.concatenate([base] + [base + rng.normal(size=base.shape) * s for s in (0.05, 0.2, 0.35, 0.5)])
    labels = [i % 3 for i in range(40)] * 5
    rows = [(i, v.astype(np.float32).tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], 1), (1002, rows[0][1], None), (1003, None, 0),
             (1004, [0.0] * 64, 0), (1005, [float("nan")] + [1.0] * 63, 0), (1006, [None] + [1.0] * 63, 0),
             (1007, [1.0, 2.0], 0), (1008, [], 0)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows
              if i < 1001 or i == 1001}
    label_of = {i: label for i, _, label in rows}
    links = [(a, b) for a in usable for b in usable if a < b and label_of[a] == label_of[b]
             and usable[a] @ usable[b] >= 0.93]
    found = {r["vec_id"]: r for r in lattice.link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows) and len(links) > 50
    reached = sum(r["n_links"] for r in found.values()) / 2
    assert 0.98 * len(links) <= reached <= len(links)
    close = [(a, b) for a, b in links if usable[a] @ usable[b] >= 0.95]
    for a, b in close:
        assert found[a]["component_id"] == found[b]["component_id"]
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(1002, 1009))


@pytest.fixture(scope="module")
def passage_docs(spark):
    """Made-up texts: a passage of 70 words in several documents, once with changed words and once
    with words put in, beside clean documents."""
    rng = random.Random(5)
    shared = _words(rng, 70)
    changed = [("other" if i % 12 == 5 else w) for i, w in enumerate(shared)]
    longer = shared[:30] + ["put", "in", "here"] + shared[30:]
    short = _words(rng, 40)
    texts = {i: _words(rng, 200) for i in range(30)}
    for i, part in ((3, shared), (11, shared), (17, changed), (23, longer), (5, short), (6, short)):
        texts[i][60:60] = part
    rows = [(i, " ".join(w), "x") for i, w in texts.items()]
    rows += [(40, rows[8][1], "x"), (41, None, "x"), (42, "", "x"), (43, "again " * 5000, "x"), (44, "again " * 4000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string")
