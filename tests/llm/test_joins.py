"""Similarity joins against every pair of small tables."""

import numpy as np
import pytest

from shopspark.llm import embedding_dedup, ngram_join
from shopspark.llm.components import connected_components

from .helpers import classes, words

# Made-up texts: a chain of edits, copies, and rows without words.
BASE = [f"w{i}" for i in range(60)]


def _texts():
    rows = [(i, " ".join(BASE[:k] + [f"x{i}"] + BASE[k + 1 :])) for i, k in enumerate((3, 20, 40, 59))]
    rows += [(10, " ".join(BASE)), (11, " ".join(BASE).upper()), (12, " ".join(BASE) + " \t"), (5, None), (6, ""), (7, " \n ")]
    rows += [(20, "a b"), (21, "A  b"), (22, "b a"), (23, "a"), (24, "é É"), (30, " ".join(BASE * 50)), (31, " ".join(BASE * 50) + " z")]
    return rows + [(40 + i, " ".join(BASE[i : i + 30])) for i in range(12)] + [(None, "a b"), (10, " ".join(BASE))]


@pytest.mark.parametrize("width,percent,block", [(3, 90, 3_000_000), (5, 80, 3_000_000), (3, 80, 200)])
def test_ngram_classes_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TOKENS", block)
    rows = [(2**63 - 1 if i is None else i, t) for i, t in _texts()]
    sets = []
    for i, text in rows:
        w = words(text)
        sets.append((i, {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()))
    links = [(i, j) for i, a in sets for j, b in sets if a and b and 100 * len(a & b) >= percent * len(a | b)]
    root = classes({i for i, _ in sets}, links)
    docs = spark.createDataFrame(_texts(), "id long, text string")
    got = ngram_join.jaccard_classes(docs, width, percent).collect()
    big = lambda x: 2**63 - 1 if x is None else x
    assert sorted((big(a), n, big(c)) for a, n, c in got) == sorted((i, len(s), root[i]) for i, s in sets)


def test_ngram_classes_of_no_rows(spark):
    assert ngram_join.jaccard_classes(spark.createDataFrame([], "id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("leaf,block", [(2_000, 6_000), (40, 30)])
def test_embedding_links_equal_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(embedding_dedup, "LEAF", leaf)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.15 * rng.standard_normal(16)).tolist(), i % 2) for i in range(300)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)] + [(310, [2 * x for x in rows[0][1]], 0), (311, rows[0][1], None)]
    rows += [(320, None, 0), (321, [], 0), (322, [0.0] * 16, 0), (323, [None] + [1.0] * 15, 0), (324, [float("nan")] * 16, 0), (325, [1.0, 2.0], 0)]
    good = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 311]
    links = [(i, j) for i, a, k in good for j, b, m in good if i != j and k == m and a @ b >= 0.93]
    root = classes([r[0] for r in rows], links)
    got = embedding_dedup.linked_embeddings(spark.createDataFrame(rows, "id long, embedding array<double>, label int")).collect()
    true = {i: sum(a == i for a, _ in links) for i, _, _ in rows}
    found = {r.id: r.n_links for r in got}
    assert len(got) == len(rows) and all(found[i] <= true[i] for i in true)
    assert sum(found.values()) >= 0.95 * len(links) > 0
    assert sum(r.component == root[r.id] for r in got) >= 0.95 * len(rows)
