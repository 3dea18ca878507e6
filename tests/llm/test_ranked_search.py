"""Ranked search against the scores of all pairs."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shopspark.llm import ranked_search

from .helpers import LOWER

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, items, kept):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (i, c), size in zip(counts, sizes, strict=True):
            m = 50 + 50 * size * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(_terms(text)) if t in c
            )
            if score > 0:
                scores.append((-score, i is None, i))
        scores.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, r + 1, i, -s) for r, (s, _, i) in enumerate(scores[:kept])]
    return sorted(out, key=str)


def _texts():
    rng = np.random.default_rng(2)
    names = [f"w{i}" for i in range(300)]
    draw = lambda n: " ".join(names[int(x)] for x in np.minimum(rng.exponential(40, n), 299))
    docs = [(i, draw(int(rng.integers(1, 80)))) for i in range(400)]
    docs += [(500 + i, docs[3][1]) for i in range(9)] + [(600, None), (601, ""), (602, " .,\n-"), (603, "Éa-éa É_x w1\x00w2 W3"), (604, draw(20_000)), (None, "w299 w298 w5"), (3, docs[3][1])]
    items = [(i, draw(12)) for i in range(40)] + [(40, docs[3][1]), (41, None), (42, ""), (43, "!?"), (44, "nowhere"), (45, "éa É x W3 w3"), (None, "w5 w7"), (46, "w299 w298")]
    return docs, items


@pytest.mark.parametrize("item_bytes,cells,leaf", [(256_000, 16_000_000, 32), (600, 20_000, 4)])
def test_ranks_equal_all_pairs(spark, monkeypatch, item_bytes, cells, leaf):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "TEXTS", leaf)
    monkeypatch.setattr(ranked_search, "ITEMS", leaf)
    docs, items = _texts()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "id long, text string, score int").repartition(3)
    got = ranked_search.rank_texts(frame, spark.createDataFrame(items, "item_id long, text string"), kept=7).collect()
    assert sorted(map(tuple, got), key=str) == _ranked(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_texts(docs.limit(0), items).count() == 0
    assert ranked_search.rank_texts(docs, items.limit(0)).count() == 0


def test_bounds_pass_over_batches():
    """Texts about one subject are never compared with items about another."""
    rng = np.random.default_rng(1)
    strength = np.zeros((512, 40), np.float32)
    for i in range(512):
        strength[i, rng.integers(0, 10, 4) + 10 * (i % 4)] = rng.integers(1, 100, 4)
    terms = [np.sort(rng.choice(10, 3, replace=False)) + 10 * (i % 4) for i in range(64)]
    query = ranked_search._query(pa.array(range(64)), terms, np.full(40, 5), 512, 2048)
    best = ranked_search._Best(query.floor, 5)
    compared = []
    best.add, add = lambda item, scores, texts: (compared.append(len(scores)), add(item, scores, texts)), best.add
    ranked_search._search(query, best, np.arange(512), strength)
    scores = np.stack([strength[:, t].sum(axis=1) * 5 for t in terms], axis=1)
    for i in range(64):
        want = np.lexsort((np.arange(512), -scores[:, i]))[:5]
        assert best.texts[i].tolist() == want.tolist()
    assert sum(compared) < 64 * 512 / 4
