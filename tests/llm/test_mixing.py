"""Source mixing against a plain water-filling over small tables."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shopspark.llm import mixing
from shopspark.llm.work import Stages

from .helpers import words

SCHEMA = "id long, source string, size long"


def _targets(sizes, weights, total, rounds):
    """Pour ``total`` by weight; what a full source cannot take goes to the others."""
    full = {s: rounds * n for s, n in sizes.items()}
    out, open_ = {}, {s for s in sizes if weights.get(s)}
    left = Fraction(total)
    while open_:
        unit = left / sum(Fraction(weights[s]) for s in open_)
        over = {s for s in open_ if unit * Fraction(weights[s]) > full[s]}
        if not over:
            return out | {s: unit * Fraction(weights[s]) for s in open_}
        for s in over:
            out[s] = Fraction(full[s])
            left -= full[s]
        open_ -= over
    return out


@pytest.mark.parametrize("bucket", [2_000, 3])
def test_mix_reaches_every_target(spark, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET", bucket)
    rows = [(i, "big", 10 + i % 7) for i in range(200)] + [(300 + i, "tiny", 3) for i in range(4)] + [(400 + i, None, 20) for i in range(10)]
    rows += [(500 + i, "empty", 0) for i in range(3)] + [(600, "unlisted", 50), (None, "big", 5), (7, "big", 17), (7, "big", 17), (601, "mid", None), (602, "mid", 40), (603, "off", 9)]
    weights = {"big": 1, "tiny": 50, None: 5, "empty": 2, "mid": 1, "off": 0}
    sizes = {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    want = _targets(sizes, weights, sum(sizes.values()), 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    got = mixing.mix_sources(docs, table).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), table).collect()))
    assert len(got) == len(rows)
    taken, cut = {}, {}
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(want.get(r.source, 0)))
        assert 0 <= r.part <= r.size and r.copies * r.size + r.part <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size + r.part
        cut[r.source] = cut.get(r.source, 0) + (r.part > 0)
    assert all(abs(taken[s] - want.get(s, 0)) <= 0.5 for s in sizes) and max(cut.values()) <= 1


def test_seed_chooses_the_last_round(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], 10) for i in range(100)], SCHEMA)
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight int")
    one, two = ({r.id: r.copies for r in mixing.mix_sources(docs, weights, seed=s).collect()} for s in (1, 2))
    assert one != two and sum(one.values()) == sum(two.values()) == 100


def test_all_sources_full_when_the_mix_is_too_large(spark):
    docs = spark.createDataFrame([(1, "a", 4), (2, "b", 6)], SCHEMA)
    weights = spark.createDataFrame([("a", 1), ("b", 9)], "source string, weight int")
    assert {(r.id, r.copies, r.part) for r in mixing.mix_sources(docs, weights, share=5.0).collect()} == {(1, 3, 0), (2, 3, 0)}


def test_no_documents(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), weights).count() == 0


def test_texts_of_the_mix(spark):
    texts = {1: " one  two\nthree ", 2: "a b c d e f", 3: None, 4: ""}
    docs = spark.createDataFrame([(i, "s", t, 0) for i, t in texts.items()], "id long, source string, text string, copies int")
    sized = mixing.sized_texts(docs)
    assert {r.id: r["size"] for r in sized.collect()} == {i: len(words(t)) for i, t in texts.items()}
    mix = mixing.mix_sources(sized, spark.createDataFrame([("s", 1)], "source string, weight int"), share=16 / 9)
    out = {}
    for r in mixing.mixed_texts(docs, mix).orderBy("copy").collect():
        out.setdefault(r.id, []).append(r.text)
    assert sum(len(words(t)) for x in out.values() for t in x) == 16
    assert all(texts[i].startswith(t) for i, x in out.items() for t in x if t) and all(x[0] == texts[i] for i, x in out.items())


def test_rows_are_numbered_in_order(spark):
    rows = [(x,) for x in ("b", "é", "a", "Z", None, "")]
    frame = spark.createDataFrame(rows, "source string").repartition(4)
    got = mixing.numbered(frame, F.col("source").isNull(), "source", stages=Stages(spark)).collect()
    assert [r.source for r in sorted(got, key=lambda r: r.number)] == ["", "Z", "a", "b", "é", None]
    assert sorted(r.number for r in got) == list(range(6))
