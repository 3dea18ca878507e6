"""Rank a whole corpus for every item of a query list, exactly.

A text's score is the sum of ``weight * strength`` over an item's terms, so items and
texts are points with one coordinate per term. Both are put into a hierarchy whose
nodes hold the largest value of each coordinate. The product of two nodes bounds every
score between them; if it is below the weakest score that the node's items still keep,
the whole batch is passed over. A small part of the corpus is searched first, whose
scores are a floor for all tasks, so that few texts are left to compare or to send on.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm.words import ranges, slices, split_words
from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

KEPT = 50
#: Text of the items that are searched in one pass over the corpus; longer lists take several.
ITEM_BYTES = 256_000
#: Texts and items in a lowest node, and numbers in the table of texts that a task holds at once.
TEXTS, ITEMS, CELLS = 32, 16, 16_000_000
#: One text of this many is searched first, fewer of a large corpus.
FIRST, FIRST_TEXTS = 8, 20_000

_NO_ID = np.iinfo(np.int64).max
#: Each byte as terms have it: A-Z in lower case, ASCII other than letters and digits as a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]


def term_text(texts: pa.Array) -> pa.Array:
    """Texts with their terms parted by spaces; null ones are empty."""
    texts = pc.fill_null(texts, "")
    if texts.offset or not len(texts) or texts.buffers()[2] is None:
        texts = pa.concat_arrays([texts, pa.array([" "], texts.type)]).slice(0, len(texts))
    data = _LETTERS[np.frombuffer(texts.buffers()[2], np.uint8)]
    return pa.Array.from_buffers(texts.type, len(texts), [None, texts.buffers()[1], pa.py_buffer(data)], offset=texts.offset)


def _counts(vocabulary):
    """Each text's terms in the vocabulary with their occurrences; last, how many texts hold each term, and totals."""

    def run(batches):
        words = vocabulary.value
        held, texts, terms = np.zeros(len(words), np.int64), 0, 0
        for piece in slices(batches):
            split = split_words(term_text(piece["text"]), lower=False)
            sizes = np.diff(split.starts)
            texts, terms = texts + int((sizes > 0).sum()), terms + int(sizes.sum())
            number = pc.fill_null(pc.index_in(split.distinct, words), -1).to_numpy(zero_copy_only=False)[split.ids]
            known = number >= 0
            pairs, times = np.unique(split.rows()[known] * len(words) + number[known], return_counts=True)
            rows, number = np.divmod(pairs, max(len(words), 1))
            held += np.bincount(number, minlength=len(held))
            own = np.bincount(rows, minlength=piece.num_rows)
            offsets = np.concatenate(([0], np.cumsum(own))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.astype(np.int32))) for x in (number, times)]
            table = pa.RecordBatch.from_arrays([piece["id"], pa.array(sizes), *lists], names=["id", "size", "terms", "times"])
            yield table.filter(pa.array(own > 0)).append_column("texts", pa.nulls(int((own > 0).sum()), pa.int64()))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.array([terms]), pa.array([some], pa.list_(pa.int32())), pa.array([held[some]], pa.list_(pa.int32())), pa.array([texts])],
            names=["id", "size", "terms", "times", "texts"],
        )

    return run


class Tree(NamedTuple):
    """A balanced hierarchy: level ``k`` cuts ``order`` at ``cuts[k]`` into nodes with maxima ``tops[k]``."""

    order: np.ndarray
    cuts: list[np.ndarray]
    tops: list[np.ndarray]


def _tree(places: np.ndarray, leaf: int, top_of) -> Tree:
    """Halve the rows of ``places`` again and again along the direction in which they differ most."""
    n = len(places)
    levels = max(0, math.ceil(math.log2(max(n, 1) / leaf)))
    order, cuts = np.arange(n), [np.array([0, n])]
    for level in range(1, levels + 1):
        now = np.linspace(0, n, 2**level + 1).astype(int)
        for a, middle, b in zip(now[:-2:2], now[1::2], now[2::2], strict=True):
            own = places[order[a:b]]
            if b - a > 1:
                along = own[:, np.argmax(own.std(axis=0))]
                order[a:b] = order[a:b][np.argpartition(along, middle - a)]
        cuts.append(now)
    tops = [np.stack([top_of(order[a:b]) for a, b in zip(cuts[-1][:-1], cuts[-1][1:], strict=True)])]
    while len(tops[0]) > 1:
        tops.insert(0, np.maximum(tops[0][::2], tops[0][1::2]))
    return Tree(order, cuts, tops)


class Query(NamedTuple):
    """Items with the weights of their terms, and their hierarchy."""

    ids: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray
    tree: Tree
    texts: int
    all_terms: int
    floor: np.ndarray


def _query(ids: pa.Array, terms: list[np.ndarray], weights: np.ndarray, texts: int, all_terms: int) -> Query:
    def top(rows):
        out = np.zeros(len(weights), np.float32)
        for i in rows:
            out[terms[i]] = weights[terms[i]]
        return out

    lines = np.random.default_rng(3).standard_normal((len(weights), 16)) * weights[:, None]
    places = np.stack([lines[t].sum(axis=0) for t in terms])
    return Query(ids, terms, weights, _tree(places, ITEMS, top), texts, all_terms, np.ones(len(terms)))


class _Best:
    """The highest-scoring texts of each item so far, and the score that a further one must reach."""

    def __init__(self, floor: np.ndarray, kept: int):
        self.floor, self.kept = floor.copy(), kept
        self.scores = [np.empty(0, np.int64) for _ in floor]
        self.texts = [np.empty(0, np.int64) for _ in floor]

    def add(self, item: int, scores: np.ndarray, texts: np.ndarray) -> None:
        scores = np.concatenate([self.scores[item], scores.astype(np.int64)])
        texts = np.concatenate([self.texts[item], texts])
        if len(scores) > self.kept:
            first = np.lexsort((texts, -scores))[: self.kept]
            scores, texts = scores[first], texts[first]
            self.floor[item] = max(self.floor[item], scores[-1])
        self.scores[item], self.texts[item] = scores, texts


def _search(query: Query, best: _Best, ids: np.ndarray, strength: np.ndarray) -> None:
    """Compare a table of texts (rows) and terms with all items, where the bounds allow a score to count."""
    items = query.tree
    docs = _tree(strength @ items.tops[-1].T, TEXTS, lambda rows: strength[rows].max(axis=0))
    depth = max(len(docs.tops), len(items.tops))
    open_pairs = np.ones((1, 1), bool)
    for level in range(depth):
        a, b = min(level, len(docs.tops) - 1), min(level, len(items.tops) - 1)
        # Bounds are rounded sums of up to thousands of positive numbers; a thousandth covers that.
        bound = (docs.tops[a] @ items.tops[b].T) * 1.001
        open_pairs = np.repeat(np.repeat(open_pairs, len(bound) // len(open_pairs), 0), bound.shape[1] // open_pairs.shape[1], 1)
        cuts = items.cuts[b]
        weakest = np.minimum.reduceat(best.floor[items.order], cuts[:-1])
        open_pairs &= bound >= weakest
    for k in np.flatnonzero(open_pairs.any(axis=0)):
        own = items.order[items.cuts[-1][k] : items.cuts[-1][k + 1]]
        columns = np.flatnonzero(items.tops[-1][k])
        weights = np.zeros((len(columns), len(own)))
        for j, i in enumerate(own):
            weights[np.searchsorted(columns, query.terms[i]), j] = query.weights[query.terms[i]]
        nodes = np.flatnonzero(open_pairs[:, k])
        nodes = nodes[np.argsort(-bound[nodes, k], kind="stable")]
        for at in range(0, len(nodes), 8):
            some = nodes[at : at + 8]
            some = some[bound[some, k] >= best.floor[own].min()]
            if not len(some):
                break
            rows = docs.order[ranges(docs.cuts[-1][some], np.diff(docs.cuts[-1])[some])]
            # Whole numbers below 2**53, so the sums are exact.
            scores = strength[np.ix_(rows, columns)].astype(np.float64) @ weights
            for j, i in enumerate(own):
                enough = scores[:, j] >= best.floor[i]
                if enough.any():
                    best.add(i, scores[enough, j], ids[rows[enough]])


def _ranked(shared, kept: int):
    schema = pa.schema([("item", pa.int32()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches):
        query: Query = shared.value
        best, width = _Best(query.floor, kept), len(query.weights)
        rows = max(1, CELLS // max(width, 1))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                piece = batch.slice(at, rows)
                sizes = pc.list_value_length(piece["terms"]).to_numpy().astype(np.int64)
                terms, times = (piece[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                # Products of counts may pass 64 bits in a large corpus, so Python's integers take them.
                length = np.array([50 + 50 * n * query.texts // query.all_terms for n in piece["size"].to_pylist()], np.int64)
                strength = np.zeros((piece.num_rows, width), np.float32)
                value = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, sizes))
                strength[np.repeat(np.arange(piece.num_rows), sizes), terms] = value
                _search(query, best, pc.fill_null(piece["id"], _NO_ID).to_numpy(), strength)
        for i, (scores, texts) in enumerate(zip(best.scores, best.texts, strict=True)):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(scores), i, np.int32)), pa.repeat(query.ids[i], len(scores)), pa.array(texts, mask=texts == _NO_ID), pa.array(scores)], schema=schema
                )

    return run


def _top(found: DataFrame, kept: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= kept)


def _rank(docs: DataFrame, items: pa.Table, kept: int) -> DataFrame | None:
    spark, stages = docs.sparkSession, Stages(docs.sparkSession)
    split = split_words(term_text(items["text"].combine_chunks()), lower=False)
    own = [np.unique(split.ids[a:b]) for a, b in zip(split.starts[:-1], split.starts[1:], strict=True)]
    some = [i for i, terms in enumerate(own) if len(terms)]
    if not some:
        return None
    counted = docs.mapInArrow(_counts(spark.sparkContext.broadcast(split.distinct)), "id long, size long, terms array<int>, times array<int>, texts long")
    counted = stages.write(counted)
    totals, texts = counted.filter("texts is not null"), counted.filter("texts is null")
    n, length = totals.agg(F.sum("texts"), F.sum("size")).first()
    if not n:
        return None
    pairs = totals.select(F.explode(F.arrays_zip("terms", "times")).alias("x")).groupBy("x.terms").agg(F.sum("x.times"))
    held = np.zeros(len(split.distinct), np.int64)
    for term, count in pairs.toLocalIterator():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(x) + 1))) for x in held], np.int64)
    query = _query(items["item_id"].combine_chunks().take(pa.array(some)), [own[i] for i in some], weights, n, length)

    kind = "item int, item_id long, doc_id long, score long"
    parts = max(FIRST, n // FIRST_TEXTS)
    first = texts.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0)
    first = _top(first.mapInArrow(_ranked(spark.sparkContext.broadcast(query), kept), kind), kept)
    floor = query.floor.copy()
    for item, score in first.filter(F.col("rank") == kept).select("item", "score").collect():
        floor[item] = score
    found = texts.mapInArrow(_ranked(spark.sparkContext.broadcast(query._replace(floor=floor)), kept), kind)
    result = stages.write(_top(found, kept))
    stages.drop(counted)
    return result


def rank_texts(docs: DataFrame, items: DataFrame, kept: int = KEPT) -> DataFrame:
    """The ``kept`` highest-scoring rows of ``docs(id, text)`` for each row of ``items(item_id, text)``.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII; A-Z are
    lower-cased. A term weighs more the fewer texts hold it, and counts once per item;
    its occurrences in a text add less and less, and less in a long text. Returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; scores are whole numbers above 0.
    Equal scores go by id, null last. Null and empty texts hold no terms, and items
    without any have no rows; repeated rows are ranked each on their own.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / ITEM_BYTES)
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found.append(_rank(docs, rows, kept))
    found = [x.select("item_id", "rank", "doc_id", "score") for x in found if x is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, found)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 ``documents`` that rank highest for each item of ``benchmark``."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return rank_texts(docs, read_table(spark, folder, "benchmark"))
