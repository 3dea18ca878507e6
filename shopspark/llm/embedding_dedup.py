"""Near-duplicate embeddings by a forest of random projection trees.

A tree splits the space again and again at the median of a random direction;
vectors near a split go to both sides. Vectors of one label that share a leaf in
any tree are compared exactly, in double precision, so no reported link is below
the threshold. The trees are fitted on a bounded sample; every vector is placed
in every tree. Equal vectors are placed once.

A pair that shares several leaves counts in the first one only. Leaves too full
for one task are compared block by block, so nothing is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.components import connected_components
from shopspark.llm.work import Stages, meetings
from shopspark.sources.folders import read_table

#: Trees, vectors of the sample that fits them, and the share of a node's vectors on both sides.
TREES, SAMPLE, SPILL = 8, 20_000, 0.12
#: Vectors of a leaf to aim for, least sampled vectors in one, and vectors that a task compares.
LEAF, LEAST, BLOCK = 2_000, 16, 6_000

Node = tuple[np.ndarray, float, float]  # direction, median, half width of the overlap


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> list[Node | None]:
    """Splits in heap order; the children of ``i`` are ``2 i + 1`` and ``2 i + 2``."""
    nodes: list[Node | None] = [None] * (2**depth - 1)
    groups = {0: np.arange(len(sample))}
    for i in range(len(nodes)):
        own = groups.pop(i, np.empty(0, int))
        if len(own) < 2 * LEAST:
            continue
        direction = rng.standard_normal(sample.shape[1])
        direction /= np.linalg.norm(direction)
        place = sample[own] @ direction
        middle = float(np.median(place))
        width = float(np.quantile(np.abs(place - middle), SPILL))
        nodes[i] = (direction, middle, width)
        groups[2 * i + 1], groups[2 * i + 2] = own[place <= middle + width], own[place >= middle - width]
    return nodes


def leaves(nodes: list[Node | None], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, leaf)`` pairs of a tree, more than one per row where it lies near a split."""
    rows, found = [], []
    todo = [(0, np.arange(len(vectors)))]
    while todo:
        i, own = todo.pop()
        if i >= len(nodes) or nodes[i] is None:
            rows.append(own)
            found.append(np.full(len(own), i))
        elif len(own):
            direction, middle, width = nodes[i]
            place = vectors[own] @ direction
            todo += [(2 * i + 1, own[place <= middle + width]), (2 * i + 2, own[place >= middle - width])]
    return np.concatenate(rows), np.concatenate(found)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # very large and very small values keep their direction
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(forest):
    """One row for each leaf of each vector, which also knows its other leaves."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.diff(batch["v"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors, pairs = _unit(_matrix(part["v"])), []
                for t, nodes in enumerate(forest.value.get(int(size), [[]])):
                    rows, leaf = leaves(nodes, vectors)
                    pairs.append(np.column_stack((rows, leaf * TREES + t)))
                rows, leaf = np.concatenate(pairs).T
                order = np.lexsort((leaf, rows))
                rows, leaf = rows[order], leaf[order]
                ends = np.cumsum(np.bincount(rows, minlength=len(vectors)))
                every = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(leaf.astype(np.int64)))
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(at), part["n"].take(at), part["area"].take(at), pa.array(leaf.astype(np.int64)), every.take(at), part["v"].take(at)],
                    names=["id", "n", "area", "leaf", "leaves", "v"],
                )

    return run


def _earlier(leaf: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two lists of leaves (rows of ``a`` and ``b``) share one before ``leaf``."""
    out = np.zeros(len(a), bool)
    for k in range(a.shape[1]):
        own = a[:, k]
        out |= (own < leaf) & (own >= 0) & (b == own[:, None]).any(axis=1)
    return out


def _compare(threshold: float):
    """Of every leaf in a task: each linked vector's new links, and the smallest vector that it reaches."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("group", "ascending"), ("id", "ascending")])
        groups = table["group"].to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
        out = []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if hi - lo < 2:
                continue
            part = table.slice(lo, hi - lo).combine_chunks()
            ids, copies, blocks, inner = (part[c].to_numpy() for c in ("id", "n", "block", "inner"))
            leaf = part["leaf"][0].as_py()
            vectors = _unit(_matrix(part["v"].chunk(0)))
            own = part["leaves"].to_pylist()
            every = np.full((len(own), max(map(len, own))), -1)
            for i, x in enumerate(own):
                every[i, : len(x)] = x
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for start in range(0, len(ids), 500):
                a, b = np.nonzero(vectors[start : start + 500] @ vectors.T >= threshold)
                a += start
                a, b = a[a < b], b[a < b]
                for k in range(0, len(a), 200_000):
                    x, y = a[k : k + 200_000], b[k : k + 200_000]
                    _merge(x, y, root)
                    # Pairs within a block meet again wherever the block does; one meeting counts them.
                    new = ~_earlier(leaf, every[x], every[y]) & ((blocks[x] != blocks[y]) | inner[x])
                    np.add.at(links, x[new], copies[y[new]])
                    np.add.at(links, y[new], copies[x[new]])
            some = np.flatnonzero((root != np.arange(len(ids))) | (links > 0))
            out.append((ids[some], ids[root[some]], links[some]))
        a, b, n = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*out, strict=True) if out else ((), (), ())))
        return pa.table({"a": pa.array(a), "b": pa.array(b), "n": pa.array(n)})

    return run


def _merge(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> None:
    """Merge the classes of linked pairs in ``root``, each class under its smallest member."""
    while True:
        x, y = root[a], root[b]
        differ = x != y
        if not differ.any():
            return
        np.minimum.at(root, np.maximum(x, y)[differ], np.minimum(x, y)[differ])
        while (root[root] != root).any():
            root[:] = root[root]


def linked_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``id``, ``n_links``, ``component`` for ``vectors(id long, embedding array, label)``.

    Vectors link when labels and lengths are equal and their cosine reaches
    ``threshold``. Null labels and vectors that are null, empty, zero or hold a null
    or non-finite value link with nothing. Rows may repeat; a null id counts as the largest.
    """
    spark, stages = vectors.sparkSession, Stages(vectors.sparkSession)
    no_id = F.lit(2**63 - 1)
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", good) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.coalesce(F.col("id").cast("long"), no_id).alias("id"), F.col("embedding").cast("array<double>").alias("v"), "label")
    area = F.xxhash64(F.col("label"), F.size("v"))
    rows = rows.select("id", "v", area.alias("area"), F.coalesce(usable, F.lit(False)).alias("usable"), F.xxhash64("label", "v").alias("h"), F.xxhash64(F.reverse("v")).alias("g"))
    same = rows.filter("usable").groupBy("area", "h", "g").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"))
    same = stages.write(same)
    first = rows.filter("usable").join(same.withColumnRenamed("b", "id"), ["area", "h", "g", "id"]).dropDuplicates(["area", "h", "g", "id"])
    first = stages.write(first.select("id", "n", "area", "v"))

    every = max(1, -(-first.count() // SAMPLE))
    sample = first.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("v").limit(2 * SAMPLE)
    held: dict[int, list] = {}
    for (v,) in sample.toLocalIterator():
        held.setdefault(len(v), []).append(v)
    rng, forest = np.random.default_rng(11), {}
    for size, own in held.items():
        own = _unit(np.array(own))
        depth = max(0, int(np.ceil(np.log2(max(1, len(own) * every / LEAF)))))
        forest[size] = [grow_tree(own, depth, rng) for _ in range(TREES)]
    placed = first.mapInArrow(_place(spark.sparkContext.broadcast(forest)), "id long, n long, area long, leaf long, leaves array<long>, v array<double>")
    placed = placed.withColumn("spot", F.xxhash64("area", "leaf"))
    weights = stages.write(placed.groupBy("spot").agg(F.count(F.lit(1)).alias("weight")))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("weight") * 2 / BLOCK)).cast("long")
    split = F.col("weight") > BLOCK
    met = placed.join(weights, "spot").withColumn("block", F.when(split, F.pmod(F.xxhash64("id"), blocks)).otherwise(0))
    met = met.select("*", F.posexplode(meetings("spot", "weight", BLOCK, "id")).alias("k", "group")).withColumn("inner", (F.col("k") == 0) | ~split)
    total = weights.agg(F.sum("weight")).first()[0] or 0
    task = F.when(split, F.col("group")).otherwise(F.pmod("group", F.lit(max(1, total // BLOCK))))
    found = stages.write(
        met.withColumn("task", task).select("task", "group", "leaf", "id", "n", "block", "inner", "leaves", "v").groupBy("task").applyInArrow(_compare(threshold), "a long, b long, n long")
    )
    copies = rows.filter("usable").join(same, ["area", "h", "g"]).select(F.col("id").alias("a"), "b", (F.col("n") - 1).alias("copies"))
    components = connected_components(found.select("a", "b").unionByName(copies.select("a", "b")))
    links = found.groupBy(F.col("a").alias("b")).agg(F.sum("n").alias("links"))
    counted = copies.join(links, "b", "left").groupBy(F.col("a").alias("id")).agg(F.max(F.col("copies") + F.coalesce("links", F.lit(0))).alias("n_links"))
    out = rows.select("id").join(counted, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    return out.select(F.nullif("id", no_id).alias("id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.nullif(F.coalesce("component", "id"), no_id).alias("component"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` with their links at cosine 0.93, their class, and whether they represent it."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "embedding", "label")
    return linked_embeddings(rows).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )
