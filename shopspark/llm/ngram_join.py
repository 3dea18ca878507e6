"""Exact Jaccard similarity join of word n-gram sets through prefix trees.

Two texts link when their sets of distinct word shingles have a Jaccard
similarity of at least ``percent`` per cent. The join finds every link that
matters for the classes of linked texts; it never lists the pairs of a class.

1. Every shingle travels once, packed with others of its hash range, to learn
   in how many rows it occurs. A row can only have a partner if ``percent`` per
   cent of its shingles occur elsewhere; all others are done.
2. All sets follow one global order, rarest shingle first. Linked sets then
   share a shingle near their starts (the prefix filter), which splits the
   remaining sets into separate neighbourhoods.
3. Inside a neighbourhood the sets form a prefix tree. Each set walks down the
   tree level by level, reuses the overlap of shared paths, and leaves a
   subtree as soon as the remaining lengths cannot reach the threshold.
   Neighbourhoods too large for one task are joined block by block.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.components import connected_components
from shopspark.llm.words import ranges, shingle_hashes, shrink, slices, split_words, unshrink
from shopspark.llm.work import Stages, meetings
from shopspark.sources.folders import read_table

#: Shingles that one task joins at once.
BLOCK_TOKENS = 3_000_000
#: Shingles of small neighbourhoods that share a task.
TASK_TOKENS = 400_000
#: Shingle hashes in one exchanged range, about 8 bytes each.
RANGE_TOKENS = 2_000_000

_COLUMNS = {"part": pa.int32(), "pack": pa.int64(), "at": pa.int64()} | dict.fromkeys(
    ("ids", "sizes", "owners", "hashes", "counts"), pa.binary()
)
_EXCHANGED = "part int, pack long, at long, ids binary, sizes binary, owners binary, hashes binary, counts binary"


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r.get(c) for r in rows], kind) for c, kind in _COLUMNS.items()], names=list(_COLUMNS)
    )


def _send(width: int, parts: int):
    """Per slice of rows (a pack): one row that stays with it, and one for each hash range.

    A range gets each distinct hash of the pack once, with the number of rows
    that have it, so a shingle of very many rows stays small.
    """

    def run(batches):
        pack = TaskContext.get().partitionId() << 32
        for piece in slices(batches):
            hashes, owners = shingle_hashes(split_words(piece["text"]), width)
            sizes = np.bincount(owners, minlength=piece.num_rows).astype(np.int32)
            first = np.flatnonzero(np.concatenate((hashes[:1] == hashes[:1], hashes[1:] != hashes[:-1])))
            counts = np.diff(np.append(first, len(hashes))).astype(np.uint16)
            hashes = hashes[first]
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            rows = [
                {
                    "part": -1 - (pack % parts), "pack": pack, "ids": piece["id"].to_numpy().tobytes(),
                    "sizes": sizes.tobytes(), "owners": shrink(owners.astype(np.uint16)), "counts": shrink(counts),
                }
            ]
            for k in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[k], cuts[k + 1])
                rows.append({"part": int(k), "pack": pack, "at": int(cuts[k]), "hashes": shrink(hashes[own], True), "counts": shrink(counts[own])})
            pack += 1
            yield _batch(rows)

    return run


def _count(table: pa.Table) -> pa.Table:
    """Answer each pack with the hashes of this range that several rows have, and their row counts."""
    if table["part"][0].as_py() < 0:
        return table
    hashes = [unshrink(x, np.uint64, True) for x in table["hashes"].to_pylist()]
    counts = np.concatenate([unshrink(x, np.uint16) for x in table["counts"].to_pylist()])
    everything = np.concatenate(hashes)
    order = np.argsort(everything)
    ordered = everything[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    sums = np.add.reduceat(counts[order], first, dtype=np.int64)
    total = np.empty(len(ordered), np.int64)
    total[order] = np.repeat(sums, np.diff(np.append(first, len(ordered))))
    rows, end = [], 0
    for pack, at, mine in zip(table["pack"].to_pylist(), table["at"].to_pylist(), hashes, strict=True):
        seen = total[end : end + len(mine)]
        end += len(mine)
        shared = np.flatnonzero(seen > 1)
        if len(shared):
            rows.append({"part": 0, "pack": pack, "at": at, "owners": shrink(shared + at, True), "hashes": shrink(mine[shared], True), "counts": shrink(seen[shared])})
    return pa.Table.from_batches([_batch(rows)]) if rows else table.slice(0, 0)


def _gather(percent: int):
    """The rows of a pack with their set sizes; if a row can link, with its shared shingles in global order."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["ids"] is not None)
        ids, sizes = np.frombuffer(own["ids"], np.int64), np.frombuffer(own["sizes"], np.int32).astype(np.int64)
        owners, repeats = unshrink(own["owners"], np.uint16), unshrink(own["counts"], np.uint16).astype(np.int64)
        answers = [r for r in rows if r["ids"] is None]
        at, hashes, counts = (
            np.concatenate([np.empty(0, kind), *(unshrink(r[c], kind, c != "counts") for r in answers)])
            for c, kind in (("owners", np.int64), ("hashes", np.uint64), ("counts", np.int64))
        )
        times = repeats[at]
        owners = owners[ranges((np.cumsum(repeats) - repeats)[at], times)]
        hashes, counts = np.repeat(hashes, times), np.repeat(counts, times)
        shared = np.bincount(owners, minlength=len(ids))
        able = (shared * 100 >= sizes * percent) & (sizes > 0)
        keep = able[owners]
        owners, hashes, counts = owners[keep], hashes[keep], counts[keep]
        hashes = hashes[np.lexsort((hashes, counts, owners))]
        ends = np.cumsum(np.where(able, shared, 0))
        tokens = [hashes[e - s : e].tobytes() if a else None for e, s, a in zip(ends, shared, able, strict=True)]
        return pa.table({"id": pa.array(ids), "size": pa.array(sizes), "tokens": pa.array(tokens, pa.binary())})

    return run


class PrefixTree:
    """Sets over the tokens ``0..n-1``, each an increasing array, as a tree of shared prefixes.

    A node is a run of tokens without branches. Nodes lie level by level, so
    the children of a node are neighbours.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        keys = [x.astype(">u4").tobytes() for x in sets]
        self.order = np.array(sorted(range(len(sets)), key=keys.__getitem__), dtype=np.int64)
        self.tokens = np.concatenate([sets[i] for i in self.order])
        lengths = np.array([len(sets[i]) for i in self.order])
        self.sizes = sizes[self.order]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        shared = np.zeros(len(sets) + 1, np.int64)  # tokens shared with the set before
        for i in range(1, len(sets)):
            a, b = self.tokens[offsets[i - 1] : offsets[i]], self.tokens[offsets[i] : offsets[i + 1]]
            m = min(len(a), len(b))
            other = np.flatnonzero(a[:m] != b[:m])
            shared[i] = other[0] if len(other) else m
        # (first set, end of sets, depth where it starts) of each node of a level.
        level, nodes, count = [(0, len(sets), 0)], [], 0
        kids: list[tuple[int, int]] = []
        while level:
            after, at = [], count + len(level)
            for lo, hi, depth in level:
                inner = shared[lo + 1 : hi]
                end = int(min(lengths[lo:hi].min(), inner.min())) if hi - lo > 1 else int(lengths[lo])
                done = lo  # sets that end here come first in their order
                while done < hi and lengths[done] == end:
                    done += 1
                nodes.append((offsets[lo] + depth, end - depth, lo, done, self.sizes[lo:hi].min(), self.sizes[lo:hi].max()))
                before = len(after)
                if done < hi:
                    cuts = [done, *(np.flatnonzero(shared[done + 1 : hi] == end) + done + 1), hi]
                    after += [(int(a), int(b), end) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                kids.append((at + before, len(after) - before))
            count, level = at, after
        self.start, self.length, self.lo, self.done, self.least, self.most = np.array(nodes, np.int64).T
        self.first_kid, self.kids = np.array(kids, np.int64).T

    def partners(self, member: np.ndarray, size: int, shared: int, percent: int) -> np.ndarray:
        """Numbers of the sets similar to one of ``size`` elements, ``shared`` of them flagged in ``member``."""
        found, nodes, overlap, left = [], np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, shared)
        while len(nodes):
            lengths = self.length[nodes]
            some = np.flatnonzero(lengths)
            gained = np.zeros(len(nodes), np.int64)
            if len(some):
                inside = member[self.tokens[ranges(self.start[nodes[some]], lengths[some])]]
                gained[some] = np.add.reduceat(inside, np.cumsum(lengths[some]) - lengths[some], dtype=np.int64)
            overlap, left = overlap + gained, left - gained
            ended = self.done[nodes] > self.lo[nodes]
            if ended.any():
                numbers = ranges(self.lo[nodes[ended]], (self.done - self.lo)[nodes[ended]])
                common = np.repeat(overlap[ended], (self.done - self.lo)[nodes[ended]])
                found.append(numbers[common * 100 >= percent * (self.sizes[numbers] + size - common)])
            # At best all that is left of the smaller set is shared as well.
            best = np.minimum(overlap + left, self.most[nodes])
            union = np.maximum(size, self.least[nodes])
            open_ = (self.kids[nodes] > 0) & (best * 100 >= percent * union)
            nodes, overlap, left = nodes[open_], overlap[open_], left[open_]
            kids = self.kids[nodes]
            overlap, left, nodes = np.repeat(overlap, kids), np.repeat(left, kids), ranges(self.first_kid[nodes], kids)
        return self.order[np.concatenate(found)] if found else np.empty(0, np.int64)


def linked(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For sets of hashes, the number of the first set that each is linked with, directly or by others."""
    flat = np.concatenate(sets)
    _, local, counts = np.unique(flat, return_inverse=True, return_counts=True)
    # Frequent tokens first here: it lets the sets of a neighbourhood share long paths.
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    cuts = np.cumsum([len(x) for x in sets])[:-1]
    own = [np.sort(x) for x in np.split(rank[local], cuts)]
    tree, root, member = PrefixTree(own, sizes), np.arange(len(sets)), np.zeros(len(counts), bool)
    for i, tokens in enumerate(own):
        if not root.any():
            break  # all are in one class
        member[tokens] = True
        near = tree.partners(member, int(sizes[i]), len(tokens), percent)
        member[tokens] = False
        classes = np.unique(np.append(root[near], root[i]))
        if len(classes) > 1:
            root[np.isin(root, classes)] = classes[0]
    return root


def _join_blocks(percent: int):
    """Links of every set of a task's neighbourhoods with the first set of its class."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("area", "ascending"), ("id", "ascending")])
        areas, ids = table["area"].to_numpy(), table["id"].to_numpy()
        sizes = table["size"].to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], areas[1:] != areas[:-1], [True])))
        a, b = [], []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if hi - lo > 1:
                sets = [np.frombuffer(x, np.uint64) for x in table["tokens"].slice(lo, hi - lo).to_pylist()]
                root = linked(sets, sizes[lo:hi], percent)
                own = np.flatnonzero(root != np.arange(hi - lo))
                a.append(ids[lo:hi][own])
                b.append(ids[lo:hi][root[own]])
        none = np.empty(0, np.int64)
        return pa.table({"a": pa.array(np.concatenate([none, *a])), "b": pa.array(np.concatenate([none, *b]))})

    return run


def _neighbourhoods(classes: DataFrame, percent: int) -> DataFrame:
    """``id``, ``area``: sets that share a shingle of their prefixes are in one area."""

    def prefixes(batches):
        for batch in batches:
            ids, sizes = batch["id"].to_numpy(), batch["size"].to_numpy()
            sets = [np.frombuffer(x, np.int64) for x in batch["tokens"].to_pylist()]
            # The unshared shingles are the rarest and fill the start of the prefix.
            needed = -(-sizes * percent // 100)
            own = [x[: len(x) - int(k) + 1] for x, k in zip(sets, needed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(x) for x in own])), pa.array(np.concatenate([np.empty(0, np.int64), *own]))],
                names=["id", "token"],
            )

    tokens = classes.select("id", "size", "tokens").mapInArrow(prefixes, "id long, token long")
    least = tokens.groupBy("token").agg(F.min("id").alias("b"), F.max("id").alias("most")).filter("b < most")
    edges = tokens.join(least.select("token", "b"), "token").select(F.col("id").alias("a"), "b")
    return connected_components(edges).select(F.col("node").alias("id"), F.col("component").alias("area"))


def jaccard_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles``, ``component`` (smallest linked id) for ``docs(id long, text string)``.

    A set holds the distinct ``width``-word shingles of the lower-cased text; a
    text with fewer words has its whole sequence as its only shingle. Null and
    empty texts and texts of white space have an empty set, link with nothing
    and are their own component. Repeated rows of one id are returned as often
    and share a component; rows without an id count as one more id, the largest.
    """
    no_id = F.lit(2**63 - 1)
    docs = docs.select(F.coalesce(F.col("id").cast("long"), no_id).alias("id"), F.col("text").cast("string").alias("text"))
    spark, stages = docs.sparkSession, Stages(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, round(size / 6 / RANGE_TOKENS))
    sent = docs.mapInArrow(_send(width, parts), _EXCHANGED)
    counted = sent.groupBy("part").applyInArrow(_count, _EXCHANGED)
    rows = stages.write(counted.groupBy("pack").applyInArrow(_gather(percent), "id long, size long, tokens binary"))

    # Rows with the same shared shingles and size behave alike towards all others.
    able = rows.filter(F.col("tokens").isNotNull()).withColumn("set", F.sha2("tokens", 256))
    alike = able.groupBy("size", "set").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"), F.max(F.octet_length("tokens") / 8).cast("long").alias("shared"))
    alike = stages.write(alike)
    member = able.select("id", "size", "set")
    classes = stages.write(
        able.join(alike.select("size", "set", F.col("b").alias("id")), ["size", "set", "id"]).dropDuplicates(["size", "set", "id"]).select("id", "size", "tokens")
    )
    areas = _neighbourhoods(classes, percent)
    placed = classes.join(areas, "id").withColumn("n", F.octet_length("tokens") / 8)
    weights = stages.write(placed.groupBy("area").agg(F.sum("n").alias("weight")))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    tasks = max(1, int(total / TASK_TOKENS))
    # Small areas share tasks; one beyond a task's size is joined block by block.
    small = F.pmod(F.xxhash64("area"), F.lit(tasks))
    placed = placed.join(weights, "area").withColumn(
        "task", F.explode(F.when(F.col("weight") <= BLOCK_TOKENS, F.array(small)).otherwise(meetings("area", "weight", BLOCK_TOKENS, "id")))
    )
    links = stages.write(
        placed.select("task", "area", "id", "size", "tokens").groupBy("task").applyInArrow(_join_blocks(percent), "a long, b long")
    )
    # Alike rows link when they are similar to each other, or through any other set.
    joined = links.select(F.col("a").alias("b")).unionByName(links.select("b")).distinct().withColumn("through", F.lit(True))
    similar = F.col("shared") * 100 >= (F.col("size") * 2 - F.col("shared")) * percent
    together = alike.filter("n > 1").join(joined, "b", "left").filter(similar | F.col("through")).select("size", "set", "b")
    inner = member.join(together, ["size", "set"]).select(F.col("id").alias("a"), "b")
    found = connected_components(links.unionByName(inner)).withColumnRenamed("node", "id")
    stages.drop(alike, classes, weights, links)
    return rows.select("id", "size").join(found, "id", "left").select(
        F.nullif("id", no_id).alias("id"), F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("component", "id"), no_id).alias("component"),
    )


def ngram_jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of ``documents`` whose three-word shingle sets are at least 90 % alike."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return jaccard_classes(docs, width=3, percent=90).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )
