"""The tree of all openings that conversations share.

A node is a distinct sequence of first turns; the conversations that begin with it
are its members. Digests name the nodes. Conversations are dealt over shards, and in
each a minimal perfect hash gives every digest of the shard a slot: the counts of the
shard's nodes lie in flat arrays, are added at the nodes that they belong to, and
flow through the slots of the parents from the deepest turn up. As each node counts
only where its first member is, the sums of all shards add up to those of the tree.

No task needs a whole conversation: long ones are cut into blocks of turns.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.llm.words import scramble, slices, word_counts
from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

#: Turns of one conversation that lie together, and rows that a task holds as one shard.
BLOCK, SHARD = 4096, 400_000
#: Nodes that may be sent to every task, since so many conversations pass them.
COMMON = 1000
#: Conversation ids that are joined to one piece of text before a node's list is hashed.
ID_RANGE = 10_000


class SlotTable:
    """A minimal perfect hash: each of ``n`` distinct digests has its own slot below ``n``.

    On every level the digests that meet no other get the next slots, and the rest
    go on to a level of their own. The slots keep their digests, so one that is not
    in the table is told apart.
    """

    def __init__(self, digests: np.ndarray):
        order = np.lexsort(digests.T)
        digests = digests[order]
        new = np.ones(len(digests), bool)
        new[1:] = (digests[1:] != digests[:-1]).any(axis=1)
        left = digests[new]
        self.digests, self._levels, used = np.empty_like(left), [], 0
        while len(left):
            size = 2 * len(left)
            place = self._places(left, size)
            alone = np.bincount(place, minlength=size) == 1
            slot = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self._levels.append(slot)
            placed = alone[place]
            self.digests[slot[place[placed]]] = left[placed]
            used, left = used + int(placed.sum()), left[~placed]

    def _places(self, digests: np.ndarray, size: int) -> np.ndarray:
        salt = np.uint64(len(self._levels) + 1)
        return (scramble(scramble(digests[:, 0] + salt) + digests[:, 1]) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table lacks."""
        found, rest = np.full(len(digests), -1), np.arange(len(digests))
        depth, levels = 0, self._levels
        while len(rest) and depth < len(levels):
            self._levels = levels[:depth]
            slot = levels[depth][self._places(digests[rest], len(levels[depth]))]
            found[rest] = slot
            rest, depth = rest[slot < 0], depth + 1
        self._levels = levels
        if len(self.digests):
            found[(self.digests[found] != digests).any(axis=1)] = -1
        return found


def _sizes(batches):
    for piece in slices(batches):
        columns = {c: piece[c] for c in ("conv_id", "depth", "a", "b")} | {"words": pa.array(word_counts(piece["text"]))}
        yield pa.RecordBatch.from_pydict(columns)


def _earlier_blocks(rows: DataFrame, totals: dict[str, Column], backwards: bool = False) -> DataFrame:
    """Per conversation and block, the ``totals`` of the blocks before it (after it, if ``backwards``)."""
    order = F.col("block").desc() if backwards else F.col("block")
    before = Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "block").agg(*(how(name).alias(name) for name, how in totals.items()))
    return parts.select("conv_id", "block", *(F.coalesce(how(name).over(before), F.lit(0)).alias(f"{name}_before") for name, how in totals.items()))


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns of ``conversations(conv_id, turn, role, text)`` from 1, as ``depth``.

    Turns go by ``turn``, null first; equal ones by role, then text. Role and text are
    replaced by two hashes ``a`` and ``b`` and the number of ``words`` in the text. Null
    roles and texts count as empty. Rows without ``conv_id`` belong to no conversation.
    """
    rows = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).cast("long").alias("one"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("block"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(inside))
    placed = placed.join(_earlier_blocks(rows, {"one": F.sum}), ["conv_id", "block"])
    hashes = (F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b"))
    placed = placed.select("conv_id", (F.col("place") + F.col("one_before")).alias("depth"), *hashes, "text")
    return placed.mapInArrow(_sizes, "conv_id long, depth long, a long, b long, words long")


def _digests(turns: DataFrame) -> DataFrame:
    """Turn rows with the digests of all turns up to theirs and up to the one before, and whether they are last.

    A digest is two exclusive-or sums over hashes of turns and their places.
    """
    root = turns.select("conv_id").distinct().select("conv_id", *(F.lit(0).cast("long").alias(c) for c in ("depth", "x", "y", "words")))
    rows = turns.filter("depth > 0").select("conv_id", "depth", F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("b", "a", "depth").alias("y"), "words")
    rows = Stages(turns.sparkSession).write(root.unionByName(rows).withColumn("block", F.floor(F.col("depth") / BLOCK)))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({"hi": F.bit_xor("x").over(inside), "lo": F.bit_xor("y").over(inside)})
    after = Window.partitionBy("conv_id", "block").orderBy("depth")
    summed = summed.withColumn("next", F.lead("depth").over(after))
    more = _earlier_blocks(rows, {"words": F.count}, backwards=True).withColumnRenamed("words_before", "more")
    joined = summed.join(_earlier_blocks(rows, {"x": F.bit_xor, "y": F.bit_xor}), ["conv_id", "block"]).join(more, ["conv_id", "block"])
    hi, lo = F.col("hi").bitwiseXOR(F.col("x_before")), F.col("lo").bitwiseXOR(F.col("y_before"))
    return joined.select(
        "conv_id", "block", "depth", "words", hi.alias("hi"), lo.alias("lo"),
        hi.bitwiseXOR(F.col("x")).alias("up_hi"), lo.bitwiseXOR(F.col("y")).alias("up_lo"),
        (F.col("next").isNull() & (F.col("more") == 0)).alias("ends"),
    )


_COUNTS = ("children", "leaves", "saved")
_NODE = ("conv_id", "depth", "parent_conv_id", "n_convs")
_PARTIAL = pa.schema([(c, pa.int64()) for c in ("hi", "lo", *_COUNTS, *_NODE)])


def _count(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """What the rows of one shard add to the nodes that they pass, all in one block of turns."""
    own = np.stack([rows["hi"], rows["lo"]], axis=1).view(np.uint64)
    table = SlotTable(own)
    slot, n = table.find(own), len(table.digests)
    up = table.find(np.stack([rows["up_hi"], rows["up_lo"]], axis=1).view(np.uint64))
    up[rows["depth"] == 0] = -1
    depth, parent, first = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64)
    depth[slot], first[slot] = rows["depth"], rows["owner"]
    inner = rows["outer"] == 0  # an outer row stands for the last turn of the block before
    parent[slot[inner]] = up[inner]
    mine = inner & (rows["owner"] == rows["conv_id"])
    sums = {c: np.zeros(n, np.int64) for c in _COUNTS}
    np.add.at(sums["children"], up[mine & (up >= 0)], 1)
    for c in ("leaves", "saved"):
        np.add.at(sums[c], slot[mine], rows[c][mine])
        np.add.at(sums[c], slot[inner], rows[f"{c}_below"][inner])
    order = np.argsort(-depth, kind="stable")
    order = order[parent[order] >= 0]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        for c in ("leaves", "saved"):
            np.add.at(sums[c], parent[level], sums[c][level])
    if (~inner).any():  # what lies below has been added in the block before
        for c in ("leaves", "saved"):
            sums[c][slot[~inner]] = 0
    facts = {c: np.zeros(n, np.int64) for c in _NODE}
    known = np.zeros(n, bool)
    known[slot[mine]] = True
    for c in ("conv_id", "depth", "n_convs"):
        facts[c][slot[mine]] = rows[c][mine]
    facts["parent_conv_id"] = first[parent]
    told = known | (sums["children"] > 0) | (sums["leaves"] > 0) | (sums["saved"] > 0)
    digests = table.digests.view(np.int64)
    columns = [pa.array(digests[told, 0]), pa.array(digests[told, 1]), *(pa.array(sums[c][told]) for c in _COUNTS)]
    for c in _NODE:
        blank = ~known | (parent < 0) if c == "parent_conv_id" else ~known
        columns.append(pa.array(facts[c][told], mask=blank[told]))
    return pa.RecordBatch.from_arrays(columns, schema=_PARTIAL)


def _shards(batches):
    """Cut sorted rows where a conversation or a block ends, and count every shard."""
    held, size = [], 0
    for batch in batches:
        held.append({c: batch[c].to_numpy(zero_copy_only=False) for c in batch.schema.names})
        size += batch.num_rows
        if size < SHARD:
            continue
        rows = {c: np.concatenate([x[c] for x in held]) for c in held[0]}
        ends = np.flatnonzero((np.diff(rows["conv_id"]) != 0) | (np.diff(rows["block"]) != 0)) + 1
        cut = int(ends[-1]) if len(ends) else 0
        yield from _blocks({c: x[:cut] for c, x in rows.items()})
        held, size = [{c: x[cut:] for c, x in rows.items()}], size - cut
    if size:
        yield from _blocks({c: np.concatenate([x[c] for x in held]) for c in held[0]})


def _blocks(rows):
    cuts = [0, *(np.flatnonzero(np.diff(rows["block"])) + 1), len(rows["block"])]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield _count({c: x[a:b] for c, x in rows.items()})


def _hash_lists(batches):
    """The SHA-256 of every node's pieces, which come in order; only one piece is held at a time."""
    key, digest = None, None

    def row():
        return pa.RecordBatch.from_pydict({"hi": [key[0]], "lo": [key[1]], "ends_sha256": [digest.hexdigest()]}, schema=schema)

    schema = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for hi, lo, text in zip(batch["hi"].to_pylist(), batch["lo"].to_pylist(), batch["ids"], strict=True):
            if key == (hi, lo):
                digest.update(b",")
            else:
                if key:
                    done.append(row())
                key, digest = (hi, lo), hashlib.sha256()
            digest.update(text.as_buffer())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if key:
        yield row()


def _end_lists(ends: DataFrame) -> DataFrame:
    """For each node that conversations end at, the hash of their ids in ascending order, joined by commas."""
    pieces = ends.groupBy("hi", "lo", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return pieces.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "range").drop("range").mapInArrow(_hash_lists, "hi long, lo long, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per node of the tree of ``turns(conv_id, depth, a, b, words)``, as ``ordered_turns`` gives them.

    A conversation without turns has one row of depth 0; others may have one. The columns are
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below or at the node),
    ``saved_tokens`` (words that members after the first need not repeat, over all nodes below
    or at the node) and ``ends_sha256`` (of the comma-joined ids of the conversations that end
    there). Equal conversations share their nodes. Without conversations there is no node.
    """
    stages = Stages(turns.sparkSession)
    steps = stages.write(_digests(turns))
    nodes = steps.groupBy("hi", "lo").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("owner"), F.min("ends").alias("leaf"))
    nodes = stages.write(nodes)
    # At most COMMON nodes have more than that share of all rows; every task gets these, the others are joined.
    common = F.col("n_convs") * COMMON > (nodes.agg(F.sum("n_convs")).first()[0] or 0)
    few = F.broadcast(nodes.filter(common))
    others = steps.join(few.select("hi", "lo"), ["hi", "lo"], "left_anti").join(nodes.filter(~common), ["hi", "lo"])
    rows = steps.join(few, ["hi", "lo"]).unionByName(others).select(
        "conv_id", "block", "depth", "hi", "lo", "up_hi", "up_lo", "ends", "owner", "n_convs",
        F.col("leaf").cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    rows = stages.write(rows)
    mine = F.col("owner") == F.col("conv_id")
    below = _earlier_blocks(
        rows.select("conv_id", "block", *(F.when(mine, F.col(c)).otherwise(0).alias(c) for c in ("leaves", "saved"))),
        {"leaves": F.sum, "saved": F.sum}, backwards=True,
    )
    # The last turn of a block passes on what lies below it, and is the parent of the next block's first.
    last = (F.col("depth") + 1) % BLOCK == 0
    inner = rows.join(below, ["conv_id", "block"]).withColumn("outer", F.lit(0).cast("long"))
    inner = inner.withColumns({f"{c}_below": F.when(last, F.col(f"{c}_before")).otherwise(0) for c in ("leaves", "saved")})
    outer = rows.filter(last & ~F.col("ends")).withColumns({"block": F.col("block") + 1, "outer": F.lit(1).cast("long"), "leaves_below": F.lit(0).cast("long"), "saved_below": F.lit(0).cast("long")})
    columns = ("conv_id", "block", "depth", "hi", "lo", "up_hi", "up_lo", "owner", "n_convs", "leaves", "saved", "leaves_below", "saved_below", "outer")
    sharded = inner.select(*columns).unionByName(outer.select(*columns))
    sharded = sharded.repartition("block", "conv_id").sortWithinPartitions("block", "conv_id", "depth")
    partial = sharded.mapInArrow(_shards, ", ".join(f"{c} long" for c in _PARTIAL.names))
    tree = partial.groupBy("hi", "lo").agg(*(F.sum(c).alias(c) for c in _COUNTS), *(F.max(c).alias(c) for c in _NODE))
    tree = tree.join(_end_lists(steps.filter("ends")), ["hi", "lo"], "left")
    return tree.select(
        *_NODE, F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def with_shared_openings(turns: DataFrame, group: int = 20, most: int = 3) -> DataFrame:
    """Give conversations the opening of the first of their ``group`` ids, as system prompts and edits do.

    Of ``turns`` as ``ordered_turns`` gives them, the first ``h`` of a conversation (up to
    ``most``, by the CRC-32 of its id) are replaced by the first ``h`` of the group's first
    conversation; there are fewer if that one is shorter, and none if it does not exist.
    """
    h = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    ids = turns.select("conv_id").distinct().select("conv_id", h.alias("h"), (F.col("conv_id") - F.col("conv_id") % group).alias("base"))
    openings = turns.filter((F.col("depth") <= most) & (F.col("conv_id") % group == 0)).withColumnRenamed("conv_id", "base")
    given = ids.join(openings, "base").filter(F.col("depth") <= F.col("h"))
    lengths = given.groupBy("conv_id").agg(F.count(F.lit(1)).alias("given"))
    own = turns.join(ids.join(lengths, "conv_id", "left"), "conv_id").filter(F.col("depth") > F.col("h"))
    own = own.withColumn("depth", F.col("depth") - F.col("h") + F.coalesce("given", F.lit(0)))
    columns = ("conv_id", "depth", "a", "b", "words")
    alone = ids.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in columns[1:]))
    return given.select(*columns).unionByName(own.select(*columns)).unionByName(alone)


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The tree of all ``conversations``, each with the opening of its group of twenty."""
    turns = Stages(spark).write(ordered_turns(read_table(spark, folder, "conversations")))
    return prefix_tree(with_shared_openings(turns))
