"""The tree of shared openings against one built from nested lists."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shopspark.llm import prefix_tree

from .helpers import words

SCHEMA = "conv_id long, turn long, role string, text string"


def _tree(conversations):
    members, ends, below = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
            if d:
                below[turns[: d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(words(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        saved[node] = own + sum(saved[x] for x in below[node])
    return sorted(
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(below[k]), leaves[k], saved[k],
         hashlib.sha256(",".join(map(str, sorted(ends.get(k, [])))).encode()).hexdigest())
        for k, m in members.items()
    )


def _ordered(rows):
    out = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            out[c].append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: tuple((role, text) for _, role, text in sorted(x)) for c, x in out.items()}


# Made-up chat turns: copies, shared openings, prefixes of others, equal and missing turn numbers.
ROWS = [(c, t, "user" if t % 2 == 0 else "bot", f"turn {t} " + "x " * (c % 3 if t > 3 else 0)) for c in range(12) for t in range(3 + c % 5)]
ROWS += [(20 + c, t, "user", "hello there") for c in range(4) for t in range(7)]
ROWS += [(30, None, "user", "first"), (30, 0, None, "second"), (30, 0, "", "a third"), (30, 0, "", None), (30, 0, "", None)]
ROWS += [(31, 5, "", "long " * 5000), (None, 0, "user", "in no conversation"), (-3, 0, "user", "turn 0 "), (2**40, 0, "user", "turn 0 ")]


@pytest.mark.parametrize("block,shard", [(4096, 400_000), (2, 400_000), (3, 5)])
def test_tree_equals_nested_lists(spark, monkeypatch, block, shard):
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    monkeypatch.setattr(prefix_tree, "SHARD", shard)
    frame = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    got = prefix_tree.prefix_tree(prefix_tree.ordered_turns(frame)).collect()
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(_tree(_ordered(ROWS)), key=key)


def test_shared_openings(spark):
    rows = [(c, t, "user", f"{c}:{t}") for c in (*range(25), 41, 65) for t in range(1 + c % 4)]
    own = _ordered(rows)
    want = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        want[c] = own.get(c - c % 20, ())[:h] + turns[h:]
    assert () in want.values()  # one has no turn left
    turns = prefix_tree.ordered_turns(spark.createDataFrame(rows, SCHEMA))
    got = prefix_tree.prefix_tree(prefix_tree.with_shared_openings(turns)).collect()
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got), key=key) == sorted(_tree(want), key=key)


def test_no_conversations(spark):
    turns = prefix_tree.ordered_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_tree.prefix_tree(turns).count() == 0


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(5)
    digests = rng.integers(0, 2**63, (5000, 2)).astype(np.uint64)
    digests[::7, 0] = 11  # half a digest may repeat
    table = prefix_tree.SlotTable(np.concatenate([digests, digests[:100]]))
    assert sorted(table.find(digests)) == list(range(5000))
    assert (table.find(digests + np.uint64(1)) == -1).all()
