"""Find passages of benchmark items in a corpus, reworded ones included.

Texts are read as overlapping passages. A randomised singular value decomposition
of the TF-IDF matrix of all passages, computed by partial sums in every task, gives a
latent space in which items and passages are compared by cosine. Runs of words that
an item and a text share make candidates as well, however common the words are.
Candidates are then checked word by word: within a stretch little longer than the item, the longest
common subsequence must cover most of it, or a large part together with the item's last words, its
answer. Items of a few words must stand in the text as they are.

The columns of the matrix are the words of the benchmark; no other word can speak
for a copy. Texts are read once and kept as the numbers of these words.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.words import scramble, slices, split_words
from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

#: Words from one passage start to the next; a passage spans three such steps, and an item is
#: looked for in pieces of at most two, so that some passage holds each piece whole.
STEP = 32
#: Dimensions of the latent space, and the least cosine of a candidate.
DIMENSIONS, COSINE = 64, 0.5
#: Share of an item's words, in order, that a copy has; and a reworded copy that keeps the answer.
COPY, REWORDED = 0.8, 0.55
#: Share of the rarer half of an item's words that a reworded copy has as well.
RARE = 0.4
#: Words at the end of an item that count as its answer, and words of a run that makes a candidate.
ANSWER, RUN = 3, 8
#: Share of passages from which on a word says little about the topic; its weight never reaches 0.
COMMON = 0.03
#: Items compared in one pass; longer lists take several.
ITEMS = 20_000
#: Text bytes that a task reads at once.
SLICE = 3_000_000

_EDGES = ".,;:!?\"'()[]{}"


class Items(NamedTuple):
    """Benchmark items as word numbers, cut into pieces of up to two steps."""

    vocabulary: pa.Array
    ids: list[int]
    words: list[np.ndarray]
    places: list[dict[int, int]]
    pieces: list[tuple[int, int, int]]  # item, start, end
    runs: dict[int, list[tuple[int, int]]]  # hash of a run of words: items that hold it, and where
    short: dict[int, dict[int, list[int]]]  # by length, the hashes of items shorter than a run


def _items(rows: list[tuple[int, str]]) -> Items:
    split = split_words(pa.array([text for _, text in rows], pa.string()))
    names = pc.utf8_trim(split.distinct, characters=_EDGES).dictionary_encode()
    numbers = names.indices.to_numpy().astype(np.int32)[split.ids]
    words = [numbers[a:b] for a, b in zip(split.starts[:-1], split.starts[1:], strict=True)]
    pieces = []
    for i, own in enumerate(words):
        parts = max(1, -(-len(own) // (2 * STEP)))
        cuts = np.linspace(0, len(own), parts + 1).astype(int)
        pieces += [(i, int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]
    runs: dict[int, list[tuple[int, int]]] = {}
    short: dict[int, dict[int, list[int]]] = {}
    for i, own in enumerate(words):
        if len(own) < RUN:
            short.setdefault(len(own), {}).setdefault(int(_runs(own, len(own))[0]), []).append(i)
            continue
        hashes = _runs(own)
        for at in range(len(own) - RUN, -1, -RUN):  # from the end, so that the answer is in a run
            runs.setdefault(int(hashes[at]), []).append((i, at))
    return Items(names.dictionary, [i for i, _ in rows], words, [places(x.tolist()) for x in words], pieces, runs, short)


def _runs(numbers: np.ndarray, size: int = RUN) -> np.ndarray:
    """A hash of the ``size`` words from each place on; none for shorter texts."""
    mixed = scramble(numbers.astype(np.uint64) + np.uint64(2))
    total = np.zeros(max(0, len(numbers) - size + 1), np.uint64)
    if len(total):
        for k, factor in enumerate(scramble(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
            total += mixed[k : k + len(total)] * factor
    return total


def _encode(items):
    """Texts as vocabulary numbers (-1: another word), how often each word occurs, and the steps."""

    def run(batches):
        vocabulary = items.value.vocabulary
        seen, steps = np.zeros(len(vocabulary), np.int64), 0
        for piece in slices(batches, size=SLICE):
            words = split_words(piece["text"])
            known = pc.index_in(pc.utf8_trim(words.distinct, characters=_EDGES), vocabulary)
            numbers = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int32)[words.ids]
            seen += np.bincount(numbers + 1, minlength=len(seen) + 1)[1:]
            steps += int((-(-np.diff(words.starts) // STEP)).sum())
            offsets = pa.array(words.starts * 4, pa.int32())
            blob = pa.Array.from_buffers(pa.binary(), piece.num_rows, [None, offsets.buffers()[1], pa.py_buffer(numbers.tobytes())])
            none = pa.nulls(piece.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([piece["id"], blob, none, none], names=["id", "words", "word", "n"])
        names, counts = np.append(np.arange(len(seen)), -1), np.append(seen, steps)
        none = len(names)
        yield pa.RecordBatch.from_arrays([pa.nulls(none, pa.int64()), pa.nulls(none, pa.binary()), pa.array(names), pa.array(counts)], names=["id", "words", "word", "n"])

    return run


def _steps(starts: np.ndarray) -> tuple[np.ndarray, int]:
    """The step of each word, numbered over all rows with two empty ones after each row, and their number."""
    sizes = np.diff(starts)
    steps = -(-sizes // STEP) + 2
    begin = np.cumsum(steps) - steps
    inside = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    return np.repeat(begin, sizes) + inside // STEP, int(steps.sum())


def _embed(numbers: np.ndarray, starts: np.ndarray, table: np.ndarray, useful: np.ndarray):
    """Sums of word vectors over each passage (three steps from its first), the useful words and their steps."""
    step, count = _steps(starts)
    use = np.flatnonzero((numbers >= 0) & useful[numbers])
    step, numbers = step[use], numbers[use]
    sums = np.zeros((count, table.shape[1]), np.float32)
    if len(use):
        first = np.flatnonzero(np.concatenate(([True], step[1:] != step[:-1])))
        sizes = np.diff(np.append(first, len(step)))
        for k in range(sizes.max()):  # the next word of every step that has one, at most STEP times
            first = first[sizes > k]
            sizes = sizes[sizes > k]
            sums[step[first]] += table[numbers[first + k]]
    passages = sums.copy()
    passages[:-1] += sums[1:]
    passages[:-2] += sums[2:]
    return passages, numbers, step


def _texts(batches, limit: int = 600_000):
    """Stored texts as ``(ids, numbers, starts)``, about ``limit`` words at a time."""
    for piece in slices(batches, "words", 4 * limit):
        sizes = pc.binary_length(piece["words"]).to_numpy().astype(np.int64) // 4
        numbers = np.frombuffer(b"".join(piece["words"].to_pylist()), np.int32)
        yield piece["id"], numbers, np.concatenate(([0], np.cumsum(sizes)))


def _sketch(shared):
    """Partial sums of AᵀAΩ: each word's TF-IDF weight times the projections of its passages."""

    def run(batches):
        idf, omega = shared.value
        table, total = omega * idf[:, None], np.zeros(omega.shape, np.float32)
        for _, numbers, starts in _texts(batches):
            passages, words, step = _embed(numbers, starts, table, idf > 0)
            if not len(words):
                continue
            around = passages.copy()  # the passages that hold a step start at it or up to two before
            around[1:] += passages[:-1]
            around[2:] += passages[:-2]
            order = np.argsort(words, kind="stable")
            words = words[order]
            first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
            total[words[first]] += np.add.reduceat(around[step[order]], first)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array([(total[r] * idf[r]).astype(np.float64).tobytes() for r in rows], pa.binary())], names=["word", "sums"]
        )

    return run


def _add(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x, np.float64) for x in table["sums"].to_pylist()], axis=0)
    return pa.table({"word": table["word"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def places(words: list[int]) -> dict[int, int]:
    """The places of each word, as bits."""
    where: dict[int, int] = {}
    for i, x in enumerate(words):
        where[x] = where.get(x, 0) | 1 << i
    return where


def common_words(where: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``size`` words at ``where`` and of ``words``.

    A whole row of the usual table is one integer, which only words in both change.
    """
    full = row = (1 << size) - 1
    for x in words:
        if x in where:
            both = row & where[x]
            row = (row + both | row - both) & full
    return size - row.bit_count()


def _search(shared):
    """The items that each text holds, with the share of the item's words found in order."""

    def run(batches):
        items, idf, basis, vectors = shared.value
        table = (basis * idf[:, None]).astype(np.float32)
        listed = np.zeros(1 << 20, bool)
        listed[np.array(list(items.runs), np.uint64) >> np.uint64(44)] = True
        for ids, numbers, starts in _texts(batches):
            passages, _, _ = _embed(numbers, starts, table, idf > 0)
            norm = np.linalg.norm(passages, axis=1)
            begin = np.concatenate(([0], np.cumsum(-(-np.diff(starts) // STEP) + 2)))
            found: dict[tuple[int, int], float] = {}

            def compare(text, item, lo, hi, numbers=numbers, starts=starts, found=found):
                words = items.words[item]
                region = numbers[max(int(starts[text]), lo) : min(int(starts[text + 1]), hi)]
                if len(words) < RUN or common_words(items.places[item], len(words), region.tolist()) < REWORDED * len(words):
                    return
                rare = words[np.argsort(-idf[words], kind="stable")[: -(-len(words) // 2)]]
                width = len(words) + len(words) // 4 + 2
                for a in range(0, max(1, len(region) - width + 1), max(1, len(words) // 10)):
                    part = region[a : a + width + len(words) // 10]
                    share = common_words(items.places[item], len(words), part.tolist()) / len(words)
                    if share > found.get((text, item), 0) and (share >= COPY or share >= REWORDED and _holds(part, words[-ANSWER:]) and np.isin(rare, part).mean() >= RARE):
                        found[text, item] = share

            hashes = _runs(numbers)
            for p in np.flatnonzero(listed[hashes >> np.uint64(44)]).tolist():
                for item, at in items.runs.get(int(hashes[p]), ()):
                    text = int(np.searchsorted(starts, p, side="right")) - 1
                    if p + RUN <= starts[text + 1] and found.get((text, item), 0) < 1:
                        compare(text, item, p - at - STEP, p - at + len(items.words[item]) + STEP)
            for size, own in items.short.items():
                hashes = _runs(numbers, size)
                for p in np.flatnonzero(np.isin(hashes, np.array(list(own), np.uint64))).tolist():
                    text = int(np.searchsorted(starts, p, side="right")) - 1
                    if p + size <= starts[text + 1]:
                        found |= dict.fromkeys(((text, item) for item in own[int(hashes[p])]), 1.0)
            for lo in range(0, len(passages), 20_000):
                near = passages[lo : lo + 20_000] @ vectors.T >= COSINE * np.maximum(norm[lo : lo + 20_000], 1e-9)[:, None]
                for p, k in zip(*np.nonzero(near), strict=True):
                    text = int(np.searchsorted(begin, p + lo, side="right")) - 1
                    item, a, b = items.pieces[k]
                    if found.get((text, item), 0) == 1:
                        continue
                    at = int(starts[text]) + (int(p) + lo - int(begin[text])) * STEP
                    # The passage and what the rest of the item may take up around it.
                    compare(text, item, at - a - STEP, at + 3 * STEP + len(items.words[item]) - b + STEP)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([t for t, _ in found])), pa.array([items.ids[i] for _, i in found], pa.int64()), pa.array(list(found.values()))],
                    names=["id", "item_id", "share"],
                )

    return run


def _holds(region: np.ndarray, words: np.ndarray) -> bool:
    """Whether ``words`` stand in ``region`` one after the other."""
    if len(region) < len(words):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(region, len(words)) == words).all(axis=1).any())


def _find(docs: DataFrame, rows: list[tuple[int, str]]) -> DataFrame:
    spark, stages = docs.sparkSession, Stages(docs.sparkSession)
    items = _items(rows)
    encoded = stages.write(docs.select("id", "text").mapInArrow(_encode(spark.sparkContext.broadcast(items)), "id long, words binary, word long, n long"))
    seen = dict(encoded.filter("word is not null").groupBy("word").agg(F.sum("n")).collect())
    steps = max(seen.pop(-1, 0), 1)
    counts = np.array([seen.get(i, 0) for i in range(len(items.vocabulary))], float)
    # An item whose copies fill the corpus has common words only, so each word keeps some weight.
    idf = np.log1p(COMMON * (steps + 1) / (counts + 1)).astype(np.float32)

    omega = np.random.default_rng(7).standard_normal((len(idf), DIMENSIONS)).astype(np.float32)
    texts = encoded.filter("words is not null").select("id", "words")
    sums = texts.mapInArrow(_sketch(spark.sparkContext.broadcast((idf, omega))), "word long, sums binary")
    total = np.zeros(omega.shape)
    for word, own in sums.groupBy("word").applyInArrow(_add, "word long, sums binary").toLocalIterator():
        total[word] = np.frombuffer(own, np.float64)
    # The items are rows of the matrix too, as heavy together as the corpus, so that the space holds them.
    matrix = np.zeros((len(items.pieces), len(idf)))
    for k, (i, a, b) in enumerate(items.pieces):
        np.add.at(matrix[k], items.words[i][a:b], 1.0)
    matrix *= idf
    own = matrix.T @ (matrix @ omega)
    total += own * (np.linalg.norm(total) / max(np.linalg.norm(own), 1e-9))
    basis = np.linalg.svd(total, full_matrices=False)[0].astype(np.float32)
    vectors = matrix @ basis
    vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    found = texts.mapInArrow(_search(spark.sparkContext.broadcast((items, idf, basis, vectors))), "id long, item_id long, share double")
    result = stages.write(found)
    stages.drop(encoded)
    return result


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``id``, ``item_id`` and ``share`` for every text of ``docs(id, text)`` that holds an item.

    ``benchmark(item_id, text)`` is a list that fits on the driver. ``share`` is the
    part of the item's words found in order. Items without words match nothing;
    null and empty texts hold nothing. Repeated rows are reported as often.
    """
    rows = [tuple(r) for r in benchmark.select("item_id", "text").filter(F.trim("text") != "").orderBy("item_id").collect()]
    rows = [r for r in rows if r[1].split()]
    if not rows:
        return docs.sparkSession.createDataFrame([], "id long, item_id long, share double")
    return functools.reduce(DataFrame.unionByName, [_find(docs, rows[k : k + ITEMS]) for k in range(0, len(rows), ITEMS)])


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` that hold an item of ``benchmark``, one row per document and item."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")
