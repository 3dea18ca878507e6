"""Pack tokenised texts into training sequences next to lexically similar texts.

How many texts hold each word is counted over all texts. The texts are then put in
order by their rarest shared words, so that similar ones lie side by side wherever
they came from. Every few megabytes in this
order are a shard with an inverted BM25 index. A seed text opens a sequence; its
best-ranked unused neighbours fill it, then further seeds and theirs. A text that does not fit is cut, and its
rest opens the next sequence as the new seed, so only the last sequence of a shard is padded.
"""

from __future__ import annotations

import base64
import os
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.words import ranges, slices, word_hashes
from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

#: Text bytes of a shard; a longer text is a shard of its own.
SHARD_BYTES = 4_000_000
#: Text bytes whose words are counted or looked up at once.
SLICE = 2_000_000
#: Counters for the texts that hold a word; words whose hashes meet share one.
COUNTERS = 1 << 20
#: BM25 saturation of repeated words and weight of a text's length.
K1, B = 1.5, 0.75

#: How the vocabulary's tokenizer cuts text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the tokenizer knows it.
SPACE = r"[\s\x0b\x1c-\x1f\x85\pZ]"


class Pieces(NamedTuple):
    """Row ``i`` owns ``codes[starts[i]:starts[i + 1]]``, positions in ``distinct``: its text between blanks."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def counters(self) -> np.ndarray:
        """The counter of each distinct piece."""
        return (word_hashes(self.distinct) & np.uint64(COUNTERS - 1)).astype(np.int64)


def cut_pieces(texts: pa.Array) -> Pieces:
    parts = pc.split_pattern(texts, " ")
    coded = parts.flatten().dictionary_encode()
    return Pieces(coded.indices.to_numpy(), parts.offsets.to_numpy().astype(np.int64), coded.dictionary)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and the number of bytes that each token stands for."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    widths = np.zeros(max(ranks.values()) + 1, np.int64)
    widths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), widths


def token_ids(texts: pa.Array, pieces: Pieces, path: str) -> list[np.ndarray]:
    """Token ids of each text.

    The tokenizer always cuts before a blank that a visible character follows, so
    the distinct pieces between blanks are encoded once, all in one go. Texts with
    other white space after a blank are encoded as a whole.
    """
    encoding, widths = _tokenizer(path)
    encode = lambda x: np.array(encoding.encode_ordinary(x), np.uint32)
    names, (codes, starts, distinct) = pieces.distinct.to_numpy(zero_copy_only=False), pieces
    visible = ~pc.match_substring_regex(distinct, f"^({SPACE}|$)").to_numpy(zero_copy_only=False)
    pool = encode("".join(f" {name}" for name in names[visible]))
    # A token ends wherever a piece does.
    ends = np.cumsum(pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)[visible] + 1)
    stops = np.searchsorted(np.cumsum(widths[pool]), ends) + 1
    sizes = np.zeros(len(names), np.int64)
    sizes[visible] = np.diff(stops, prepend=0)
    begins = np.cumsum(sizes) - sizes
    whole = pc.match_substring_regex(texts, f" ({SPACE}|$)").to_numpy(zero_copy_only=False)
    out = []
    for i, odd in enumerate(whole):
        a, b = starts[i], starts[i + 1]
        if odd:
            out.append(encode(texts[i].as_py()))
        else:
            rest = codes[a + 1 : b]
            out.append(np.concatenate((encode(names[codes[a]]), pool[ranges(begins[rest], sizes[rest])])) if b > a else encode(""))
    return out


class Neighbours:
    """An inverted BM25 index over ``(row, term)`` occurrences.

    ``rarity`` is the weight of each term and ``mean`` the mean length of a text, both over all shards.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, n: int, rarity: np.ndarray, mean: float):
        lengths = np.bincount(rows, minlength=n)
        keys, times = np.unique(terms.astype(np.int64) * n + rows, return_counts=True)
        terms, self.rows = keys // n, keys % n
        spread = np.bincount(terms)
        self.starts, self.spread = np.cumsum(spread) - spread, spread
        # Words in more than half of a shard do not tell its texts apart and drop out.
        rarity = np.where(spread * 2 <= max(n, 2), rarity[: len(spread)], 0.0)
        norm = K1 * (1 - B + B * lengths / max(mean, 1e-9))
        self.weights = rarity[terms] * times * (K1 + 1) / (times + norm[self.rows])
        useful = rarity[terms] > 0
        order = np.argsort(self.rows[useful], kind="stable")
        self.terms = terms[useful][order]
        self.ends = np.cumsum(np.bincount(self.rows[useful], minlength=n))
        self.n = n

    def scores(self, row: int) -> np.ndarray:
        terms = self.terms[self.ends[row - 1] if row else 0 : self.ends[row]]
        at = ranges(self.starts[terms], self.spread[terms])
        return np.bincount(self.rows[at], self.weights[at], self.n)


def fill_sequences(sizes: np.ndarray, index: Neighbours, length: int) -> list[tuple[int, int, int, int, int]]:
    """``(row, start, length, sequence, offset)`` of every piece.

    A seed's neighbours are used down to half the score of its best one; then the
    next unused row is a seed, so that weak matches do not part other neighbours.
    """
    free, order, scores, least = np.ones(len(sizes), bool), 0, None, 0.0
    pieces, sequence, offset, row = [], 0, 0, -1
    for _ in range(len(sizes)):
        seed = scores is None
        if not seed:
            row = int(np.argmax(np.where(free, scores, -1.0)))
            seed = scores[row] <= least
        if seed:
            while not free[order]:
                order += 1
            row = order
        free[row] = False
        start, size = 0, int(sizes[row])
        while start < size:
            take = min(size - start, length - offset)
            pieces.append((row, start, take, sequence, offset))
            start, offset = start + take, offset + take
            if offset == length:
                # The rest of a text opens the next sequence as its seed.
                sequence, offset, seed = sequence + 1, 0, start < size
        if seed:
            scores = index.scores(row)
            least = float(np.max(scores, where=free, initial=0.0)) / 2
        elif offset == 0:
            scores = None
    return pieces


def _count(batches):
    """Texts with a word of each counter; behind the counters: all texts and their pieces."""
    counts = np.zeros(COUNTERS + 2, np.int64)
    for part in slices(batches, size=SLICE):
        pieces = cut_pieces(part["text"])
        held = pd.unique(pieces.rows() * len(pieces.distinct) + pieces.codes) % max(len(pieces.distinct), 1)
        counts[:COUNTERS] += np.bincount(pieces.counters()[held], minlength=COUNTERS)
        counts[COUNTERS:] += part.num_rows, len(pieces.codes)
    (some,) = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["counter", "n"])


def _route(counts, least: int):
    """Adds two of the rarest counters of each text that at least ``least`` texts have.

    Counters of about equal counts come in the order of their number: if the very
    rarest came first, texts on one subject would rarely agree on a word.
    """
    none = np.iinfo(np.int64).max

    def run(batches):
        rank = np.log2(np.maximum(counts.value, 1)).astype(np.int64)
        order = np.where(counts.value >= least, rank * COUNTERS + np.arange(COUNTERS), none)
        for part in slices(batches, size=SLICE):
            pieces = cut_pieces(part["text"])
            place = order[pieces.counters()][pieces.codes]
            # An empty text has one empty piece, so every row has a piece.
            first = np.minimum.reduceat(place, pieces.starts[:-1])
            place[place == first[pieces.rows()]] = none
            second = np.minimum.reduceat(place, pieces.starts[:-1])
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(first), pa.array(second)], names=["id", "text", "place", "first", "second"])

    return run


def _pack_shard(part: pa.RecordBatch, path: str, end: int, length: int, rarity: np.ndarray, mean: float, free: int) -> pa.RecordBatch:
    """The pieces of one shard, whose sequences are numbered from ``free`` on."""
    pieces = cut_pieces(part["text"])
    ids = [np.append(x, np.uint32(end)).astype("<u4") for x in token_ids(part["text"], pieces, path)]
    sizes = np.array([len(x) for x in ids])
    index = Neighbours(pieces.rows(), pieces.codes, len(ids), rarity[pieces.counters()], mean)
    placed = fill_sequences(sizes, index, length)
    row, start, size, sequence, offset = np.array(placed, np.int64).T
    crc = np.array([zlib.crc32(ids[r][s : s + n].tobytes()) for r, s, n, _, _ in placed], np.int64)
    columns = [part["id"].take(pa.array(row)), *map(pa.array, (start, size, crc, sizes[row], sequence + free, offset))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def _pack(path: str, end: int, length: int, counts, texts: int, mean: float):
    def run(batches):
        held = np.minimum(counts.value, texts)
        rarity = np.maximum(np.log((texts - held + 0.5) / (held + 0.5)), 0.0)
        del held
        free = TaskContext.get().partitionId() << 32
        for part in slices(batches, size=SHARD_BYTES):
            # A call of its own, so that the index of one shard is gone before the next is built.
            packed = _pack_shard(part, path, end, length, rarity, mean, free)
            free = packed["sequence_id"][-1].as_py() + 1
            yield packed

    return run


def pack_texts(docs: DataFrame, vocabulary: str, end: int = 1, length: int = 2048) -> DataFrame:
    """Pieces of ``docs(id long, text string)`` in sequences of ``length`` tokens.

    ``vocabulary`` is the path of a byte-level BPE rank file that every executor
    can read. Each text is its token ids, then ``end``. Null and empty texts are
    the end token alone; rows may repeat and ids may be null.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # At most COUNTERS rows and two, whatever the input.
    found = docs.select("text").mapInArrow(_count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS + 2, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    texts, pieces = counts[COUNTERS:].tolist()
    shared = spark.sparkContext.broadcast(counts[:COUNTERS])
    # In a large corpus, words that occur once or twice fill every counter alike; a shared word must stand out from them.
    least = 2 + 2 * int(np.median(counts[:COUNTERS]))
    # The place in the input parts texts that have their rarest words in common, so no partition grows with their number.
    placed = docs.withColumn("place", F.monotonically_increasing_id())
    routed = Stages(spark).write(placed.mapInArrow(_route(shared, least), "id long, text string, place long, first long, second long"))
    order = ["first", "second", "place"]
    return routed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text").mapInArrow(
        _pack(vocabulary, end, length, shared, texts, pieces / max(texts, 1)),
        "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).withColumnRenamed("id", "doc_id")
