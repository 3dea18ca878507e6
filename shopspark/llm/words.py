"""Whole texts as numbered words, a slice of rows at a time.

Functions here run inside Spark tasks on Arrow batches. A word is a run of
characters other than the six ASCII white-space characters; only A-Z is
lower-cased. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: Text bytes and rows that a task holds as words at once; a longer text is a slice of its own.
SLICE_BYTES = 6_000_000
SLICE_ROWS = 60_000


class Words(NamedTuple):
    """Row ``i`` of a slice owns ``ids[starts[i]:starts[i + 1]]``, positions in ``distinct``."""

    ids: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + size, side="right"))
            stop = min(max(stop, start + 1), start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop
            # Arrow keeps freed memory for itself, which adds up over the workers of an executor.
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split every text of a slice and number the distinct words."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, starts = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not full.all():  # white space at either end of a text leaves an empty part
        flat = flat.filter(pa.array(full))
        starts = np.concatenate(([0], np.cumsum(full)))[starts]
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), starts, coded.dictionary)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words in each text."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(len(texts), np.int64)
    space = _SPACE[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    begins = ~space
    begins[1:] &= space[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = ~space[first]
    before = np.concatenate(([0], np.cumsum(begins, dtype=np.int32)))
    return np.diff(before[offsets]).astype(np.int64)


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(distinct):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``width``-word shingles of each row, sorted by hash, and their rows.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    tokens, rows = word_hashes(words.distinct)[words.ids], words.rows()
    lengths, ends = np.diff(words.starts), words.starts[1:]
    factors = scramble(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(tokens)
    full = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        full[: max(0, n - k)] += tokens[k:] * factors[k]
    inside = np.arange(n) + width <= ends[rows] if n else np.empty(0, bool)
    hashes, owners = [full[inside]], [rows[inside]]
    for length in range(1, width):
        (short,) = np.nonzero(lengths == length)
        if len(short):
            first = words.starts[short]
            value = np.full(len(short), length, dtype=np.uint64)
            for k in range(length):
                value += tokens[first + k] * factors[k]
            hashes.append(value)
            owners.append(short)
    hashes, owners = scramble(np.concatenate(hashes)), np.concatenate(owners)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    if len(hashes):
        new = np.ones(len(hashes), bool)
        # Rows of one hash need their order for repeats to be neighbours; it holds
        # except where short rows were appended, whose hashes are single.
        new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
        hashes, owners = hashes[new], owners[new]
    return hashes, owners


def shrink(values: np.ndarray, ordered: bool = False) -> bytes:
    """Numbers as compressed bytes; ``ordered`` ones as the steps between them."""
    if ordered and len(values):
        values = np.append(values[:1], np.diff(values))
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unshrink(data: bytes, kind: type, ordered: bool = False) -> np.ndarray:
    """The numbers that ``shrink`` compressed."""
    flat = np.frombuffer(zstandard.decompress(data), np.uint8)
    values = np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ordered else values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
