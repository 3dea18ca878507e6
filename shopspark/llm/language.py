"""Language of whole texts by cross-parsing.

For every language a suffix automaton holds all substrings of the words that are most
frequent in its labelled texts. A text is read as the fewest phrases, each the longest piece that occurs
in that sample; a text of the same language needs fewer and longer phrases. The
language with the fewest phrases, each weighted by the bits that point into its
sample, wins. Phrases end at word borders, so each distinct word of a slice is
parsed once and texts add up their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopspark.llm.samples import held_out
from shopspark.llm.words import slices, split_words
from shopspark.sources.folders import read_table

#: Characters of distinct words, frequent ones first, that an automaton holds.
SAMPLE_CHARACTERS = 40_000
#: Words that a task remembers between slices.
REMEMBERED = 120_000
SLICE = 3_000_000


class SuffixAutomaton:
    """All substrings of a text; ``next[state]`` maps a character to the following state."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(length)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = new
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(length)
                    self.next.append(dict(self.next[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new

    def phrases(self, text: str) -> int:
        """The number of longest matches that make up ``text``; an unknown character is one."""
        steps, state, count = self.next, 0, 1
        for c in text:
            after = steps[state].get(c)
            if after is None:
                count += state != 0
                after = steps[0].get(c, 0)
                count += after == 0
            state = after
        return count - (state == 0)


def sample_texts(labelled: DataFrame) -> dict[str, str]:
    """For each language of ``labelled(id, text, lang)``, the frequent words of all its texts in one string."""
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    words = usable.select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    counts = words.groupBy("lang", "word").count().filter(F.col("word").rlike(r"\p{L}"))
    frequent = Window.partitionBy("lang").orderBy(F.col("count").desc(), "word")
    # A word takes two characters at least, so each task can leave out all words beyond this place.
    counts = counts.withColumn("place", F.row_number().over(frequent)).filter(F.col("place") <= SAMPLE_CHARACTERS // 2)
    counts = counts.withColumn("end", F.sum(F.length("word") + 1).over(frequent)).filter(F.col("end") < SAMPLE_CHARACTERS)
    out: dict[str, str] = {}
    for row in counts.orderBy("lang", F.col("count").desc(), "word").select("lang", "word").collect():
        out[row.lang] = out.get(row.lang, " ") + row.word + " "
    return out


def _parse(samples: dict[str, str], shared, keep_text: bool):
    langs = list(samples)
    bits = np.array([np.log2(len(x)) for x in samples.values()])

    def run(batches):
        automata, known = shared.value, {}
        for piece in slices(batches, size=SLICE):
            texts = pc.fill_null(piece["text"], "")
            words = split_words(pc.utf8_lower(texts), lower=False)
            if len(known) > REMEMBERED:
                known.clear()
            costs = np.empty((len(words.distinct), len(langs)), np.float32)
            for i, word in enumerate(words.distinct.to_pylist()):
                cost = known.get(word)
                if cost is None:
                    framed = f" {word} "
                    cost = known[word] = [a.phrases(framed) for a in automata]
                costs[i] = cost
            total = np.zeros((piece.num_rows, len(langs)))
            sizes = np.diff(words.starts)
            for k in range(len(langs)):
                if len(words.ids):
                    total[sizes > 0, k] = np.add.reduceat(costs[words.ids, k], words.starts[:-1][sizes > 0], dtype=np.float64)
            total *= bits
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            if langs:
                best = total.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(total.min(axis=1, keepdims=True) - total, -500)).sum(axis=1)
            else:
                best, share, letters = np.zeros(len(sizes), int), np.zeros(len(sizes)), letters & False
            needed = np.zeros(len(sizes))
            if langs and len(words.ids):
                # Numbers and codes are alike in all languages, so only words without digits count.
                plain = pc.match_substring_regex(words.distinct, r"^\PN*\pL\PN*$").to_numpy(zero_copy_only=False)
                size = np.where(plain, pc.utf8_length(words.distinct).to_numpy() + 1, 0)
                first = words.starts[:-1][sizes > 0]
                cost = costs[words.ids, np.repeat(best, sizes)] * plain[words.ids]
                needed[sizes > 0] = np.add.reduceat(cost, first, dtype=np.float64) / np.maximum(np.add.reduceat(size[words.ids], first), 1)
            found = [langs[b] if x else "und" for b, x in zip(best, letters, strict=True)]
            names = [c for c in piece.schema.names if keep_text or c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(piece[c] for c in names), pa.array(found, pa.string()), pa.array(np.where(letters, share, 0.0)), pa.array(needed)],
                names=[*names, "lang_pred", "score", "phrases"],
            )

    return run


def identify_languages(docs: DataFrame, samples: dict[str, str], keep_text: bool = False) -> DataFrame:
    """Replace ``text`` (or, with ``keep_text``, follow it) by ``lang_pred``, ``score`` and ``phrases``.

    ``score`` is the winner's share of probability; ``phrases`` are those per character that the
    winner's sample needs for words without digits: under a half in its own language, about one
    for letters that it lacks.

    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if there are no samples. Other columns pass, but for those with the new
    names; ties go to the language first in order.
    """
    rest = [f for f in docs.schema if f.name not in ("text", "lang_pred", "score", "phrases")]
    kept = [docs.schema["text"]] if keep_text else []
    schema = T.StructType([*rest, *kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("phrases", T.DoubleType())])
    # Workers forget a broadcast once their tasks no longer use it.
    shared = docs.sparkSession.sparkContext.broadcast([SuffixAutomaton(x) for x in samples.values()])
    return docs.select(*(f"`{f.name}`" for f in rest), "text").mapInArrow(_parse(samples, shared, keep_text), schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", "lang", held_out("doc_id", 5).alias("held_out"))
    samples = sample_texts(docs.filter("not held_out").select("id", "text", "lang"))
    found = identify_languages(docs.select("id", "text", "held_out"), samples)
    return found.select(F.col("id").alias("doc_id"), "held_out", "lang_pred", "score")
