"""Toxicity of whole texts, disguised words included.

A disguised word is a noisy form of an intended one: digits and signs stand for
letters, letters repeat, dots or spaces separate them. Each such token is a
lattice of possible characters; the Viterbi algorithm finds the likeliest path
under a character model of plain words. The restored words are then scored.

Evidence is learned from all labelled texts: how much more often a word, or a start
of words, occurs in toxic than in other texts. A text is as toxic as its
strongest evidence, put on a probability scale by a logistic fit on labelled
texts that the evidence was not counted on. Distinct words of a slice are
restored and scored once.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopspark.llm.samples import held_out
from shopspark.llm.words import Words, slices, split_words
from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

#: Labelled texts that must hold a word or word start before it counts as evidence.
SUPPORT = 4
#: Lengths of the word starts that can be evidence.
STARTS = range(4, 11)
SLICE = 8_000_000
#: Words and word starts that a task counts before it passes the counts on.
COUNTED = 500_000

#: Letters that a sign or digit may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Signs that only separate the letters of a word.
SEPARATORS = ".-_*~'`^,:;/\\#%&="
EDGES = ".,;:!?\"'()[]{}<>#%&*|~…«»“”„-_=+/\\"
#: Log probabilities of the channel: a sign kept as it is, replaced, dropped, and a repeat dropped.
KEPT, REPLACED, DROPPED, REPEATED = -6.0, -0.7, -0.4, -0.4

_DISGUISED = r"\pL.*[^\pL].*\pL|[0-9@$!|+(€£].*\pL|\pL.*[0-9@$!|+(€£]|" + "|".join(f"{c}{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz")

_REPEATS = re.compile(r"(.)\1{3,}", re.DOTALL)


class CharacterModel:
    """Three-character model of plain words with add-one backing off."""

    def __init__(self, words: Counter):
        self.three, self.two, self.one = Counter(), Counter(), Counter()
        for word, n in words.items():
            framed = f"^^{word}$"
            for i in range(2, len(framed)):
                self.three[framed[i - 2 : i + 1]] += n
                self.two[framed[i - 2 : i]] += n
                self.one[framed[i]] += n
        self.total = sum(self.one.values())

    @classmethod
    def of_counts(cls, three: Counter) -> CharacterModel:
        """The model of words whose runs of three characters, with ``^^`` before and ``$`` behind, were counted."""
        model = cls(Counter())
        for run, n in three.items():
            model.three[run] += n
            model.two[run[:2]] += n
            model.one[run[2]] += n
        model.total = sum(model.one.values())
        return model

    def log(self, before: str, c: str) -> float:
        low = (self.one[c] + 0.5) / (self.total + 500)
        return log((self.three[before + c] + 2 * low) / (self.two[before] + 2))


def restore(token: str, model: CharacterModel, several: bool = False) -> str:
    """The likeliest plain word behind ``token``: Viterbi over (last two characters) states.

    With ``several``, words may end and begin anywhere; spaces part them in the result.
    """
    paths = {"^^": (0.0, "")}
    last = ""
    for c in token:
        after: dict[str, tuple[float, str]] = {}
        choices = [(x, REPLACED) for x in LOOKALIKES.get(c, "")]
        choices.append((c, 0.0 if c.isalpha() else KEPT))
        if c in SEPARATORS or c in LOOKALIKES and not c.isalnum():
            choices.append(("", DROPPED))
        if c == last:
            choices.append(("", REPEATED))
        for state, (score, text) in paths.items():
            for x, cost in choices:
                new = state[1] + x if x else state
                value = score + cost + (model.log(state, x) if x else 0.0)
                if new not in after or value > after[new][0]:
                    after[new] = (value, text + x)
        if several:
            score, text = max((score + model.log(state, "$"), text) for state, (score, text) in after.items())
            if score > after.get("^^", (-np.inf, ""))[0]:
                after["^^"] = (score, text + " ")
        paths, last = after, c
    ends = {state: 0.0 if several and state == "^^" else model.log(state, "$") for state in paths}
    return max((score + ends[state], text) for state, (score, text) in paths.items())[1]


def spelled_out(words: Words) -> list[tuple[int, str]]:
    """``(row, joined word)`` of every run of three or more single characters, as in ``b a d``."""
    single = pc.equal(pc.utf8_length(words.distinct), 1).to_numpy(zero_copy_only=False)
    if not len(words.ids) or not single.any():
        return []
    flag, rows = single[words.ids], words.rows()
    inner = np.concatenate(([False], flag[1:] & flag[:-1] & (rows[1:] == rows[:-1])))
    begins = np.flatnonzero(flag & ~inner)
    ends = np.append(np.flatnonzero(flag & ~np.append(inner[1:], False)), len(flag)) + 1
    return [
        (int(rows[a]), "".join(words.distinct.take(pa.array(words.ids[a:b])).to_pylist()))
        for a, b in zip(begins, ends, strict=False)
        if b - a > 2
    ]


def restored(texts: pa.Array, model: CharacterModel) -> tuple[Words, list[tuple[int, str]]]:
    """The restored words of a slice, and words spelled out letter by letter with their rows."""
    words = split_words(pc.utf8_lower(pc.fill_null(texts, "")), lower=False)
    extra = [(row, word.strip(EDGES)) for row, x in spelled_out(words) for word in restore(x, model, several=True).split()]
    plain = pc.utf8_trim(words.distinct, characters=EDGES)
    odd = np.flatnonzero(pc.match_substring_regex(plain, _DISGUISED).to_numpy(zero_copy_only=False))
    if len(odd):
        names = plain.to_numpy(zero_copy_only=False).copy()
        for i in odd:
            names[i] = restore(_REPEATS.sub(r"\1\1\1", names[i]), model)
        plain = pa.array(names, pa.string())
    return Words(words.ids, words.starts, plain), extra


class Evidence(NamedTuple):
    """Log odds of whole words and of word starts by length; the logistic scale; the character model."""

    whole: dict[str, float]
    starts: dict[int, dict[str, float]]
    slope: float
    shift: float
    model: CharacterModel

    def of(self, words: pa.Array) -> np.ndarray:
        best = np.zeros(len(words))
        for table, pieces in ((self.whole, words), *((t, pc.utf8_slice_codeunits(words, 0, n)) for n, t in self.starts.items())):
            if table:
                at = pc.fill_null(pc.index_in(pieces, pa.array(list(table))), -1).to_numpy(zero_copy_only=False)
                best = np.maximum(best, np.append(list(table.values()), 0.0)[at])
        return best

    def texts(self, texts: pa.Array) -> np.ndarray:
        """The strongest evidence in each text, 0 if there is none."""
        words, extra = restored(texts, self.model)
        value, out, sizes = self.of(words.distinct), np.zeros(len(texts)), np.diff(words.starts)
        if len(words.ids):
            out[sizes > 0] = np.maximum.reduceat(value[words.ids], words.starts[:-1][sizes > 0])
        if extra:
            np.maximum.at(out, [row for row, _ in extra], self.of(pa.array([x for _, x in extra], pa.string())))
        return out


def _odds(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log odds of strings by the texts of either class that hold them, lowered by one standard error."""
    other = clean + 0.5
    return F.log((toxic + 0.5) / (n_toxic + 1)) - F.log(other / (n_clean + 1)) - F.sqrt(F.try_divide(F.lit(1.0), toxic) + 1 / other)


def _presence(model):
    """How many texts of each class hold a word, counted per task; ``^`` marks a word start."""

    def counted(counts):
        for label, own in counts.items():
            if own:
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(own), pa.int32()), pa.array(list(own), pa.string()), pa.array(list(own.values()), pa.int64())], names=["toxic", "x", "n"])
                own.clear()

    def run(batches):
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for piece in slices(batches):
            words, _ = restored(piece["text"], model.value)
            names, labels = words.distinct.to_pylist(), piece["toxic"].to_pylist()
            for i, label in enumerate(labels):
                own = {names[k] for k in np.unique(words.ids[words.starts[i] : words.starts[i + 1]])}
                counts[label].update(own)
                counts[label].update({f"^{w[:n]}" for w in own for n in STARTS if len(w) >= n})
            if sum(map(len, counts.values())) > COUNTED:
                yield from counted(counts)
        yield from counted(counts)

    return run


def _plain_words(batches):
    counts: Counter = Counter()
    for piece in slices(batches):
        words = split_words(pc.utf8_lower(pc.fill_null(piece["text"], "")), lower=False)
        n = np.bincount(words.ids, minlength=len(words.distinct))
        plain = pc.utf8_trim(words.distinct, characters=EDGES)
        keep = pc.match_substring_regex(plain, r"^\pL+$").to_numpy(zero_copy_only=False)
        for word, count in zip(plain.filter(pa.array(keep)).to_pylist(), n[keep], strict=True):
            counts[word] += int(count)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["x", "n"])


def _measured(evidence):
    def run(batches):
        for piece in slices(batches, size=SLICE):
            value = pa.array(evidence.value.texts(piece["text"]))
            names = [c for c in piece.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in names), value], names=[*names, "evidence"])

    return run


def learn_toxicity(labels: DataFrame, docs: DataFrame) -> Evidence:
    """Learn from every text of ``docs(id, text)`` that ``labels(id, toxic)`` marks as 0 or 1."""
    spark, stages = docs.sparkSession, Stages(docs.sparkSession)
    known = labels.filter("toxic in (0, 1) and id is not null").select("id", F.col("toxic").cast("int").alias("toxic")).distinct()
    # There may be as many labels as texts, too many for every task to hold.
    texts = stages.write(docs.filter("text is not null").join(known.hint("merge"), "id").select("text", "toxic", (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).alias("fit")))
    # Toxic texts hold ordinary words too, and insults often enough to be as likely as those.
    plain = texts.filter("toxic = 1").mapInArrow(_plain_words, "x string, n long").groupBy("x").agg(F.sum("n").alias("n")).filter("n > 1")
    threes = plain.select(F.explode(F.expr("transform(sequence(1, length(x) + 1), i -> substring(concat('^^', x, '$'), i, 3))")).alias("three"), "n")
    model = CharacterModel.of_counts(Counter(dict(threes.groupBy("three").agg(F.sum("n")).collect())))
    sizes = Counter({r.toxic: r["count"] for r in texts.filter("not fit").groupBy("toxic").count().collect()})
    counts = texts.filter("not fit").select("text", "toxic").mapInArrow(_presence(spark.sparkContext.broadcast(model)), "toxic int, x string, n long")
    toxic, clean = (F.coalesce(F.sum(F.when(F.col("toxic") == k, F.col("n"))), F.lit(0)) for k in (1, 0))
    both = counts.groupBy("x").agg(toxic.alias("a"), clean.alias("b")).filter(F.col("a") >= SUPPORT)
    odds = dict(both.select("x", _odds(F.col("a"), F.col("b"), sizes[1], sizes[0]).alias("odds")).filter("odds > 0").toLocalIterator())
    starts = {n: {x[1:]: v for x, v in odds.items() if x[0] == "^" and len(x) == n + 1} for n in STARTS}
    evidence = Evidence({x: v for x, v in odds.items() if x[0] != "^"}, starts, 1.0, 0.0, model)
    fit = texts.filter("fit").select("text", "toxic").mapInArrow(_measured(spark.sparkContext.broadcast(evidence)), "toxic int, evidence double")
    fit = fit.groupBy("toxic", "evidence").count().orderBy("evidence", "toxic").toPandas()
    stages.drop(texts)
    slope, shift = _logistic(fit["evidence"].to_numpy(float), fit["toxic"].to_numpy(float), fit["count"].to_numpy(float))
    return evidence._replace(slope=slope, shift=shift)


def _logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a slightly regularised logistic fit (Newton's method) to points that count ``times``."""
    design, w = np.column_stack((x, np.ones(len(x)))), np.array([1.0, -3.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (times * p * (1 - p))[:, None]) + 0.1 * np.eye(2), design.T @ (times * (p - y)) + 0.1 * (w - [1.0, -3.0]))
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, evidence: Evidence) -> DataFrame:
    """Replace ``text`` by ``score``, the probability of being toxic.

    Other columns pass, but for those named ``score`` or ``evidence``.
    Null and empty texts have no evidence and get the score of a text without any.
    """
    rest = [f for f in docs.schema if f.name not in ("text", "evidence", "score")]
    schema = T.StructType([*rest, T.StructField("evidence", T.DoubleType())])
    found = docs.select(*(f"`{f.name}`" for f in rest), "text").mapInArrow(_measured(docs.sparkSession.sparkContext.broadcast(evidence)), schema)
    score = 1 / (1 + F.exp(-(F.col("evidence") * evidence.slope + evidence.shift)))
    return found.withColumn("score", score).drop("evidence")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``, learning from the ``labels`` of four fifths of them."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text", held_out("doc_id", 5).alias("held_out"))
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id", 5)).select(F.col("doc_id").alias("id"), "toxic")
    evidence = learn_toxicity(labels, docs.filter("not held_out").select("id", "text"))
    scored = score_toxicity(docs, evidence)
    return scored.select(F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
