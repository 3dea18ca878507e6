"""Judge urls against a list of hosts and paths by a cascade of Bloom filters.

Every url has a few candidate keys: its host and its parent domains, each with the
starts of its path that are as long as some rule's. The first filter holds the
listed keys. It also lets some unlisted keys of the corpus through, so a second
filter holds those, a third the listed keys that the second catches by mistake,
and so on until a filter makes no mistake. All keys of the corpus take part in
building the cascade, so its answers are exact for them without a join, at a few
bytes for each listed key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.llm.words import scramble
from shopspark.llm.work import Stages
from shopspark.sources.folders import read_table

#: Bits for each key that a level holds, and hashes that set them; 1 to 2 % of other keys pass.
BITS, HASHES = 9, 6

#: Rules to apply: host, a slash and the start of the path; the longest that fits decides.
ALLOWED = ["org/", "com/fr/"]
BLOCKED = ["example.org/es/", "example.org/en/1", "com/de/"]


class Bloom(NamedTuple):
    """A set of keys, each given as two 64-bit hashes."""

    bits: np.ndarray
    level: int

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = scramble(a + np.uint64(self.level)), b | np.uint64(1)
        return (a[:, None] + np.arange(HASHES, dtype=np.uint64) * b[:, None]) % np.uint64(len(self.bits) * 8)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        at = self.places(a, b).ravel()
        np.bitwise_or.at(self.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.places(a, b)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def new_level(level: int, keys: int) -> Bloom:
    return Bloom(np.zeros(max(8, -(-keys * BITS // 8)), np.uint8), level)


def listed(cascade: list[Bloom], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether keys are listed: levels take turns in holding listed and unlisted keys."""
    answer, open_ = np.zeros(len(a), bool), np.arange(len(a))
    for i, bloom in enumerate(cascade):
        inside = bloom.has(a[open_], b[open_])
        answer[open_[~inside]] = i % 2 == 1
        open_ = open_[inside]
    answer[open_] = len(cascade) % 2 == 1
    return answer


def _caught(bloom):
    @F.pandas_udf("boolean")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(bloom.value.has(a.to_numpy(np.int64).view(np.uint64), b.to_numpy(np.int64).view(np.uint64)))

    return run


def build_cascade(corpus: DataFrame, keys: list[tuple[int, int]]) -> list[Bloom]:
    """A cascade for the listed ``keys`` that is exact for every key ``(a, b)`` of ``corpus``.

    Each level is sized for what it holds, so the cascade grows with the list and,
    slowly, with the number of the corpus's keys, never with its rows.
    """
    spark, stages = corpus.sparkSession, Stages(corpus.sparkSession)
    own = np.array(keys, np.int64).reshape(-1, 2).view(np.uint64)
    if not len(own):
        return []
    names = spark.createDataFrame([(int(a), int(b)) for a, b in keys], "a long, b long")
    others = stages.write(corpus.select("a", "b").distinct().join(F.broadcast(names), ["a", "b"], "left_anti"))
    # Enough bits at first that about as many other keys pass as are listed.
    spread = max(1.0, np.log2(max(2, others.count() / len(own))) / 5)
    cascade = [new_level(0, int(len(own) * spread))]
    cascade[0].add(own[:, 0], own[:, 1])
    while True:
        passed = stages.write(others.filter(_caught(spark.sparkContext.broadcast(cascade[-1]))("a", "b")))
        stages.drop(others)
        others, count = passed, passed.count()
        if not count:
            break
        bloom = new_level(len(cascade), count)
        for a, b in passed.toLocalIterator():
            bloom.add(np.array([a]).view(np.uint64), np.array([b]).view(np.uint64))
        cascade.append(bloom)
        own = own[bloom.has(own[:, 0], own[:, 1])]
        if not len(own):
            break
        bloom = new_level(len(cascade), len(own))
        bloom.add(own[:, 0], own[:, 1])
        cascade.append(bloom)
    stages.drop(others)
    return cascade


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (between ``://`` and the path, A-Z lower-cased) and path (up to ``?`` or ``#``); empty without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(after, r"(?s)^([^/]*)", 1)
    path = F.substring(after, F.length(host) + 1, F.lit(2**31 - 1))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Candidate keys, longest first: one for every (host length, path length) among the rules that fits."""
    shapes = {(r.index("/"), len(r) - r.index("/")) for r in rules}
    out = []
    for h, p in sorted(shapes, key=lambda x: (-x[0] - x[1], -x[0])):
        border = (F.length(host) == h) | (F.substring(host, -h - 1, 1) == ".") & (F.length(host) > h)
        out.append(F.when(border & (F.length(path) >= p), F.concat(F.right(host, F.lit(h)), F.left(path, F.lit(p)))))
    return F.filter(F.array(*out), lambda x: x.isNotNull())


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit("url"), key)


def judge_urls(pages: DataFrame, allowed: list[str], blocked: list[str], otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for its column ``url``.

    Rules look like ``example.org/en/1``: a host, a slash and the start of a path.
    They fit the host and its subdomains; the longest decides, blocking where it is
    both allowed and blocked. Urls without a rule get ``otherwise``. Null urls and
    those without ``://`` have an empty host and path. Columns of ``pages`` with
    the names of the new ones are replaced.
    """
    spark = pages.sparkSession
    rules = sorted(set(allowed) | set(blocked))
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keyed = pages.withColumn("_keys", _keys(F.col("host"), F.col("path"), rules))
    corpus = keyed.select("host", "path", "_keys").select(F.explode("_keys").alias("key")).select(*(h.alias(c) for h, c in zip(_hashes(F.col("key")), "ab", strict=True)))
    hashed = spark.createDataFrame([(r,) for r in rules], "key string").select("key", *_hashes(F.col("key"))).collect()
    of = {r[0]: (r[1], r[2]) for r in hashed}
    cascades = spark.sparkContext.broadcast([build_cascade(corpus, [of[r] for r in sorted(set(x))]) for x in (blocked, allowed)])

    @F.pandas_udf("int")
    def first_listed(a: pd.Series, b: pd.Series) -> pd.Series:
        """Twice the place of the first listed key, plus one if it is allowed; -1 for none."""
        sizes = a.map(len).to_numpy()
        out = np.full(len(a), -1, np.int32)
        if sizes.sum():
            x, y = (np.concatenate(s.tolist()).astype(np.int64).view(np.uint64) for s in (a, b))
            block, allow = (listed(c, x, y) for c in cascades.value)
            rows = np.repeat(np.arange(len(a)), sizes)
            place = np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = np.flatnonzero(block | allow)[::-1]  # the first of each row is written last
            out[rows[hit]] = 2 * place[hit] + (~block[hit]).astype(np.int32)
        return pd.Series(out)

    found = keyed.withColumn("_hit", first_listed(F.transform("_keys", lambda k: _hashes(k)[0]), F.transform("_keys", lambda k: _hashes(k)[1])))
    rule = F.when(F.col("_hit") >= 0, F.get("_keys", F.floor(F.col("_hit") / 2).cast("int")))
    verdict = F.when(F.col("_hit") < 0, otherwise).when(F.col("_hit") % 2 == 1, "allow").otherwise("block")
    return found.withColumns({"rule": rule, "verdict": verdict}).drop("_keys", "_hit")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the url of all ``pages``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict")
