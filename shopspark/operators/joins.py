"""Left joins that stay balanced when a few keys hold a large share of the rows.

A sort-merge join sends every row of one key to one task, so a key owning a
third of the rows would make one task do a third of the work. Here the keys
above a share of the rows are found first; there can be at most ``max_hot`` of
them, so their matching rows of the lookup side have a proven size bound and
are broadcast. Rows of hot keys then join locally wherever they are, rows with
a null key skip the join, and only the remaining, balanced rows shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 1000


def hot_keys(df: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> DataFrame | None:
    """Keys with more than ``1/max_hot`` of the rows (at most ``max_hot`` of them), or None."""
    total = df.count()
    if total == 0:
        return None
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.filter(F.col("_n") * F.lit(max_hot) > F.lit(total)).select(key).collect()
    if not rows:
        return None
    schema = df.select(key).schema
    return df.sparkSession.createDataFrame(rows, schema)


def skew_safe_left_join(
    big: DataFrame, lookup: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT
) -> DataFrame:
    """``big`` left-joined to ``lookup`` (unique per ``key``), robust to hot keys."""
    extra = [c for c in lookup.columns if c != key]
    nulls = big.filter(F.col(key).isNull()).select(
        *big.columns, *[F.lit(None).cast(lookup.schema[c].dataType).alias(c) for c in extra]
    )
    keyed = big.filter(F.col(key).isNotNull())
    hot = hot_keys(keyed, key, max_hot)
    if hot is None:
        return keyed.join(lookup, key, "left").select(*big.columns, *extra).unionByName(nulls)
    hot = F.broadcast(hot)
    lookup_hot = lookup.join(hot, key, "left_semi")
    cold_part = keyed.join(hot, key, "left_anti").join(lookup, key, "left")
    hot_part = keyed.join(hot, key, "left_semi").join(F.broadcast(lookup_hot), key, "left")
    return (
        cold_part.select(*big.columns, *extra)
        .unionByName(hot_part.select(*big.columns, *extra))
        .unionByName(nulls)
    )
