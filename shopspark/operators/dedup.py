"""Duplicate removal and duplicate reports.

Keep-first dedup is a grouped ``min_by`` over the file-order column rather
than a ranking window: Spark combines each group inside every map task before
the shuffle, so a key shared by a large share of the rows still arrives at
the reducer as one row per map task instead of piling up in one window task.

Most rows of a large table share their key with no other. A count of key hashes
finds the rest, so only these are shuffled as whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.nulls import nan_to_null
from shopspark.session import materialize
from shopspark.sources.folders import ROW_ORDER

ALL_COLUMNS = "all columns"
#: Rows from which on those with a key of their own are told apart first.
LARGE_ROWS = 200_000
#: Most hashes of repeated keys sent to every task (8 bytes each).
MAX_REPEATED = 4_000_000


def _q(name: str) -> str:
    return f"`{name}`"


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """``df`` as the rows that share their key with no other row, and the rest.

    Keys are told apart by a hash, so the rest may hold a few rows with a key of their own,
    but rows with equal keys are always in it together. A small table, or one with too many
    repeated keys, is all rest, with None before it. ``df`` is read several times.
    """
    if df.count() < LARGE_ROWS:
        return None, df
    hashed = df.withColumn("_hash", F.xxhash64(*[_q(k) for k in keys]))
    repeated = materialize(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    if repeated.count() > MAX_REPEATED:
        return None, df
    alone, rest = (hashed.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return alone, rest


def first_by_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    *,
    order_col: str = ROW_ORDER,
    keep: str = "first",
    keep_order: bool = False,
) -> DataFrame:
    """One row per distinct key: the earliest (``keep='first'``) or latest row by ``order_col``.

    Null keys form one group of their own. Output columns keep the input order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    others = [c for c in df.columns if c not in keys and c != order_col]
    pick = F.min_by if keep == "first" else F.max_by
    # Rows are sorted by key before they are combined, so they carry their place (with its file path) only once.
    carried = [*others, order_col] if keep_order or not others else others
    alone, repeated = split_repeated(df, keys)
    kept = repeated.groupBy(*[_q(k) for k in keys]).agg(
        pick(F.struct(*[F.col(_q(c)).alias(c) for c in carried]), F.col(_q(order_col))).alias("_kept")
    )
    out_cols = [c for c in df.columns if c != order_col] + ([order_col] if keep_order else [])
    first = kept.select(*[F.col(_q(c)) if c in keys else F.col(f"_kept.{_q(c)}").alias(c) for c in out_cols])
    return first if alone is None else alone.select(*[_q(c) for c in out_cols]).unionByName(first)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NaN counted as null, nulls equal) reduced to one."""
    alone, repeated = split_repeated(nan_to_null(df), df.columns)
    distinct = repeated.dropDuplicates()
    return distinct if alone is None else alone.unionByName(distinct)


def duplicate_report(df: DataFrame, keys: Sequence[str] | None, table_name: str) -> DataFrame:
    """One row: rows in groups of two or more, rows removed by dedup, and rows left.

    ``keys=None`` means whole-row duplicates. NaN counts as null and nulls are
    equal to each other, as in the dedup itself.
    """
    data = nan_to_null(df)
    key_cols = list(keys) if keys else list(data.columns)
    alone, repeated = split_repeated(data, key_cols)
    groups = repeated.groupBy(*[_q(k) for k in key_cols]).agg(F.count(F.lit(1)).alias("n")).select("n")
    if alone is not None:
        groups = groups.unionByName(alone.select(F.lit(1).cast("long").alias("n")))
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicated_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("removed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("remaining_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(keys) if keys else ALL_COLUMNS).alias("dedup_key"),
        "duplicated_rows",
        "removed_rows",
        "remaining_rows",
    )
