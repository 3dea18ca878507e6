"""Interquartile-range fences, filtering and outlier reports.

Fences are ``q1 − k·(q3−q1)`` and ``q3 + k·(q3−q1)`` with k = 1.5. Nulls (and
NaN) are never outliers and never inside the fences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from shopspark.functions.nulls import nan_to_null
from shopspark.operators.quantiles import exact_quantile_values, quantiles
from shopspark.operators.stats import one_row

IQR_FACTOR = 1.5
NUMERIC_TYPES = (IntegerType, LongType, ShortType, DoubleType, FloatType)


def numeric_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def fences(q1: float | None, q3: float | None, k: float = IQR_FACTOR) -> tuple[float | None, float | None]:
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def iqr_stats(
    df: DataFrame,
    cols: Sequence[str],
    *,
    approx: bool = False,
    weight: str | None = None,
    k: float = IQR_FACTOR,
) -> dict[str, dict]:
    """Quartiles, fences and non-null counts of several columns in one pass."""
    data = nan_to_null(df.select(*cols, *([weight] if weight else [])))
    aggs = [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]
    if approx:
        aggs += [quantiles(c, [0.25, 0.75]).alias(f"q{i}") for i, c in enumerate(cols)]
    row = one_row(data.agg(*aggs))
    exact = {} if approx else exact_quantile_values(data, cols, [0.25, 0.75], weight=weight)
    out = {}
    for i, c in enumerate(cols):
        qs = row[f"q{i}"] if approx else exact[c]
        q1, q3 = (qs[0], qs[1]) if qs else (None, None)
        lo, hi = fences(q1, q3, k)
        out[c] = {"n": row[f"n{i}"], "q1": q1, "q3": q3, "lower": lo, "upper": hi}
    return out


def iqr_filter(df: DataFrame, col: str, *, approx: bool = False, k: float = IQR_FACTOR) -> DataFrame:
    """Rows whose ``col`` lies inside the inclusive fences; null and NaN values are dropped."""
    s = iqr_stats(df, [col], approx=approx, k=k)[col]
    if s["lower"] is None:
        return df.filter(F.lit(False))
    c = F.col(col)
    return df.filter(~F.isnan(c) & c.between(F.lit(s["lower"]), F.lit(s["upper"])))


def outlier_values(df: DataFrame, cols: Sequence[str] | None = None, k: float = IQR_FACTOR) -> DataFrame:
    """One row per column and distinct value strictly outside its fences, with its row count.

    One scan: every row is unpivoted into (column, value) pairs, and each pair
    is compared with its column's fences, looked up from a literal map (one
    entry per column).
    """
    cols = list(cols) if cols else numeric_columns(df.schema)
    stats = iqr_stats(df, cols, k=k)
    fenced = [c for c in cols if stats[c]["lower"] is not None]
    spark = df.sparkSession
    if not fenced:
        return spark.createDataFrame([], "column_name string, value double, rows bigint")
    lower = F.create_map(*[x for c in fenced for x in (F.lit(c), F.lit(float(stats[c]["lower"])))])
    upper = F.create_map(*[x for c in fenced for x in (F.lit(c), F.lit(float(stats[c]["upper"])))])
    pairs = nan_to_null(df.select(*fenced)).select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in fenced
        ]))
    )
    name, v = F.col("column_name"), F.col("value")
    flagged = pairs.filter((v < F.element_at(lower, name)) | (v > F.element_at(upper, name)))
    return flagged.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


PROFILE_SCHEMA = (
    "table_name string, column_name string, non_null_rows bigint, q1 double, q3 double, "
    "lower_fence double, upper_fence double, outlier_rows bigint"
)


def numeric_profile(spark: SparkSession, tables: dict[str, DataFrame], k: float = IQR_FACTOR) -> DataFrame:
    """Quartiles, fences and outlier counts of every numeric column of every table."""
    rows = []
    for name, df in tables.items():
        cols = numeric_columns(df.schema)
        if not cols:
            continue
        stats = iqr_stats(df, cols, k=k)
        data = nan_to_null(df.select(*cols))
        counts = []
        for i, c in enumerate(cols):
            s = stats[c]
            if s["lower"] is None:
                counts.append(F.lit(0).alias(f"o{i}"))
            else:
                v = F.col(c)
                counts.append(F.count_if((v < F.lit(s["lower"])) | (v > F.lit(s["upper"]))).alias(f"o{i}"))
        outl = one_row(data.agg(*counts))
        for i, c in enumerate(cols):
            s = stats[c]
            rows.append(
                (name, c, int(s["n"]), s["q1"], s["q3"], s["lower"], s["upper"], int(outl[f"o{i}"] or 0))
            )
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
