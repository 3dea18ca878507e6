"""Filling gaps with medians: whole-column medians and per-group medians of times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.functions.nulls import nan_to_null
from shopspark.functions.times import add_micros, to_micros
from shopspark.operators.quantiles import exact_quantile_values, grouped_quantiles, quantile
from shopspark.operators.stats import join_small, one_row
from shopspark.session import materialize


def column_medians(df: DataFrame, cols: Sequence[str], *, approx: bool = False) -> dict[str, float | None]:
    data = nan_to_null(df.select(*cols))
    if not approx:
        return {c: v[0] for c, v in exact_quantile_values(data, cols, [0.5]).items()}
    row = one_row(data.agg(*[quantile(c, 0.5).alias(c) for c in cols]))
    return {c: row[c] for c in cols}


def median_impute(df: DataFrame, cols: Sequence[str], *, approx: bool = False) -> DataFrame:
    """Cast the columns to double and fill their nulls (and NaN) with the column median."""
    medians = column_medians(df, cols, approx=approx)
    data = nan_to_null(df)
    return data.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in cols}
    )


def group_time_medians(
    df: DataFrame, group: str, time_cols: Sequence[str], *, approx: bool = False, written: bool = False
) -> DataFrame:
    """Per non-null group: row count, missing count and median of each time column.

    The median is taken over absolute times (as microseconds since the epoch),
    the middle value or the midpoint of the two middle values.
    """
    if not approx and not written:
        # Read several times below (counts, medians).
        df = materialize(df)
    keyed = df.filter(F.col(group).isNotNull())
    micros = keyed.select(group, *[to_micros(c).alias(c) for c in time_cols])
    aggs = [F.count(F.lit(1)).cast("bigint").alias("rows")]
    for c in time_cols:
        aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__missing"))
    if approx:
        out = micros.groupBy(group).agg(*aggs, *[F.floor(quantile(c, 0.5)).alias(f"{c}__m") for c in time_cols])
    else:
        medians = grouped_quantiles(micros, [group], time_cols, [0.5]).groupBy(group).agg(
            *[F.floor(F.max(F.when(F.col("_column") == c, F.col("_value")))).alias(f"{c}__m") for c in time_cols]
        )
        out = micros.groupBy(group).agg(*aggs).join(medians, group, "left")
    return out.select(
        group, "rows",
        *[F.col(f"{c}__missing") for c in time_cols],
        *[add_micros(F.col(f"{c}__m")).alias(f"{c}__median") for c in time_cols],
    )


def group_median_fill(
    df: DataFrame, group: str, time_cols: Sequence[str], *, approx: bool = False
) -> DataFrame:
    """Fill null times with the median of the same column over rows of the same group.

    Rows with a null group, and groups whose values are all null, stay null.
    """
    # The input is read by the statistics and again by the fill: write it once.
    df = materialize(df)
    medians = group_time_medians(df, group, time_cols, approx=approx, written=True).select(
        group, *[f"{c}__median" for c in time_cols]
    )
    joined = join_small(df, medians, [group])
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"{c}__median")).alias(c) if c in time_cols else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
