"""Standardisation to zero mean and unit population deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.functions.nulls import nan_to_null
from shopspark.operators.stats import one_row


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation (divide by n) of each column."""
    data = nan_to_null(df.select(*cols))
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c)).alias(f"m_{c}"), F.stddev_pop(F.col(c)).alias(f"s_{c}")]
    row = one_row(data.agg(*aggs))
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scaled(c: Column, mean: float | None, std: float | None) -> Column:
    """``(c − mean) / std``, 0 for a constant column, null for a null value."""
    if mean is None:
        return F.lit(None).cast("double")
    z = (c.cast("double") - F.lit(mean)) / F.lit(std if std else 1.0)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(z if std else F.lit(0.0))


def standard_scale(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Standardise ``cols``; with a suffix the scaled values are added as new columns."""
    stats = moments(df, cols)
    data = nan_to_null(df)
    return data.withColumns({f"{c}{suffix}": scaled(F.col(c), *stats[c]) for c in cols})
