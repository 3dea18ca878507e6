"""One kind of missing value.

Floating columns can hold NaN as well as null; every job treats both as
missing, so NaN is turned into null on entry (``avg`` and comparisons would
otherwise treat NaN as a number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float and double column; other columns untouched."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floating:
        return df
    return df.select(
        *[
            F.nanvl(F.col(f"`{name}`"), F.lit(None).cast(df.schema[name].dataType)).alias(name)
            if name in floating
            else F.col(f"`{name}`")
            for name in df.columns
        ]
    )


def fill_constant(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Replace nulls in the named text columns by fixed values; other text unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_from_column(target: Column | str, source: Column | str) -> Column:
    """``target`` where present, else ``source`` of the same row."""
    t = F.col(target) if isinstance(target, str) else target
    s = F.col(source) if isinstance(source, str) else source
    return F.coalesce(t, s)
