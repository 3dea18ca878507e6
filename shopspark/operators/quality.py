"""Data-quality reports: table shapes, missing values and duplicates per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shopspark.operators.dedup import duplicate_report


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def percent_text(part: Column, whole: Column) -> Column:
    """``part / whole × 100`` as text with two decimals and a percent sign, e.g. ``12.50%``."""
    pct = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return F.concat(F.format_number(pct, 2), F.lit("%"))


def column_report(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, rows, columns and missing values (one scan)."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_m{i}").cast("bigint").alias("missing_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.lit(len(cols)).alias("column_count"),
        F.inline(entries),
    ).select(
        "table_name",
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        "row_count",
        F.col("column_count").cast("int"),
        "missing_count",
        percent_text(F.col("missing_count"), F.col("row_count")).alias("missing_percentage"),
    )


def missing_percentage(df: DataFrame) -> DataFrame:
    """Per column: ``Column`` and ``Missing Percentage`` text (nulls and NaN over rows)."""
    return column_report(df, "").select(
        F.col("column_name").alias("Column"), F.col("missing_percentage").alias("Missing Percentage")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column with the table's row count; only the row count is computed."""
    cols = df.columns
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count", F.inline(entries)
    ).select(
        "table_name",
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: position, type name, row count and column count."""
    return _union([_shape(df, name) for name, df in tables.items()])


def data_quality_report(
    tables: Mapping[str, DataFrame], dedup_keys: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Per column of each table: type, rows, missing count and percentage, plus the
    table's duplicate counts under its dedup rule (whole rows when it has none)."""
    cols = _union([column_report(df, name) for name, df in tables.items()])
    dups = _union(
        [duplicate_report(df, dedup_keys.get(name), name) for name, df in tables.items()]
    ).select("table_name", "duplicated_rows", "removed_rows")
    return cols.join(F.broadcast(dups), "table_name", "left").select(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "missing_count",
        "missing_percentage",
        "duplicated_rows",
        "removed_rows",
    )
