"""Small statistics that reach the driver.

Global statistics (a maximum, a few quantiles, means) are one row; they are
collected and used as literals, which lets Catalyst push the resulting filters
into the Parquet scan. Per-group statistics are attached with a broadcast join
only after their row count has been checked against a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.session import materialize

# Largest statistics table sent to every executor.
MAX_BROADCAST_ROWS = 200_000


def one_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate as a dict."""
    rows = df.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one statistics row, got {len(rows)}")
    return rows[0].asDict()


def join_small(
    df: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a per-group statistics table; broadcast it only when its size is proven small."""
    small = materialize(small)
    if small.count() <= max_rows:
        return df.join(F.broadcast(small), list(keys), how)
    return df.join(small, list(keys), how)
