"""Quantiles with linear interpolation at position q·(n−1) of the ascending values.

Exact quantiles count the rows of each distinct value, deal the values in
order over partitions, and look up the wanted ranks only in the partitions
that hold them. All columns, groups and quantiles share these passes, and no
task holds more than its share of the distinct values. ``approx`` uses
``percentile_approx`` whose sketch has a fixed size; with the default accuracy
every estimate lies within 0.0001·n ranks of the exact position and is always
one of the input values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspark.session import materialize

DEFAULT_ACCURACY = 10_000


def quantiles(c: Column | str, qs: Sequence[float], *, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate expression returning an array of estimated quantiles of ``c`` (nulls ignored)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col.cast("double"), F.array(*[F.lit(float(q)) for q in qs]), accuracy).cast("array<double>")


def quantile(c: Column | str, q: float, **kw) -> Column:
    return quantiles(c, [q], **kw)[0]


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], qs: Sequence[float], weight: str | None = None
) -> DataFrame:
    """``keys``, ``_column``, ``_i``, ``_value``: exact quantile ``qs[_i]`` of each column in each group.

    A row counts ``weight`` times. Null and NaN values, rows without a positive
    weight and groups with a null key are left out.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    values = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_v")) for c in cols])
    by = [*keys, "_column"]
    counted = (
        df.select(*keys, w.alias("_w"), F.inline(values))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v") & (F.col("_w") > 0))
        .groupBy(*by, "_v").agg(F.sum("_w").alias("_w"))
    )
    # Partitions hold consecutive values; each keeps its number.
    counted = materialize(counted.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*by)
    parts = counted.groupBy(*by, "_part").agg(F.sum("_w").alias("_n")).select(
        *by, "_part", "_n",
        (F.sum("_n").over(group.orderBy("_part")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(group).alias("_total"),
    )
    wanted = (
        parts.select("*", F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_i", "_q"))
        .withColumn("_at", F.col("_q") * (F.col("_total") - 1))
        .withColumns({"_low": F.floor("_at"), "_high": F.ceil("_at")})
        .filter((F.col("_low") < F.col("_before") + F.col("_n")) & (F.col("_high") >= F.col("_before")))
    )
    upto = F.col("_before") + F.sum("_w").over(Window.partitionBy(*by, "_part", "_i").orderBy("_v"))
    placed = counted.join(wanted, [*by, "_part"]).withColumn("_upto", upto)

    def value_at(rank: str) -> Column:
        holds = (F.col(rank) < F.col("_upto")) & (F.col(rank) >= F.col("_upto") - F.col("_w"))
        return F.max(F.when(holds, F.col("_v")))

    found = placed.groupBy(*by, "_i", "_at", "_low", "_high").agg(value_at("_low").alias("_a"), value_at("_high").alias("_b"))
    between = (F.col("_high") - F.col("_at")) * F.col("_a") + (F.col("_at") - F.col("_low")) * F.col("_b")
    return found.select(*by, "_i", F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(between).alias("_value"))


def exact_quantile_values(
    df: DataFrame, cols: Sequence[str], qs: Sequence[float], weight: str | None = None
) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns; None for a column without values."""
    out: dict[str, list[float | None]] = {c: [None] * len(qs) for c in cols}
    for r in grouped_quantiles(df, [], cols, qs, weight).collect():
        out[r["_column"]][r["_i"]] = r["_value"]
    return out
