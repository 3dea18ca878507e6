"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspark.llm.work import Stages


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` with the smallest node among ``a`` and its neighbours.

    The minimum is combined inside map tasks and joined back, a plain equi-join
    that Spark splits where one node has very many neighbours.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _mark(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        ).first()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``edges(a, b)``.

    Alternates large-star and small-star steps, which keep the components and
    end with one edge from every node to the smallest of its component. The
    number of rounds grows with the logarithm of the longest path. Edges of a
    node with itself are ignored; nodes without other edges are not returned.
    """
    stages = Stages(edges.sparkSession)
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current = stages.write(pairs.distinct())
    mark = _mark(current)
    while mark[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter(F.col("a") != F.col("b")).distinct()
        small = _to_smallest(large)
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        after = stages.write(small.filter(F.col("a") != F.col("b")).distinct())
        stages.drop(current)
        current, before, mark = after, mark, _mark(after)
        if mark == before:
            break
    roots = current.select("b").distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
