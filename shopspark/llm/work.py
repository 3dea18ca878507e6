"""Intermediate tables in the session's shared folder, removed once nothing reads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.session import new_dir


class Stages:
    """Writes intermediate results as Parquet, so that lost executors cost no recomputation.

    ``drop`` removes tables that this object wrote; those that a returned
    result still reads stay.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = new_dir(self.spark, "stage")
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            _, path = self._paths.pop(id(table))
            where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


def meetings(group: str, weight: str, limit: int, member: str) -> Column:
    """Tasks that compare every two members of a group: one up to ``limit``, several beyond.

    A group heavier than ``limit`` is cut into blocks by the hash of ``member``;
    every two blocks meet in a task of their own, so none gets more than its share.
    The result is an array of task keys to explode.
    """
    blocks = F.when(F.col(weight) > limit, F.ceil(F.col(weight) * 2 / limit)).otherwise(1).cast("long")
    mine = F.pmod(F.xxhash64(member), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: k != mine)
    pairs = F.transform(others, lambda k: F.xxhash64(F.col(group), F.least(k, mine), F.greatest(k, mine)))
    return F.when(blocks == 1, F.array(F.xxhash64(F.col(group)))).otherwise(pairs)
