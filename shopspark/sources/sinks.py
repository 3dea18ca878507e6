"""Writing named tables.

Writes use Spark's overwrite mode: the job commits its files only when every
task has finished, and a rerun after a failure replaces whatever an earlier
attempt left, so a table never holds two copies of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopspark.session import COMPRESSION
from shopspark.sources.folders import table_path


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as ``folder/name.parquet``, replacing earlier content."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return path


def parquet_sink(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under ``name`` and return the table read back from storage."""
    path = write_table(df, folder, name)
    return spark.read.parquet(path)
