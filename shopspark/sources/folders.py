"""Folder scans: every table file directly inside a folder, named by its stem.

Listing goes through the Hadoop file system of the session, so the same code
reads local folders, HDFS or object stores. An entry may be a single file or a
folder of part files (as Spark writes them); both load as one table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROW_ORDER = "_row_order"


def list_entries(spark: SparkSession, folder: str, suffix: str) -> dict[str, str]:
    """Map stem -> path for every entry ``*suffix`` directly inside ``folder``."""
    entries: dict[str, str] = {}
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            raise FileNotFoundError(folder)
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.endswith(suffix) and not name.startswith((".", "_")):
                entries[name[: -len(suffix)]] = status.getPath().toString()
    else:
        for name in os.listdir(folder):
            if name.endswith(suffix) and not name.startswith((".", "_")):
                entries[name[: -len(suffix)]] = os.path.join(folder, name)
    return dict(sorted(entries.items()))


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{suffix}"


def with_row_order(df: DataFrame) -> DataFrame:
    """Attach ``_row_order``: (file path, row index in file), the file order of each row.

    It depends only on the files, never on how rows are split into tasks, so
    "first row" choices made with it are stable across runs and clusters.
    """
    return df.withColumn(
        ROW_ORDER,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    with_order: bool = False,
    schema: StructType | None = None,
) -> DataFrame:
    """Read ``folder/name.parquet`` (file or folder of files); a missing table or declared column is an error."""
    path = table_path(folder, name)
    reader = spark.read
    if schema is not None:
        found = {c.lower() for c in reader.parquet(path).columns}
        missing = [c for c in schema.names if c.lower() not in found]
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        reader = spark.read.schema(schema)
    df = reader.parquet(path)
    return with_row_order(df) if with_order else df


def parquet_folder_scan(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load every ``NAME.parquet`` entry directly in ``folder`` as table NAME (lazy)."""
    entries = list_entries(spark, folder, ".parquet")
    return {stem: spark.read.parquet(path) for stem, path in entries.items()}


def folder_summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count, column_count (one Spark job)."""
    if not tables:
        raise ValueError("no tables to summarise")
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(stem).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for stem, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
