"""Cleaned tables materialised once per raw input folder.

Feature and model jobs read the cleaned tables by name, as the cleaning job
writes them. The cleaned folder lives under the shared work folder and is
keyed by a fingerprint of the raw files (path, size, modification time) and the
version of the cleaning rules, so it is rebuilt whenever either changes and
reused otherwise. A marker is
written last; a folder without it is rebuilt from scratch (overwrite).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from shopspark.plans.cleaning import clean_all_tables, raw_sources
from shopspark.plans.features import WIDE_SOURCES
from shopspark.session import shared_dir
from shopspark.sources.folders import table_path

_MARKER = "complete.marker"
#: Raise this when a cleaner changes its result.
CLEANING_RULES = "2"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _file_facts(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of every file of a table (one file or a folder of part files)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    facts, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        facts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(facts)


def raw_fingerprint(spark: SparkSession, raw_folder: str, names=tuple(raw_sources(WIDE_SOURCES))) -> str:
    facts = [fact for n in names for fact in _file_facts(spark, table_path(raw_folder, n))]
    return hashlib.sha1("\n".join([CLEANING_RULES, *facts]).encode()).hexdigest()[:20]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def cleaned_folder(spark: SparkSession, raw_folder: str) -> str:
    """Folder holding the cleaned tables that the wide order table needs, cleaning them if needed."""
    folder = f"{shared_dir(spark)}/cleaned/{raw_fingerprint(spark, raw_folder)}"
    marker = f"{folder}/{_MARKER}"
    if not _exists(spark, marker):
        clean_all_tables(spark, raw_folder, folder, reports=False, names=WIDE_SOURCES)
        spark.createDataFrame([(os.path.abspath(raw_folder),)], "raw string").write.mode(
            "overwrite"
        ).json(marker)
    return folder


def model_folder(spark: SparkSession, raw_folder: str) -> str:
    """Where the churn model trained on ``raw_folder`` is saved."""
    return f"{shared_dir(spark)}/models/{raw_fingerprint(spark, raw_folder)}"


def has_saved_model(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, f"{folder}/{_MARKER}")


def mark_saved_model(spark: SparkSession, folder: str) -> None:
    spark.createDataFrame([(folder,)], "model string").write.mode("overwrite").json(f"{folder}/{_MARKER}")
