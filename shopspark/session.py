"""Where jobs keep their intermediate and output tables.

Jobs that write (cleaned tables, checkpoints, saved models) place their files
under the shared folder the cluster names in ``spark.checkpoint.dir``. That
folder must be reachable from every executor, so a machine-local temporary
folder is only used when the setting is missing and Spark runs in local mode
(tests, notebooks).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Written tables are mostly ids in hexadecimal digits, which Spark's usual codec leaves at full length.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder, read from ``spark.checkpoint.dir``."""
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="shopspark-")
        spark.conf.set(_CHECKPOINT_KEY, base)
    base = base.rstrip("/")
    spark.sparkContext.setCheckpointDir(base + "/rdd-checkpoints")
    return base


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared folder where a job on ``source`` keeps its output, the same on every run."""
    return f"{shared_dir(spark)}/{purpose}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df):
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared folder.

    Used where one intermediate feeds several later steps, so that it is
    computed once and survives the loss of the executors that built it. A
    written table is computed in one pass and read back column by column,
    unlike an RDD checkpoint, which recomputes its input to save it.
    """
    spark = df.sparkSession
    path = new_dir(spark, "stage")
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.parquet(path)
