"""Cleaning raw tables as their rows arrive.

Sources are file streams over a table's folder; each new file is a batch, in
arrival order. Every query keeps its progress in a checkpoint folder, and its
sink is exactly-once, so a restart after a stop neither loses nor repeats
rows:

* Exact-repeat removal (order lines, payments, reviews) is Spark's streaming
  ``dropDuplicates`` keyed by a SHA-256 digest of the whole row, so the state
  holds 32 bytes per distinct row, appended to a Parquet file sink.
* Keep-first per order needs the earliest row of a key *within* a batch too,
  which a streaming dedup does not define, so it is a streaming aggregate
  keeping the first-arriving row per order_id in the state store; new keys
  of each batch go to their own ``batch=<id>`` partition, overwritten if the
  batch is replayed. The order-status medians depend on all rows kept so
  far, so fills are applied when the cleaned table is read.
* The per-person table keeps (person, order) pairs in the state store and
  appends per-person deltas each batch; reading it aggregates the deltas.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from shopspark.functions.nulls import nan_to_null
from shopspark.functions.times import parse_timestamp
from shopspark.operators.impute import group_median_fill
from shopspark.plans import cleaning
from shopspark.sources.folders import ROW_ORDER
from shopspark.sources.schemas import raw_schema


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file (its folder filtered to it)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    df = reader.parquet(path)
    return df.withColumn(
        ROW_ORDER,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return os.path.isdir(path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _run(writer, checkpoint: str, until_done: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if until_done else query
    q = query.start()
    if until_done:
        q.awaitTermination()
    return q


def row_digest(df: DataFrame, cols) -> F.Column:
    """SHA-256 of the whole row (NaN as null, −0.0 as 0.0), the key of exact-repeat removal."""
    norm = []
    for c in cols:
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        norm.append(col.alias(c))
    return F.sha2(F.to_json(F.struct(*norm)), 256)


def _distinct_stream(
    spark: SparkSession, source: str, table: str, out: str, checkpoint: str, transform, files_per_batch
):
    schema = raw_schema(table)
    rows = nan_to_null(read_stream(spark, source, schema, files_per_batch).select(*schema.names))
    unique = rows.withColumn("_digest", row_digest(rows, schema.names)).dropDuplicates(["_digest"])
    cleaned = transform(unique.drop("_digest"))
    _run(cleaned.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(cleaned.schema).parquet(out)


def clean_order_items_stream(spark, source, out, checkpoint, files_per_batch=None) -> DataFrame:
    """Order lines without exact repeats across the whole stream, shipping limit parsed."""
    return _distinct_stream(
        spark, source, "order_lines", out, checkpoint,
        lambda df: df.withColumn("shipping_limit_date", parse_timestamp("shipping_limit_date")),
        files_per_batch,
    )


def clean_payments_stream(spark, source, out, checkpoint, files_per_batch=None) -> DataFrame:
    """Payments without exact repeats across the stream, payment type title-cased."""
    from shopspark.functions.text import title_case

    return _distinct_stream(
        spark, source, "order_payments", out, checkpoint,
        lambda df: df.withColumn("payment_type", title_case("payment_type")),
        files_per_batch,
    )


def clean_reviews_stream(spark, source, out, checkpoint, files_per_batch=None) -> DataFrame:
    """Reviews without exact repeats (judged before filling), placeholders for missing text."""
    fills = {"review_comment_title": cleaning.NO_TITLE, "review_comment_message": cleaning.NO_MESSAGE}
    return _distinct_stream(
        spark, source, "order_reviews", out, checkpoint,
        lambda df: df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()}),
        files_per_batch,
    )


def keep_first_orders_stream(spark, source, out, checkpoint, files_per_batch=None, until_done=True):
    """Append the first-arriving row of every new order_id (times parsed, not yet filled) to ``out``.

    A streaming aggregate keyed by order_id keeps, in Spark's state store, the
    row that arrived first (batch time, then file, then row in file) and the
    first and last batch times the key was seen. In update mode each batch
    sees only the keys it touched; those whose first and last batch times are
    equal are new, and their kept row is written to the batch's own partition
    (overwritten on replay, so a restart writes each order exactly once).
    """
    schema = raw_schema("shop_orders")
    # The batch time is fixed per micro-batch and restored when a batch is replayed.
    # A batch starts only after the previous batch's write job has finished, so
    # consecutive batch times differ (by far more than their millisecond unit).
    stream = read_stream(spark, source, schema, files_per_batch).withColumn("_batch_time", F.current_timestamp())
    arrival = F.struct(F.col("_batch_time"), F.col(f"{ROW_ORDER}.file"), F.col(f"{ROW_ORDER}.row"))
    firsts = stream.groupBy("order_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in schema.names if c != "order_id"]), arrival).alias("first"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col("first_seen") == F.col("last_seen")).select("order_id", "first.*")
        parsed = cleaning.parse_order_times(new.select(*schema.names))
        parsed.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _run(firsts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, until_done)


def cleaned_orders_view(spark: SparkSession, out: str) -> DataFrame:
    """The kept orders with approval and delivery gaps filled from all rows kept so far."""
    kept = spark.read.parquet(out).drop("batch")
    approved = kept.withColumn(
        "order_approved_at", F.coalesce("order_approved_at", "order_purchase_timestamp")
    )
    return group_median_fill(approved, "order_status", cleaning.DELIVERY_TIMES).select(
        *raw_schema("shop_orders").names
    )


def clean_orders_stream(spark, source, out, checkpoint, files_per_batch=None) -> DataFrame:
    """Run the keep-first stream over everything available and return the cleaned orders."""
    keep_first_orders_stream(spark, source, out, checkpoint, files_per_batch)
    return cleaned_orders_view(spark, out)


def customer_last_order_stream(
    spark, source, customers: DataFrame, out, checkpoint, files_per_batch=None
) -> DataFrame:
    """Per person: latest purchase over all matched order rows and the number of distinct orders.

    ``customers`` is the cleaned customer table used as a fixed lookup; order
    rows without a matching customer_id are ignored. A streaming aggregate
    keyed by (person, order) keeps each pair's latest purchase and the batch
    times it was first and last seen. Each batch sees only the pairs it
    touched and appends, to its own ``batch=<id>`` partition, one delta row per
    person: the pairs new in this batch and their latest purchase. The
    per-person table is the aggregate of all deltas, so no batch rewrites it.
    """
    schema = raw_schema("shop_orders")
    orders = read_stream(spark, source, schema, files_per_batch).select(
        "order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("purchase")
    )
    lookup = customers.select("customer_id", "customer_unique_id")
    # The batch time is fixed per micro-batch and restored when a batch is replayed.
    pairs = (
        orders.join(lookup, "customer_id")
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.max("purchase").alias("purchase"),
            F.min("_batch_time").alias("first_seen"),
            F.max("_batch_time").alias("last_seen"),
        )
    )
    deltas = f"{out}/deltas"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("customer_unique_id").agg(
            F.max("purchase").alias("last_purchase"),
            F.count_if(F.col("first_seen") == F.col("last_seen")).cast("bigint").alias("new_orders"),
        )
        delta.write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}")

    _run(pairs.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    return person_orders_view(spark, deltas)


def person_orders_view(spark: SparkSession, deltas: str) -> DataFrame:
    """The per-person table from the appended deltas."""
    return (
        spark.read.parquet(deltas)
        .groupBy("customer_unique_id")
        .agg(F.max("last_purchase").alias("last_purchase"), F.sum("new_orders").cast("bigint").alias("orders"))
    )
