"""Streams fed file by file must end equal to the batch cleaning, also across a restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from shopspark.plans import cleaning
from shopspark.streaming import cleaning as stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def parts(small):
    """The raw tables cut into four files each, named in file order."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    for name in ("shop_orders", "order_payments", "order_reviews", "shop_customers"):
        table = pq.read_table(os.path.join(small, f"{name}.parquet"))
        os.makedirs(os.path.join(root, name))
        step = -(-table.num_rows // 4)
        for i in range(4):
            pq.write_table(table.slice(i * step, step), os.path.join(root, name, f"part-{i:03d}.parquet"))
    return root


def test_orders_stream_equals_batch_and_survives_restart(spark, parts):
    src = os.path.join(parts, "shop_orders")
    raw = spark.read.parquet(src)
    from shopspark.sources.folders import with_row_order

    batch = cleaning.clean_orders(with_row_order(raw))
    work = tempfile.mkdtemp(prefix="stream-out-")
    # First run sees only two files, the restart sees all four.
    staged = os.path.join(work, "incoming")
    os.makedirs(staged)
    files = sorted(os.listdir(src))
    for f in files[:2]:
        shutil.copy(os.path.join(src, f), staged)
    out, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    stream.keep_first_orders_stream(spark, staged, out, ck, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(os.path.join(src, f), staged)
    stream.keep_first_orders_stream(spark, staged, out, ck, files_per_batch=1)
    got = stream.cleaned_orders_view(spark, out)
    assert _rows(got) == _rows(batch)


def test_payment_and_review_streams_equal_batch(spark, parts):
    work = tempfile.mkdtemp(prefix="stream-out-")
    pays = stream.clean_payments_stream(
        spark, os.path.join(parts, "order_payments"), f"{work}/p", f"{work}/pc", files_per_batch=1
    )
    assert _rows(pays) == _rows(cleaning.clean_payments(spark.read.parquet(os.path.join(parts, "order_payments"))))
    revs = stream.clean_reviews_stream(
        spark, os.path.join(parts, "order_reviews"), f"{work}/r", f"{work}/rc", files_per_batch=2
    )
    assert _rows(revs) == _rows(cleaning.clean_reviews(spark.read.parquet(os.path.join(parts, "order_reviews"))))


def test_person_order_stream_equals_batch(spark, parts):
    from pyspark.sql import functions as F

    from shopspark.functions.times import parse_timestamp
    from shopspark.sources.folders import with_row_order

    customers = cleaning.clean_customers(with_row_order(spark.read.parquet(os.path.join(parts, "shop_customers"))))
    work = tempfile.mkdtemp(prefix="stream-out-")
    got = stream.customer_last_order_stream(
        spark, os.path.join(parts, "shop_orders"), customers, f"{work}/t", f"{work}/c", files_per_batch=1
    )
    orders = spark.read.parquet(os.path.join(parts, "shop_orders"))
    want = (
        orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max(parse_timestamp("order_purchase_timestamp")).alias("last_purchase"),
            F.countDistinct("order_id").alias("orders"),
        )
    )
    assert _rows(got) == _rows(want)


def test_person_order_stream_survives_restart(spark, parts):
    from shopspark.sources.folders import with_row_order

    customers = cleaning.clean_customers(with_row_order(spark.read.parquet(os.path.join(parts, "shop_customers"))))
    src = os.path.join(parts, "shop_orders")
    work = tempfile.mkdtemp(prefix="stream-out-")
    staged = os.path.join(work, "incoming")
    os.makedirs(staged)
    files = sorted(os.listdir(src))
    out, ck = os.path.join(work, "t"), os.path.join(work, "c")
    for f in files[:2]:
        shutil.copy(os.path.join(src, f), staged)
    stream.customer_last_order_stream(spark, staged, customers, out, ck, files_per_batch=1)
    for f in files[2:]:
        shutil.copy(os.path.join(src, f), staged)
    resumed = stream.customer_last_order_stream(spark, staged, customers, out, ck, files_per_batch=1)
    fresh_work = tempfile.mkdtemp(prefix="stream-out-")
    fresh = stream.customer_last_order_stream(
        spark, src, customers, os.path.join(fresh_work, "t"), os.path.join(fresh_work, "c")
    )
    assert _rows(resumed) == _rows(fresh)
