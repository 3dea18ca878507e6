"""Single-table cleaners write their table and reports; jobs read only the tables they need."""

import os
import shutil

import pytest

from shopspark.plans import cleaning, jobs
from shopspark.sources.schemas import CLEANED_NAMES


@pytest.mark.parametrize("name", list(cleaning.CLEANERS))
def test_cleaner_writes_table_and_reports(spark, small, tmp_path, name):
    table = cleaning.clean_table(spark, small, str(tmp_path), name)
    assert table.count() == spark.read.parquet(f"{tmp_path}/{CLEANED_NAMES[name]}.parquet").count() > 0
    raw = cleaning.CLEANERS[name][1]
    duplicates = spark.read.parquet(f"{tmp_path}/duplicate_report.parquet")
    assert {r["table_name"] for r in duplicates.collect()} == set(raw)
    stages = spark.read.parquet(f"{tmp_path}/missing_report.parquet").select("stage").distinct()
    assert {r["stage"] for r in stages.collect()} == {"raw", "cleaned"}
    assert os.path.exists(f"{tmp_path}/untranslated_categories.parquet") == (name == "products")


def _copy(small, folder, names):
    for name in names:
        source = f"{small}/{name}.parquet"
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, f"{folder}/{name}.parquet")


def test_features_need_only_the_order_tables(spark, small, tmp_path):
    _copy(small, tmp_path, ["shop_orders", "shop_customers", "order_lines", "order_payments", "order_reviews"])
    expected = jobs.customer_churn_features_job(spark, small)
    found = jobs.customer_churn_features_job(spark, str(tmp_path))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_renamed_column_is_an_error(spark, small, tmp_path):
    orders = spark.read.parquet(f"{small}/shop_orders.parquet").withColumnRenamed("order_status", "status")
    orders.write.parquet(f"{tmp_path}/shop_orders.parquet")
    with pytest.raises(ValueError, match="order_status"):
        jobs.status_delivery_medians_job(spark, str(tmp_path))
