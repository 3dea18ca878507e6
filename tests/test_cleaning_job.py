import os
import shutil
import tempfile

import pytest

from shopspark.plans import cleaning
from shopspark.sources.schemas import CLEANED_NAMES


def test_rerun_leaves_one_copy(spark, small):
    out = tempfile.mkdtemp(prefix="cleaned-")
    first = {r["table_name"]: r["rows_written"] for r in cleaning.clean_all_tables(spark, small, out).collect()}
    second = {r["table_name"]: r["rows_written"] for r in cleaning.clean_all_tables(spark, small, out).collect()}
    assert first == second and set(first) == set(CLEANED_NAMES.values())
    orders = spark.read.parquet(os.path.join(out, "cleaned_orders_table.parquet"))
    expected = cleaning.clean_orders(cleaning.read_raw_tables(spark, small, ["shop_orders"])["shop_orders"])
    assert orders.schema == expected.schema
    assert orders.exceptAll(expected).count() == 0 and expected.exceptAll(orders).count() == 0
    assert first["cleaned_orders_table"] == expected.count()
    for report in ("missing_report", "duplicate_report", "untranslated_categories"):
        assert spark.read.parquet(os.path.join(out, f"{report}.parquet")).count() > 0


def test_missing_raw_table_is_an_error(spark, small):
    partial = tempfile.mkdtemp(prefix="raw-")
    for name in os.listdir(small):
        if name.endswith(".parquet") and name != "sellers.parquet":
            shutil.copy(os.path.join(small, name), partial)
    with pytest.raises(Exception):
        cleaning.clean_all_tables(spark, partial, tempfile.mkdtemp(prefix="cleaned-"))
