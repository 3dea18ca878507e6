import os
import tempfile

import pytest

from shopspark.session import materialize
from shopspark.sources.csv import csv_folder_scan, read_csv_table
from shopspark.sources.folders import folder_summary, parquet_folder_scan
from shopspark.sources.schemas import raw_schema
from shopspark.sources.sinks import parquet_sink


def test_csv_dialect(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows for the test: quotes, commas, a line break, emoji, missing-value tokens.
    text = (
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
        '"s1","01037","say ""hi"", there\nnext line 😀","SP"\n'
        '"s2",NA,,"RJ"\n'
        '"s3","00100","",N/A\n'
    )
    with open(os.path.join(folder, "sellers.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("ignored")
    tables = csv_folder_scan(spark, folder)
    assert list(tables) == ["sellers"]
    rows = sorted(tables["sellers"].collect())
    assert rows[0]["seller_city"] == 'say "hi", there\nnext line 😀'
    assert rows[0]["seller_zip_code_prefix"] == "01037"
    assert rows[1]["seller_zip_code_prefix"] is None and rows[1]["seller_city"] is None
    assert rows[2]["seller_state"] is None
    assert tables["sellers"].schema == raw_schema("sellers")


def test_csv_numeric_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "order_payments.csv"), "w") as f:
        f.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n")
        f.write('"o1",1,"voucher",NA,NaN\n"o2",2,"credit_card",3,12.5\n"o3",3,#N/A,<NA>,-1.#IND\n')
    df = read_csv_table(spark, os.path.join(folder, "order_payments.csv"), raw_schema("order_payments"))
    rows = sorted(df.collect())
    assert rows[0]["payment_installments"] is None and rows[0]["payment_value"] is None
    assert rows[1]["payment_value"] == 12.5
    assert (rows[2]["payment_type"], rows[2]["payment_installments"], rows[2]["payment_value"]) == ("#N/A", None, None)


def test_empty_csv_folder_fails(spark):
    with pytest.raises(FileNotFoundError):
        csv_folder_scan(spark, tempfile.mkdtemp(prefix="csv-"))


def test_parquet_scan_and_sink_round_trip(spark, small):
    tables = parquet_folder_scan(spark, small)
    assert "shop_orders" in tables
    summary = {r["table_name"]: r for r in folder_summary(spark, tables).collect()}
    assert summary["shop_orders"]["column_count"] == 8
    out = tempfile.mkdtemp(prefix="sink-")
    orders = tables["shop_orders"]
    assert parquet_sink(spark, orders, out, "t").count() == orders.count()
    again = parquet_sink(spark, orders, out, "t")
    assert again.count() == orders.count()
    assert again.schema == orders.schema


def test_csv_text_and_inferred_types(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,n/a,SP\ns2,02000,NA,#N/A\n"
    )
    (tmp_path / "other.csv").write_text("code,size,share,none\n01037,5,0.5,\n2000,NA,2,\n")
    tables = csv_folder_scan(spark, str(tmp_path), single_line=["other"])
    assert [tuple(r) for r in tables["sellers"].orderBy("seller_id").collect()] == [
        ("s1", "01037", "n/a", "SP"), ("s2", "02000", None, "#N/A"),
    ]
    assert dict(tables["other"].dtypes) == {"code": "string", "size": "bigint", "share": "double", "none": "string"}
    assert {tuple(r) for r in tables["other"].collect()} == {("01037", 5, 0.5, None), ("2000", None, 2.0, None)}


def test_written_ids_take_less_than_a_byte_for_each_digit(spark, tmp_path):
    # Made-up ids in hexadecimal digits.
    ids = spark.range(20_000, numPartitions=1).selectExpr("md5(cast(id as string)) as order_id")
    for table in (materialize(ids), parquet_sink(spark, ids, str(tmp_path), "ids")):
        size = sum(os.path.getsize(f.removeprefix("file:").replace("///", "/")) for f in table.inputFiles())
        assert table.count() == 20_000 and size < 0.7 * 32 * 20_000
