"""Cleaning jobs for the nine raw marketplace tables.

Each cleaner takes raw DataFrames and returns the cleaned table. Step order is
part of the result: duplicates are removed before case folding and before
filling, so a cleaned table may still hold rows that became identical.
"Keep first" always means first in file order (``_row_order``), which keyed
cleaners need on their input; :func:`read_raw_tables` attaches it.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.functions.nulls import fill_constant, fill_from_column, nan_to_null
from shopspark.functions.text import title_case, upper_case
from shopspark.functions.times import parse_timestamp
from shopspark.operators.dedup import distinct_rows, duplicate_report, first_by_key
from shopspark.operators.impute import group_median_fill
from shopspark.operators.quality import column_report
from shopspark.operators.stats import join_small
from shopspark.session import materialize
from shopspark.sources.csv import csv_folder_scan
from shopspark.sources.folders import ROW_ORDER, read_table
from shopspark.sources.schemas import CLEANED_NAMES, RAW_TABLES, raw_schema
from shopspark.sources.sinks import write_table

log = logging.getLogger(__name__)

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
DELIVERY_TIMES = ("order_delivered_carrier_date", "order_delivered_customer_date")
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
NO_TITLE = "No Title"
NO_MESSAGE = "No Message"
UNKNOWN_CATEGORY = "Unknown"

# Duplicate rule of each raw table: a key column, or None for whole rows.
DEDUP_KEYS: dict[str, list[str] | None] = {
    "shop_orders": ["order_id"],
    "shop_customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "order_lines": None,
    "order_payments": None,
    "order_reviews": None,
    "geolocation": None,
    "category_names": None,
}


def read_raw_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """Read raw tables by name with their declared schemas and file order attached.

    A missing table is an error, not an empty table.
    """
    return {name: read_table(spark, folder, name, with_order=True, schema=raw_schema(name)) for name in names}


def _data(df: DataFrame) -> DataFrame:
    return df.drop(ROW_ORDER) if ROW_ORDER in df.columns else df


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop columns, failing on a name the table does not have (Spark would ignore it)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*cols)


def translate_lookup(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``product_category_name_english`` by exact match on the source category name.

    A null category matches nothing. The category table is small and is
    broadcast after its size has been checked.
    """
    names = categories.select("product_category_name", "product_category_name_english")
    return join_small(nan_to_null(products), names, ["product_category_name"]).select(
        *products.columns, "product_category_name_english"
    )


def untranslated_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct product categories without a translation, null included."""
    names = categories.select("product_category_name").distinct()
    return (
        products.select("product_category_name")
        .join(names.withColumn("_hit", F.lit(True)), "product_category_name", "left")
        .filter(F.col("_hit").isNull())
        .select("product_category_name")
        .distinct()
    )


def clean_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Translate categories, keep product_id and the English name, first row per product, title case."""
    translated = translate_lookup(products, categories)
    named = translated.withColumn(
        "product_category_name_english",
        F.coalesce(
            fill_from_column("product_category_name_english", "product_category_name"),
            F.lit(UNKNOWN_CATEGORY),
        ),
    )
    slim = drop_columns(named, ["product_category_name", *PRODUCT_MEASURES])
    kept = first_by_key(slim, "product_id")
    return kept.select(
        "product_id", title_case("product_category_name_english").alias("product_category_name_english")
    )


def _place(df: DataFrame, city: str, state: str) -> DataFrame:
    return df.withColumns({city: title_case(city), state: upper_case(state)})


def clean_customers(customers: DataFrame) -> DataFrame:
    """First row per customer_id; title-case the city, upper-case the state."""
    return _place(first_by_key(nan_to_null(customers), "customer_id"), "customer_city", "customer_state")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """First row per seller_id; title-case the city, upper-case the state."""
    return _place(first_by_key(nan_to_null(sellers), "seller_id"), "seller_city", "seller_state")


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Distinct rows, then title-case the city and upper-case the state."""
    return _place(distinct_rows(_data(geolocation)), "geolocation_city", "geolocation_state")


def clean_order_items(lines: DataFrame) -> DataFrame:
    """Distinct rows; parse the shipping limit time."""
    return distinct_rows(_data(lines)).withColumn(
        "shipping_limit_date", parse_timestamp("shipping_limit_date")
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """NaN to null, distinct rows, title-case the payment type."""
    return distinct_rows(_data(payments)).withColumn("payment_type", title_case("payment_type"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct rows (judged before filling), then placeholder title and message."""
    return fill_constant(
        distinct_rows(_data(reviews)),
        {"review_comment_title": NO_TITLE, "review_comment_message": NO_MESSAGE},
    )


def parse_order_times(orders: DataFrame) -> DataFrame:
    return orders.withColumns({c: parse_timestamp(c) for c in ORDER_TIMES})


def first_orders(orders: DataFrame) -> DataFrame:
    """First row per order_id in file order, with its five times parsed."""
    return parse_order_times(first_by_key(orders, "order_id"))


def clean_orders(orders: DataFrame, *, approx: bool = False) -> DataFrame:
    """First row per order, parsed times, approval from purchase, delivery from status medians."""
    kept = first_orders(orders).withColumn(
        "order_approved_at", fill_from_column("order_approved_at", "order_purchase_timestamp")
    )
    return group_median_fill(kept, "order_status", DELIVERY_TIMES, approx=approx)


# Each cleaned table by its short name: its cleaner and the raw tables the cleaner takes.
CLEANERS = {
    "products": (clean_products, ("products", "category_names")),
    "customers": (clean_customers, ("shop_customers",)),
    "geolocation": (clean_geolocation, ("geolocation",)),
    "order_items": (clean_order_items, ("order_lines",)),
    "payments": (clean_payments, ("order_payments",)),
    "reviews": (clean_reviews, ("order_reviews",)),
    "sellers": (clean_sellers, ("sellers",)),
    "orders": (clean_orders, ("shop_orders",)),
}


def raw_sources(names) -> list[str]:
    """The raw tables that the named cleaned tables are made from."""
    return [source for name in names for source in CLEANERS[name][1]]


def missing_report(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column of every raw table and every cleaned table."""
    before = [column_report(_data(df), name).withColumn("stage", F.lit("raw")) for name, df in raw.items()]
    after = [
        column_report(df, CLEANED_NAMES[name]).withColumn("stage", F.lit("cleaned"))
        for name, df in cleaned.items()
    ]
    out = before[0]
    for p in before[1:] + after:
        out = out.unionByName(p)
    return out


def raw_table_reports(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Duplicates per raw table under its cleaning rule and, with products, untranslated categories."""
    dups = [duplicate_report(_data(df), DEDUP_KEYS[name], name) for name, df in raw.items()]
    duplicates = dups[0]
    for p in dups[1:]:
        duplicates = duplicates.unionByName(p)
    reports = {"duplicate_report": duplicates}
    if "products" in raw:
        reports["untranslated_categories"] = untranslated_categories(raw["products"], raw["category_names"])
    return reports


# Independent table writes submitted to Spark at the same time; each is still
# split into tasks across the cluster, this only keeps small tables from
# leaving executors idle while a large one finishes.
CONCURRENT_WRITES = 4


def clean_all_tables(
    spark: SparkSession, raw_folder: str, out_folder: str, *, reports: bool = True, names=tuple(CLEANERS)
) -> DataFrame:
    """Clean the raw tables of ``raw_folder`` and write the cleaned tables to ``out_folder``.

    ``names`` picks cleaned tables by short name (default: all eight); only the
    raw tables they are made from are read. See :func:`write_cleaned` for the rest.
    """
    return write_cleaned(spark, read_raw_tables(spark, raw_folder, raw_sources(names)), out_folder, reports=reports, names=names)


def write_cleaned(
    spark: SparkSession, raw: dict[str, DataFrame], out_folder: str, *, reports: bool = True, names=tuple(CLEANERS)
) -> DataFrame:
    """Clean raw tables (with file order attached) and write the results to ``out_folder``.

    Each table is written with overwrite, so a rerun (also after a failure part
    way) leaves exactly one copy. With ``reports`` the duplicate and
    untranslated-category reports (from the raw tables, written alongside the
    tables) and the missing-value report (raw and written tables) are written
    beside them. Returns one row per cleaned table with the rows written.
    """

    def write(short: str) -> tuple[str, int]:
        name = CLEANED_NAMES[short]
        clean, sources = CLEANERS[short]
        path = write_table(clean(*(raw[source] for source in sources)), out_folder, name)
        rows = spark.read.parquet(path).count()
        log.info("wrote %s (%d rows)", name, rows)
        return name, rows

    def write_raw_report(item) -> None:
        write_table(item[1], out_folder, item[0])

    raw_reports = raw_table_reports(raw) if reports else {}
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        report_jobs = [pool.submit(write_raw_report, item) for item in raw_reports.items()]
        counts = list(pool.map(write, names))
        for job in report_jobs:
            job.result()
    if reports:
        written = {short: spark.read.parquet(f"{out_folder}/{CLEANED_NAMES[short]}.parquet") for short in names}
        write_table(missing_report(raw, written), out_folder, "missing_report")
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def clean_csv_folder(spark: SparkSession, csv_folder: str, out_folder: str, *, single_line: Collection[str] = ()) -> DataFrame:
    """Clean a folder of raw CSV exports; one row per written table with the rows read and written.

    The CSV files are parsed once. A missing table or column is an error.
    """
    tables = csv_folder_scan(spark, csv_folder, single_line=single_line, with_order=True)
    missing = [name for name in RAW_TABLES if name not in tables]
    if missing:
        raise FileNotFoundError(f"{csv_folder} lacks the tables {', '.join(missing)}")
    raw = {name: materialize(tables[name]) for name in RAW_TABLES}
    written = write_cleaned(spark, raw, out_folder)
    read = [(CLEANED_NAMES[name], raw[sources[0]].count()) for name, (_, sources) in CLEANERS.items()]
    counts = spark.createDataFrame(read, "table_name string, rows_read bigint")
    return counts.join(written, "table_name")


def clean_table(spark: SparkSession, raw_folder: str, out_folder: str, name: str) -> DataFrame:
    """Clean one table by short name, write it and its reports to ``out_folder``, and return it read back."""
    clean_all_tables(spark, raw_folder, out_folder, names=[name])
    return read_table(spark, out_folder, CLEANED_NAMES[name])
