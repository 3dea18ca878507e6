"""Ready-to-run jobs over a folder of raw marketplace tables.

Every function takes a Spark session and the folder holding the raw tables
and returns the job's result as a DataFrame. Jobs that work on cleaned data
first make sure the cleaned tables of that folder exist (see
:mod:`shopspark.plans.workspace`) and then read them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.functions.nulls import fill_constant, fill_from_column, nan_to_null
from shopspark.functions.text import title_case, upper_case
from shopspark.functions.times import parse_timestamp
from shopspark.operators import dedup, impute, outliers, quality, scale
from shopspark.plans import cleaning, features, metrics, model, workspace
from shopspark.plans.workspace import cleaned_folder
from shopspark.session import job_dir, materialize
from shopspark.sources.folders import folder_summary, parquet_folder_scan, read_table, table_path
from shopspark.sources.schemas import RAW_TABLES, raw_schema
from shopspark.sources.sinks import parquet_sink as write_and_read

PAYMENT_NUMBERS = ("payment_sequential", "payment_installments", "payment_value")


def _raw(spark, folder, *names, order=False):
    """Raw tables by name, read with their declared schemas."""
    if order:
        return cleaning.read_raw_tables(spark, folder, names)
    return {n: read_table(spark, folder, n, schema=raw_schema(n)) for n in names}


# ---------------------------------------------------------------- cleaning

def _clean(spark, folder, name):
    """One cleaned table, written with its duplicate and missing-value reports and read back."""
    return cleaning.clean_table(spark, folder, job_dir(spark, f"clean-{name}", folder), name)


def clean_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their English category (source name, then 'Unknown'), first row per product, title-cased."""
    return _clean(spark, folder, "products")


def clean_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """First row per customer_id in file order, city title-cased, state upper-cased."""
    return _clean(spark, folder, "customers")


def clean_geolocation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location rows without exact repeats, city title-cased, state upper-cased."""
    return _clean(spark, folder, "geolocation")


def clean_order_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without exact repeats, shipping limit parsed to a timestamp."""
    return _clean(spark, folder, "order_items")


def clean_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments without exact repeats (NaN as null), payment type title-cased."""
    return _clean(spark, folder, "payments")


def clean_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews without exact repeats, missing title and message filled with placeholders."""
    return _clean(spark, folder, "reviews")


def clean_sellers_job(spark: SparkSession, folder: str) -> DataFrame:
    """First row per seller_id in file order, city title-cased, state upper-cased."""
    return _clean(spark, folder, "sellers")


def clean_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """First row per order, five times parsed, approval and delivery gaps filled."""
    return _clean(spark, folder, "orders")


def clean_all_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all raw tables into an output folder under the shared work folder; a rerun replaces them."""
    return cleaning.clean_all_tables(spark, folder, job_dir(spark, "cleaned-tables", folder))


def parquet_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned orders as ``cleaned_orders_table`` and return them read back."""
    orders = cleaning.clean_orders(_raw(spark, folder, "shop_orders", order=True)["shop_orders"])
    return write_and_read(spark, orders, job_dir(spark, "sink", folder), "cleaned_orders_table")


def parquet_folder_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of every NAME.parquet table directly in the folder."""
    return folder_summary(spark, parquet_folder_scan(spark, folder))


# ---------------------------------------------------------------- reports

def duplicate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows caught by its duplicate rule, rows removed and rows left."""
    names = [n for n in RAW_TABLES if n != "category_names"]
    raw = _raw(spark, folder, *names)
    parts = [dedup.duplicate_report(raw[n], cleaning.DEDUP_KEYS[n], n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def iqr_outlier_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values of each numeric payment column outside the 1.5·IQR fences, with row counts."""
    pays = _raw(spark, folder, "order_payments")["order_payments"]
    return outliers.outlier_values(pays, PAYMENT_NUMBERS)


def untranslated_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product categories with no English name, null included."""
    raw = _raw(spark, folder, "products", "category_names")
    return cleaning.untranslated_categories(raw["products"], raw["category_names"])


def table_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of each raw table: position, type, row count and column count."""
    return quality.table_profile(_raw(spark, folder, *RAW_TABLES))


def data_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of each raw table: type, rows, missing values and percent, with duplicate counts."""
    return quality.data_quality_report(_raw(spark, folder, *RAW_TABLES), cleaning.DEDUP_KEYS)


def outlier_report_all_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, fences and outlier counts of every numeric column of every raw table."""
    return outliers.numeric_profile(spark, _raw(spark, folder, *RAW_TABLES))


# ---------------------------------------------------------------- single operators

def normalize_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw products with every NaN turned into null."""
    return nan_to_null(_raw(spark, folder, "products")["products"])


def translate_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw products with their English category name (null when untranslated)."""
    raw = _raw(spark, folder, "products", "category_names")
    return cleaning.translate_lookup(raw["products"], raw["category_names"])


def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Translated products reduced to product_id and the English name."""
    return cleaning.drop_columns(
        translate_lookup_job(spark, folder), ["product_category_name", *cleaning.PRODUCT_MEASURES]
    )


def drop_null_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders with a value in every column."""
    return _raw(spark, folder, "shop_orders")["shop_orders"].na.drop("any")


def dedup_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """First raw row of each order in file order, times still text."""
    return dedup.first_by_key(_raw(spark, folder, "shop_orders", order=True)["shop_orders"], "order_id")


def dedup_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw location rows without exact repeats, values unchanged."""
    return dedup.distinct_rows(_raw(spark, folder, "geolocation")["geolocation"])


def title_case_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw customer city with its title-cased form."""
    cities = _raw(spark, folder, "shop_customers")["shop_customers"].select("customer_city")
    return cities.filter(F.col("customer_city").isNotNull()).distinct().select(
        "customer_city", title_case("customer_city").alias("city_title")
    )


def upper_case_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw customer and seller state with its upper-cased form."""
    raw = _raw(spark, folder, "shop_customers", "sellers")
    states = raw["shop_customers"].select(F.col("customer_state").alias("state")).unionByName(
        raw["sellers"].select(F.col("seller_state").alias("state"))
    )
    return states.filter(F.col("state").isNotNull()).distinct().select(
        "state", upper_case("state").alias("state_upper")
    )


def parse_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five raw order times parsed to timestamps."""
    orders = _raw(spark, folder, "shop_orders")["shop_orders"]
    return orders.select("order_id", *[parse_timestamp(c).alias(c) for c in cleaning.ORDER_TIMES])


def fill_constant_job(spark: SparkSession, folder: str) -> DataFrame:
    """Review titles and messages with placeholders for missing text."""
    reviews = _raw(spark, folder, "order_reviews")["order_reviews"]
    return fill_constant(
        reviews.select("review_id", "order_id", "review_comment_title", "review_comment_message"),
        {"review_comment_title": cleaning.NO_TITLE, "review_comment_message": cleaning.NO_MESSAGE},
    )


def fill_from_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order approval time, falling back to the purchase time of the same row."""
    orders = _raw(spark, folder, "shop_orders")["shop_orders"]
    purchase = parse_timestamp("order_purchase_timestamp")
    return orders.select(
        "order_id",
        purchase.alias("order_purchase_timestamp"),
        fill_from_column(parse_timestamp("order_approved_at"), purchase).alias("order_approved_at"),
    )


def _first_orders(spark, folder):
    return cleaning.first_orders(_raw(spark, folder, "shop_orders", order=True)["shop_orders"])


def status_delivery_medians_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per order status: rows, missing delivery times and their medians."""
    med = impute.group_time_medians(_first_orders(spark, folder), "order_status", cleaning.DELIVERY_TIMES)
    return med.select(
        "order_status",
        F.col("rows").alias("orders"),
        F.col("order_delivered_carrier_date__missing").alias("carrier_missing"),
        F.col("order_delivered_customer_date__missing").alias("customer_missing"),
        F.col("order_delivered_carrier_date__median").alias("median_carrier_date"),
        F.col("order_delivered_customer_date__median").alias("median_customer_date"),
    )


def _group_median_fill(spark, folder, approx):
    filled = impute.group_median_fill(
        _first_orders(spark, folder), "order_status", cleaning.DELIVERY_TIMES, approx=approx
    )
    return filled.select("order_id", "order_status", *cleaning.DELIVERY_TIMES)


def group_median_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery times with gaps filled from the exact per-status medians."""
    return _group_median_fill(spark, folder, False)


def group_median_fill_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery times with gaps filled from bounded-memory per-status medians."""
    return _group_median_fill(spark, folder, True)


def _median_impute(spark, folder, approx):
    pays = _raw(spark, folder, "order_payments")["order_payments"]
    cols = ["payment_installments", "payment_value"]
    return impute.median_impute(pays, cols, approx=approx).select("order_id", "payment_sequential", *cols)


def median_impute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment installments and values with gaps filled from exact column medians."""
    return _median_impute(spark, folder, False)


def median_impute_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment installments and values with gaps filled from bounded-memory medians."""
    return _median_impute(spark, folder, True)


def standard_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line price and freight standardised to zero mean and unit population deviation."""
    lines = _raw(spark, folder, "order_lines")["order_lines"]
    scaled = scale.standard_scale(lines, ["price", "freight_value"], suffix="_scaled")
    return scaled.select(
        "order_id", "order_item_id", "price_scaled", F.col("freight_value_scaled").alias("freight_scaled")
    )


def iqr_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose value lies inside the inclusive 1.5·IQR fences."""
    return outliers.iqr_filter(_raw(spark, folder, "order_payments")["order_payments"], "payment_value")


def iqr_filter_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments inside fences built from bounded-memory quartile estimates."""
    pays = _raw(spark, folder, "order_payments")["order_payments"]
    return outliers.iqr_filter(pays, "payment_value", approx=True)


# ---------------------------------------------------------------- churn features

def _cleaned(spark, folder):
    return features.load_cleaned(spark, cleaned_folder(spark, folder))


def _inputs(spark, folder):
    return features.ChurnModelInputs.build(_cleaned(spark, folder))


def order_wide_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide order table: complete cleaned orders with customer, lines, payments, reviews."""
    return features.wide_order_table(_cleaned(spark, folder))


def customer_churn_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: last purchase, churn label and the purchase, payment and review features."""
    cleaned = _cleaned(spark, folder)
    # Every complete order is a row of W, so the latest purchase needs only the orders table.
    clock = features.ChurnClock.of(features.complete_rows(cleaned)["orders"])
    return features.person_features(features.order_summary(cleaned), clock)


def _person_columns(spark, folder, *cols):
    return customer_churn_features_job(spark, folder).select(features.PERSON, *cols)


def last_order_date_job(spark, folder):
    """Latest purchase time of each person."""
    return _person_columns(spark, folder, "last_purchase")


def churn_label_job(spark, folder):
    """Churn label of each person (last purchase more than 180 days before the latest)."""
    return _person_columns(spark, folder, "is_churned")


def lifetime_orders_job(spark, folder):
    """Wide order rows of each person, fan-out counted."""
    return _person_columns(spark, folder, "customer_lifetime_orders")


def avg_order_value_job(spark, folder):
    """Mean payment value of each person over wide rows."""
    return _person_columns(spark, folder, "customer_avg_order_value")


def days_since_last_order_job(spark, folder):
    """Whole days from each person's last purchase to the latest purchase."""
    return _person_columns(spark, folder, "customer_days_since_last_order")


def avg_installments_job(spark, folder):
    """Mean payment installments of each person over wide rows."""
    return _person_columns(spark, folder, "customer_avg_installments")


def review_features_job(spark, folder):
    """Mean review score and reviewed wide rows of each person."""
    return _person_columns(spark, folder, "avg_review_score", "total_reviews")


def split_by_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """The churned side of the person table (the other side is ``is_churned = 0``)."""
    return customer_churn_features_job(spark, folder).filter(F.col("is_churned") == 1)


def _high_spender(spark, folder, approx):
    cleaned = _cleaned(spark, folder)
    wide = features.wide_order_table(cleaned).select("order_id", features.PERSON, "payment_value")
    if approx:
        # Read for the threshold and again for the flags: join once.
        wide = materialize(wide)
    summary = features.order_summary(cleaned)
    threshold = features.high_spend_threshold(cleaned, summary, approx=approx, wide=wide)
    return wide.select(
        "order_id",
        features.PERSON,
        "payment_value",
        features.high_spender(F.col("payment_value"), threshold).alias("is_high_spender"),
    )


def high_spender_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide row flagged when its payment is above the exact 90th percentile."""
    return _high_spender(spark, folder, False)


def high_spender_flag_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide row flagged against a bounded-memory 90th percentile."""
    return _high_spender(spark, folder, True)


def attach_customer_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide row with its person's label, features and its high-spender flag."""
    inputs = _inputs(spark, folder)
    threshold = features.high_spend_threshold(inputs.cleaned, inputs.summary)
    return features.attach_person_features(inputs, threshold)


def _fitted(spark, folder):
    inputs = _inputs(spark, folder)
    threshold = features.high_spend_threshold(inputs.cleaned, inputs.summary)
    return inputs, features.fit_statistics(inputs, threshold)


def feature_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted statistics the training set depends on, as one row."""
    _, stats = _fitted(spark, folder)
    return features.statistics_frame(spark, stats)


def scaled_feature_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows of people inside the fences with filled, standardised features."""
    inputs, stats = _fitted(spark, folder)
    return features.scaled_rows(inputs, stats)


def select_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four model features and the label of the scaled rows."""
    return scaled_feature_matrix_job(spark, folder).select(*features.FEATURES, "is_churned")


def union_all_job(spark: SparkSession, folder: str) -> DataFrame:
    """Churned scaled rows followed by the others, repeats kept."""
    rows = materialize(select_features_job(spark, folder))
    return rows.filter(F.col("is_churned") == 1).unionByName(rows.filter(F.col("is_churned") == 0))


def training_rows(spark: SparkSession, folder: str, seed: int = features.SEED) -> DataFrame:
    """The balanced training set with its hidden per-row key."""
    inputs, stats = _fitted(spark, folder)
    return features.balance_classes(features.training_orders(inputs, stats), seed)


def churn_training_set_job(spark: SparkSession, folder: str) -> DataFrame:
    """Class-balanced training set: every churned row plus as many drawn others."""
    return training_rows(spark, folder).drop(features.ROW_KEY)


def resample_to_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Only the drawn class-0 rows of the balanced set."""
    rows = training_rows(spark, folder)
    return rows.filter(F.col(features.ROW_KEY).startswith("draw|")).drop(features.ROW_KEY)


def _rule_predictions(spark, folder):
    persons = customer_churn_features_job(spark, folder)
    return persons.withColumn(
        "prediction", (F.col("customer_lifetime_orders") == 1).cast("int")
    )


def accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the rule 'one wide row means churned' against the churn label."""
    return metrics.accuracy(_rule_predictions(spark, folder), "is_churned", "prediction")


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the one-wide-row rule."""
    return metrics.classification_report(_rule_predictions(spark, folder), "is_churned", "prediction")


# ---------------------------------------------------------------- model

def _split(spark, folder):
    return model.split_train_test(training_rows(spark, folder))


def train_test_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training set with an exact, seeded 20% test flag."""
    return _split(spark, folder).drop(features.ROW_KEY)


def class_weight_job(spark: SparkSession, folder: str) -> DataFrame:
    """Negatives, positives and the positive-class weight of the training rows."""
    return model.class_weight(_split(spark, folder).filter(~F.col("is_test")))


def _train(spark, folder):
    """Train on the folder's data, save the model with its statistics, and return it."""
    target = workspace.model_folder(spark, folder)
    trained = model.train_and_save(_inputs(spark, folder), target)
    workspace.mark_saved_model(spark, target)
    return trained


def _trained(spark, folder):
    """The saved model of this input, trained now if there is none."""
    target = workspace.model_folder(spark, folder)
    if not workspace.has_saved_model(spark, target):
        _train(spark, folder)
    return model.load_model(spark, target)


def train_churn_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and report test metrics (always trains afresh)."""
    return _train(spark, folder)[2]


def gbt_train_job(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted trees of the saved model: one row per round with its weight and size."""
    return model.tree_table(spark, _trained(spark, folder))


def early_stopping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out log loss per boosting round and the best round."""
    return model.loss_curve(spark, _trained(spark, folder))


def predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability and prediction for each row held out when the saved model was trained."""
    fitted = _trained(spark, folder)
    rows = read_table(spark, workspace.model_folder(spark, folder), model.HELD_OUT)
    return model.predict(fitted, rows).select("is_churned", "probability", "prediction")


def model_persist_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, then score held-out rows with the model in memory and with its saved copy, loaded in a new session."""
    fitted, split, _ = _train(spark, folder)
    loaded = model.load_model(spark.newSession(), workspace.model_folder(spark, folder))
    test = split.filter(F.col("is_test"))
    before = fitted.probabilities(test, "probability_before").select(features.ROW_KEY, "probability_before")
    after = loaded.probabilities(test, "probability_after").select(features.ROW_KEY, "probability_after")
    return before.join(after, features.ROW_KEY).orderBy(features.ROW_KEY).select(
        "probability_before", "probability_after"
    )


def score_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every person with the saved model and its stored statistics; scores are written as a table."""
    fitted = _trained(spark, folder)
    scores = model.score_persons(fitted, customer_churn_features_job(spark, folder))
    return write_and_read(spark, scores, job_dir(spark, "scores", folder), "customer_churn_scores")


# ---------------------------------------------------------------- streams over the raw tables

def _stream_paths(spark, purpose, folder):
    """Output and checkpoint of a stream: the same on every run, so that it goes on where it stopped."""
    base = job_dir(spark, purpose, folder)
    return f"{base}/table", f"{base}/checkpoint"


def clean_orders_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders from the raw orders read as a stream."""
    from shopspark.streaming import cleaning as stream

    out, ck = _stream_paths(spark, "orders-stream", folder)
    return stream.clean_orders_stream(spark, table_path(folder, "shop_orders"), out, ck)


def clean_order_items_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order lines from the raw lines read as a stream."""
    from shopspark.streaming import cleaning as stream

    out, ck = _stream_paths(spark, "items-stream", folder)
    return stream.clean_order_items_stream(spark, table_path(folder, "order_lines"), out, ck)


def clean_payments_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned payments from the raw payments read as a stream."""
    from shopspark.streaming import cleaning as stream

    out, ck = _stream_paths(spark, "payments-stream", folder)
    return stream.clean_payments_stream(spark, table_path(folder, "order_payments"), out, ck)


def clean_reviews_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reviews from the raw reviews read as a stream."""
    from shopspark.streaming import cleaning as stream

    out, ck = _stream_paths(spark, "reviews-stream", folder)
    return stream.clean_reviews_stream(spark, table_path(folder, "order_reviews"), out, ck)


def customer_last_order_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: latest purchase and distinct orders, kept up to date from the order stream."""
    from shopspark.streaming import cleaning as stream

    out, ck = _stream_paths(spark, "person-orders-stream", folder)
    customers = cleaning.clean_table(spark, folder, job_dir(spark, "person-orders-customers", folder), "customers")
    return stream.customer_last_order_stream(spark, table_path(folder, "shop_orders"), customers, out, ck)


def missing_percentage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and column: the share of missing values (null or NaN) as text like ``12.50%``."""
    raw = _raw(spark, folder, *RAW_TABLES)
    parts = [
        quality.missing_percentage(df).select(F.lit(name).alias("table_name"), "Column", "Missing Percentage")
        for name, df in raw.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
