"""Expected results of several jobs, stated as SQL (DuckDB dialect).

Each constant is one self-contained query over the raw tables, registered as
views under their own names. Tests run them in DuckDB and compare the Spark
jobs with the result. "File order" is the scan order of each raw table.
"""

from __future__ import annotations

_TS = "'%Y-%m-%d %H:%M:%S'"


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda r: CASE WHEN regexp_matches(r, '^\\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def _nan_null(x: str) -> str:
    # DuckDB's isnan() misses NaN read from Parquet, so NaN is recognised by its text form.
    return f"CASE WHEN lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {x} END"


def _ts(x: str) -> str:
    return f"strptime({x}, {_TS})"


def _median_ts(x: str) -> str:
    return f"make_timestamp(CAST(floor(quantile_cont(epoch_us({x}), 0.5)) AS BIGINT))"


# Cleaned tables as common table expressions, in the order the cleaning jobs run.
CLEANED_TABLES_CTE = f"""
orders_numbered AS (SELECT *, row_number() OVER () AS _rn FROM shop_orders),
orders_first AS (
  SELECT * EXCLUDE (_rn, _k) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _rn) AS _k FROM orders_numbered)
  WHERE _k = 1),
orders_parsed AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         coalesce({_ts('order_approved_at')}, {_ts('order_purchase_timestamp')}) AS order_approved_at,
         {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM orders_first),
status_medians AS (
  SELECT order_status,
         {_median_ts('order_delivered_carrier_date')} AS med_carrier,
         {_median_ts('order_delivered_customer_date')} AS med_customer
  FROM orders_parsed WHERE order_status IS NOT NULL GROUP BY order_status),
clean_orders AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         coalesce(o.order_delivered_carrier_date, m.med_carrier) AS order_delivered_carrier_date,
         coalesce(o.order_delivered_customer_date, m.med_customer) AS order_delivered_customer_date,
         o.order_estimated_delivery_date
  FROM orders_parsed o LEFT JOIN status_medians m ON o.order_status = m.order_status),
customers_numbered AS (SELECT *, row_number() OVER () AS _rn FROM shop_customers),
clean_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         {_title('customer_city')} AS customer_city, upper(customer_state) AS customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _rn) AS _k FROM customers_numbered)
  WHERE _k = 1),
clean_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, {_ts('shipping_limit_date')} AS shipping_limit_date,
         price, freight_value
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
               {_nan_null('price')} AS price,
               {_nan_null('freight_value')} AS freight_value
        FROM order_lines)),
clean_payments AS (
  SELECT order_id, payment_sequential, {_title('payment_type')} AS payment_type, payment_installments,
         payment_value
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
               {_nan_null('payment_value')} AS payment_value
        FROM order_payments)),
clean_reviews AS (
  SELECT review_id, order_id, review_score,
         coalesce(review_comment_title, 'No Title') AS review_comment_title,
         coalesce(review_comment_message, 'No Message') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM (SELECT DISTINCT * FROM order_reviews))
"""

# The wide order table W over the complete rows of the five cleaned tables.
WIDE_CTE = """
wide AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
         r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
         r.review_creation_date, r.review_answer_timestamp
  FROM (SELECT * FROM clean_orders WHERE COLUMNS(*) IS NOT NULL) o
  LEFT JOIN (SELECT * FROM clean_customers WHERE COLUMNS(*) IS NOT NULL) c ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT * FROM clean_items WHERE COLUMNS(*) IS NOT NULL) i ON o.order_id = i.order_id
  LEFT JOIN (SELECT * FROM clean_payments WHERE COLUMNS(*) IS NOT NULL) p ON o.order_id = p.order_id
  LEFT JOIN (SELECT * FROM clean_reviews WHERE COLUMNS(*) IS NOT NULL) r ON o.order_id = r.order_id)
"""

PERSON_FEATURES_CTE = """
clock AS (SELECT max(order_purchase_timestamp) AS t FROM wide),
persons AS (
  SELECT w.customer_unique_id,
         max(w.order_purchase_timestamp) AS last_purchase,
         CAST(max(w.order_purchase_timestamp) < (SELECT t FROM clock) - INTERVAL 180 DAY AS INTEGER) AS is_churned,
         count(*) AS customer_lifetime_orders,
         avg(w.payment_value) AS customer_avg_order_value,
         CAST(floor((epoch_us((SELECT t FROM clock)) - epoch_us(max(w.order_purchase_timestamp)))
                    / 86400000000) AS BIGINT) AS customer_days_since_last_order,
         avg(w.payment_installments) AS customer_avg_installments,
         avg(w.review_score) AS avg_review_score,
         count(w.review_id) AS total_reviews
  FROM wide w WHERE w.customer_unique_id IS NOT NULL GROUP BY w.customer_unique_id)
"""

WITH_PERSONS = "WITH " + CLEANED_TABLES_CTE + "," + WIDE_CTE + "," + PERSON_FEATURES_CTE

CLEAN_ORDERS_SQL = "WITH " + CLEANED_TABLES_CTE + " SELECT * FROM clean_orders"
CLEAN_CUSTOMERS_SQL = "WITH " + CLEANED_TABLES_CTE + " SELECT * FROM clean_customers"
CLEAN_ORDER_ITEMS_SQL = "WITH " + CLEANED_TABLES_CTE + " SELECT * FROM clean_items"
CLEAN_PAYMENTS_SQL = "WITH " + CLEANED_TABLES_CTE + " SELECT * FROM clean_payments"
CLEAN_REVIEWS_SQL = "WITH " + CLEANED_TABLES_CTE + " SELECT * FROM clean_reviews"
ORDER_WIDE_JOIN_SQL = "WITH " + CLEANED_TABLES_CTE + "," + WIDE_CTE + " SELECT * FROM wide"
CUSTOMER_CHURN_FEATURES_SQL = WITH_PERSONS + " SELECT * FROM persons"
LAST_ORDER_DATE_SQL = WITH_PERSONS + " SELECT customer_unique_id, last_purchase FROM persons"
CHURN_LABEL_SQL = WITH_PERSONS + " SELECT customer_unique_id, is_churned FROM persons"
LIFETIME_ORDERS_SQL = WITH_PERSONS + " SELECT customer_unique_id, customer_lifetime_orders FROM persons"
AVG_ORDER_VALUE_SQL = WITH_PERSONS + " SELECT customer_unique_id, customer_avg_order_value FROM persons"
DAYS_SINCE_LAST_ORDER_SQL = (
    WITH_PERSONS + " SELECT customer_unique_id, customer_days_since_last_order FROM persons"
)
AVG_INSTALLMENTS_SQL = WITH_PERSONS + " SELECT customer_unique_id, customer_avg_installments FROM persons"
REVIEW_FEATURES_SQL = WITH_PERSONS + " SELECT customer_unique_id, avg_review_score, total_reviews FROM persons"
SPLIT_BY_LABEL_SQL = WITH_PERSONS + " SELECT * FROM persons WHERE is_churned = 1"
HIGH_SPENDER_FLAG_SQL = (
    "WITH " + CLEANED_TABLES_CTE + "," + WIDE_CTE + """,
p90 AS (SELECT quantile_cont(payment_value, 0.9) AS p FROM wide)
SELECT order_id, customer_unique_id, payment_value,
       CASE WHEN payment_value > (SELECT p FROM p90) THEN 1 ELSE 0 END AS is_high_spender
FROM wide"""
)
ATTACH_CUSTOMER_FEATURES_SQL = (
    WITH_PERSONS + """,
p90 AS (SELECT quantile_cont(payment_value, 0.9) AS p FROM wide)
SELECT w.order_id, w.customer_unique_id, w.payment_value,
       CASE WHEN w.payment_value > (SELECT p FROM p90) THEN 1 ELSE 0 END AS is_high_spender,
       f.is_churned, f.customer_lifetime_orders, f.customer_avg_order_value,
       f.customer_days_since_last_order, f.customer_avg_installments, f.avg_review_score, f.total_reviews
FROM wide w LEFT JOIN persons f ON w.customer_unique_id = f.customer_unique_id"""
)
ACCURACY_SQL = WITH_PERSONS + """
SELECT count(*) AS rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE CAST(customer_lifetime_orders = 1 AS INTEGER) = is_churned) / count(*)
       END AS accuracy
FROM persons"""

CUSTOMER_LAST_ORDER_STREAM_SQL = "WITH " + CLEANED_TABLES_CTE + f"""
SELECT c.customer_unique_id,
       max({_ts('o.order_purchase_timestamp')}) AS last_purchase,
       count(DISTINCT o.order_id) AS orders
FROM shop_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id"""

_ORDER_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
_MEASURES = (
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)

DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (_rn, _k) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _rn) AS _k
  FROM (SELECT *, row_number() OVER () AS _rn FROM shop_orders))
WHERE _k = 1"""

DEDUP_ROWS_SQL = f"""
SELECT DISTINCT geolocation_zip_code_prefix, {_nan_null('geolocation_lat')} AS geolocation_lat,
       {_nan_null('geolocation_lng')} AS geolocation_lng, geolocation_city, geolocation_state
FROM geolocation"""

DROP_NULL_ROWS_SQL = "SELECT * FROM shop_orders WHERE COLUMNS(*) IS NOT NULL"

NORMALIZE_NULLS_SQL = "SELECT product_id, product_category_name, " + ", ".join(
    f"{_nan_null(c)} AS {c}" for c in _MEASURES
) + " FROM products"

TRANSLATE_LOOKUP_SQL = f"""
SELECT p.*, c.product_category_name_english
FROM ({NORMALIZE_NULLS_SQL}) p
LEFT JOIN category_names c ON p.product_category_name = c.product_category_name"""

DROP_COLUMNS_SQL = f"SELECT product_id, product_category_name_english FROM ({TRANSLATE_LOOKUP_SQL})"

UNTRANSLATED_CATEGORIES_SQL = """
SELECT DISTINCT p.product_category_name FROM products p
WHERE p.product_category_name IS NULL
   OR p.product_category_name NOT IN (SELECT product_category_name FROM category_names)"""

TITLE_CASE_SQL = f"""
SELECT customer_city, {_title('customer_city')} AS city_title
FROM (SELECT DISTINCT customer_city FROM shop_customers WHERE customer_city IS NOT NULL)"""

UPPER_CASE_SQL = """
SELECT state, upper(state) AS state_upper FROM (
  SELECT customer_state AS state FROM shop_customers UNION SELECT seller_state FROM sellers)
WHERE state IS NOT NULL"""

PARSE_TIMESTAMPS_SQL = "SELECT order_id, " + ", ".join(
    f"{_ts(c)} AS {c}" for c in _ORDER_TIMES
) + " FROM shop_orders"

FILL_CONSTANT_SQL = """
SELECT review_id, order_id, coalesce(review_comment_title, 'No Title') AS review_comment_title,
       coalesce(review_comment_message, 'No Message') AS review_comment_message
FROM order_reviews"""

FILL_FROM_COLUMN_SQL = f"""
SELECT order_id, {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       coalesce({_ts('order_approved_at')}, {_ts('order_purchase_timestamp')}) AS order_approved_at
FROM shop_orders"""

STATUS_DELIVERY_MEDIANS_SQL = "WITH " + CLEANED_TABLES_CTE + f"""
SELECT order_status, count(*) AS orders,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS carrier_missing,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS customer_missing,
       {_median_ts('order_delivered_carrier_date')} AS median_carrier_date,
       {_median_ts('order_delivered_customer_date')} AS median_customer_date
FROM orders_parsed WHERE order_status IS NOT NULL GROUP BY order_status"""

GROUP_MEDIAN_FILL_SQL = "WITH " + CLEANED_TABLES_CTE + """
SELECT order_id, order_status, order_delivered_carrier_date, order_delivered_customer_date FROM clean_orders"""

_PAY = f"""(SELECT order_id, payment_sequential, payment_type, payment_installments,
                   {_nan_null('payment_value')} AS payment_value FROM order_payments)"""

MEDIAN_IMPUTE_SQL = f"""
SELECT order_id, payment_sequential,
       coalesce(CAST(payment_installments AS DOUBLE), (SELECT median(payment_installments) FROM {_PAY})) AS payment_installments,
       coalesce(payment_value, (SELECT quantile_cont(payment_value, 0.5) FROM {_PAY})) AS payment_value
FROM {_PAY}"""

STANDARD_SCALE_SQL = f"""
WITH l AS (SELECT order_id, order_item_id, {_nan_null('price')} AS price,
                  {_nan_null('freight_value')} AS freight_value FROM order_lines),
m AS (SELECT avg(price) AS mp, stddev_pop(price) AS sp, avg(freight_value) AS mf,
             stddev_pop(freight_value) AS sf FROM l)
SELECT order_id, order_item_id,
       CASE WHEN price IS NULL THEN NULL WHEN sp = 0 THEN 0.0 ELSE (price - mp) / sp END AS price_scaled,
       CASE WHEN freight_value IS NULL THEN NULL WHEN sf = 0 THEN 0.0 ELSE (freight_value - mf) / sf END AS freight_scaled
FROM l, m"""

IQR_FILTER_SQL = f"""
WITH q AS (SELECT quantile_cont(payment_value, 0.25) AS q1, quantile_cont(payment_value, 0.75) AS q3 FROM {_PAY})
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
FROM {_PAY} p, q
WHERE p.payment_value BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)"""

IQR_OUTLIER_REPORT_SQL = f"""
WITH v AS (
  SELECT 'payment_sequential' AS column_name, CAST(payment_sequential AS DOUBLE) AS value FROM {_PAY}
  UNION ALL SELECT 'payment_installments', CAST(payment_installments AS DOUBLE) FROM {_PAY}
  UNION ALL SELECT 'payment_value', payment_value FROM {_PAY}),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY column_name)
SELECT v.column_name, v.value, count(*) AS rows
FROM v JOIN q ON v.column_name = q.column_name
WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)
GROUP BY v.column_name, v.value"""


def _dup(table: str, key: str | None, cols: str = "*") -> str:
    group = key if key else "ALL"
    label = key if key else "all columns"
    return f"""
SELECT '{table}' AS table_name, '{label}' AS dedup_key,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS duplicated_rows,
       coalesce(sum(n - 1), 0) AS removed_rows, count(*) AS remaining_rows
FROM (SELECT {"" if key else "*, "}count(*) AS n FROM (SELECT {cols} FROM {table}) GROUP BY {group})"""


DUPLICATE_REPORT_SQL = " UNION ALL ".join([
    _dup("shop_orders", "order_id"),
    _dup("shop_customers", "customer_id"),
    _dup("order_lines", None, f"order_id, order_item_id, product_id, seller_id, shipping_limit_date, "
         f"{_nan_null('price')} AS price, {_nan_null('freight_value')} AS freight_value"),
    _dup("order_payments", None, f"order_id, payment_sequential, payment_type, payment_installments, "
         f"{_nan_null('payment_value')} AS payment_value"),
    _dup("order_reviews", None),
    _dup("products", "product_id"),
    _dup("sellers", "seller_id"),
    _dup("geolocation", None, f"geolocation_zip_code_prefix, {_nan_null('geolocation_lat')} AS a, "
         f"{_nan_null('geolocation_lng')} AS b, geolocation_city, geolocation_state"),
])

CLEAN_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, {_title('seller_city')} AS seller_city, upper(seller_state) AS seller_state
FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY _rn) AS _k
      FROM (SELECT *, row_number() OVER () AS _rn FROM sellers))
WHERE _k = 1"""

CLEAN_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       {_title('geolocation_city')} AS geolocation_city, upper(geolocation_state) AS geolocation_state
FROM ({DEDUP_ROWS_SQL})"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, {_title('name')} AS product_category_name_english
FROM (SELECT product_id, coalesce(product_category_name_english, product_category_name, 'Unknown') AS name,
             row_number() OVER (PARTITION BY product_id ORDER BY _rn) AS _k
      FROM (SELECT *, row_number() OVER () AS _rn FROM ({TRANSLATE_LOOKUP_SQL})))
WHERE _k = 1"""

PARQUET_SINK_SQL = CLEAN_ORDERS_SQL

# Statistics of the churn training set over W rows (see feature_statistics).
_FIT_CTE = """,
attached AS (
  SELECT w.order_id, w.customer_unique_id, w.payment_value, f.is_churned,
         CAST(f.customer_lifetime_orders AS DOUBLE) AS customer_lifetime_orders,
         f.customer_avg_order_value, f.customer_avg_installments, f.avg_review_score
  FROM wide w LEFT JOIN persons f ON w.customer_unique_id = f.customer_unique_id),
quart AS (
  SELECT quantile_cont(customer_avg_order_value, 0.25) AS q1,
         quantile_cont(customer_avg_order_value, 0.75) AS q3 FROM attached),
fences AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quart),
inside AS (
  SELECT a.* FROM attached a, fences f
  WHERE a.customer_avg_order_value BETWEEN f.lower_fence AND f.upper_fence),
medians AS (
  SELECT quantile_cont(customer_avg_order_value, 0.5) AS median_value,
         quantile_cont(customer_avg_installments, 0.5) AS median_installments,
         quantile_cont(avg_review_score, 0.5) AS median_review_score FROM inside),
filled AS (
  SELECT i.customer_unique_id, i.order_id, i.is_churned, i.customer_lifetime_orders,
         coalesce(i.customer_avg_order_value, m.median_value) AS customer_avg_order_value,
         coalesce(i.customer_avg_installments, m.median_installments) AS customer_avg_installments,
         coalesce(i.avg_review_score, m.median_review_score) AS avg_review_score
  FROM inside i, medians m),
moments AS (
  SELECT avg(customer_lifetime_orders) AS mean_orders, stddev_pop(customer_lifetime_orders) AS std_orders,
         avg(customer_avg_order_value) AS mean_value, stddev_pop(customer_avg_order_value) AS std_value,
         avg(customer_avg_installments) AS mean_installments,
         stddev_pop(customer_avg_installments) AS std_installments,
         avg(avg_review_score) AS mean_score, stddev_pop(avg_review_score) AS std_score FROM filled),
scaled AS (
  SELECT f.customer_unique_id, f.order_id,
         CASE WHEN m.std_orders = 0 THEN 0.0 ELSE (f.customer_lifetime_orders - m.mean_orders) / m.std_orders END AS customer_lifetime_orders,
         CASE WHEN m.std_value = 0 THEN 0.0 ELSE (f.customer_avg_order_value - m.mean_value) / m.std_value END AS customer_avg_order_value,
         CASE WHEN m.std_installments = 0 THEN 0.0 ELSE (f.customer_avg_installments - m.mean_installments) / m.std_installments END AS customer_avg_installments,
         CASE WHEN m.std_score = 0 THEN 0.0 ELSE (f.avg_review_score - m.mean_score) / m.std_score END AS avg_review_score,
         f.is_churned
  FROM filled f, moments m)
"""

FEATURE_STATISTICS_SQL = WITH_PERSONS + _FIT_CTE + """
SELECT (SELECT t FROM clock) AS max_purchase, (SELECT t FROM clock) - INTERVAL 180 DAY AS churn_threshold,
       (SELECT quantile_cont(payment_value, 0.9) FROM wide) AS high_spend_threshold,
       f.q1, f.q3, f.lower_fence, f.upper_fence, m.median_value, m.median_installments, m.median_review_score,
       s.mean_orders, s.std_orders, s.mean_value, s.std_value, s.mean_installments, s.std_installments,
       s.mean_score, s.std_score
FROM fences f, medians m, moments s"""

SCALED_FEATURE_MATRIX_SQL = WITH_PERSONS + _FIT_CTE + " SELECT * FROM scaled"
SELECT_FEATURES_SQL = WITH_PERSONS + _FIT_CTE + """
SELECT customer_lifetime_orders, customer_avg_order_value, customer_avg_installments, avg_review_score, is_churned
FROM scaled"""
UNION_ALL_SQL = SELECT_FEATURES_SQL

CLASSIFICATION_REPORT_SQL = WITH_PERSONS + """,
pairs AS (SELECT CAST(is_churned AS VARCHAR) AS y, CAST(CAST(customer_lifetime_orders = 1 AS INTEGER) AS VARCHAR) AS p
          FROM persons),
labels AS (SELECT y AS label FROM pairs UNION SELECT p FROM pairs),
per_class AS (
  SELECT l.label,
         coalesce(count(*) FILTER (WHERE q.y = l.label AND q.p = l.label) / nullif(count(*) FILTER (WHERE q.p = l.label), 0), 0) AS precision,
         coalesce(count(*) FILTER (WHERE q.y = l.label AND q.p = l.label) / nullif(count(*) FILTER (WHERE q.y = l.label), 0), 0) AS recall,
         count(*) FILTER (WHERE q.y = l.label) AS support
  FROM labels l, pairs q GROUP BY l.label),
with_f1 AS (
  SELECT label, precision, recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support FROM per_class)
SELECT * FROM with_f1
UNION ALL SELECT 'accuracy', NULL, NULL, count(*) FILTER (WHERE y = p) / count(*), count(*) FROM pairs
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM with_f1
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM with_f1"""


def _declared(table: str) -> list[tuple[str, str]]:
    from shopspark.sources.schemas import RAW_SCHEMAS_DDL

    return [tuple(part.strip().split(" ", 1)) for part in RAW_SCHEMAS_DDL[table].split(",")]


def _raw_tables() -> list[str]:
    from shopspark.sources.schemas import RAW_TABLES

    return list(RAW_TABLES)


def _missing(col: str, typ: str) -> str:
    if typ == "double":
        return f"({col} IS NULL OR lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan'))"
    return f"{col} IS NULL"


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, '{typ}' AS data_type, "
    f"(SELECT count(*) FROM {t}) AS row_count, {len(_declared(t))} AS column_count"
    for t in _raw_tables()
    for i, (c, typ) in enumerate(_declared(t))
)

_DEDUP_COLUMNS = {
    "shop_orders": "order_id", "shop_customers": "customer_id", "sellers": "seller_id", "products": "product_id",
}


def _dup_all_columns(t: str) -> str:
    cols = ", ".join(
        _nan_null(c) + f" AS {c}" if typ == "double" else c for c, typ in _declared(t)
    )
    return _dup(t, _DEDUP_COLUMNS.get(t), cols if t not in _DEDUP_COLUMNS else "*")


DATA_QUALITY_REPORT_SQL = "WITH dups AS (" + " UNION ALL ".join(_dup_all_columns(t) for t in _raw_tables()) + "), cols AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{typ}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {_missing(c, typ)}) AS missing_count FROM {t}"
    for t in _raw_tables()
    for c, typ in _declared(t)
) + """)
SELECT c.table_name, c.column_name, c.data_type, c.row_count, c.missing_count,
       CASE WHEN c.row_count = 0 THEN NULL ELSE printf('%.2f%%', c.missing_count / c.row_count * 100) END AS missing_percentage,
       d.duplicated_rows, d.removed_rows
FROM cols c JOIN dups d ON c.table_name = d.table_name"""


def _numeric_profile(t: str, c: str, typ: str) -> str:
    v = _nan_null(c) if typ == "double" else f"CAST({c} AS DOUBLE)"
    return f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, n AS non_null_rows, q1, q3, lo AS lower_fence, hi AS upper_fence,
       (SELECT count(*) FROM (SELECT {v} AS v FROM {t}) WHERE v < lo OR v > hi) AS outlier_rows
FROM (SELECT n, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
            FROM (SELECT {v} AS v FROM {t})))"""


OUTLIER_REPORT_ALL_TABLES_SQL = " UNION ALL ".join(
    _numeric_profile(t, c, typ)
    for t in _raw_tables()
    for c, typ in _declared(t)
    if typ in ("int", "bigint", "double")
)

MISSING_PERCENTAGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS \"Column\", "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE printf('%.2f%%', count(*) FILTER (WHERE {_missing(c, typ)}) / count(*) * 100) END "
    f"AS \"Missing Percentage\" FROM {t}"
    for t in _raw_tables()
    for c, typ in _declared(t)
)
