"""Expected results of the business reports as DuckDB SQL over the raw tables."""

from shopspark.plans.expected_sql import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_GEOLOCATION_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_SELLERS_SQL,
    DEDUP_BY_KEY_SQL,
)

SELLER_DELIVERY_REPORT_SQL = f"""
WITH o AS ({DEDUP_BY_KEY_SQL}),
sold AS (SELECT DISTINCT order_id, seller_id FROM order_lines WHERE seller_id IS NOT NULL),
d AS (
    SELECT seller_id, epoch(CAST(order_delivered_customer_date AS TIMESTAMP))
        - epoch(CAST(order_estimated_delivery_date AS TIMESTAMP)) AS s
    FROM sold JOIN o USING (order_id)
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (s > 0) AS late_deliveries,
    avg(s) FILTER (s > 0) / 86400 AS mean_delay_days
FROM d GROUP BY seller_id
"""

CATEGORY_SALES_BY_MONTH_SQL = f"""
WITH o AS ({DEDUP_BY_KEY_SQL}), l AS ({CLEAN_ORDER_ITEMS_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS TIMESTAMP)) AS DATE) AS month,
    coalesce(product_category_name_english, 'Unknown') AS category,
    count(DISTINCT order_id) AS orders, count(*) AS lines,
    coalesce(sum(price), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight
FROM l JOIN o USING (order_id) LEFT JOIN p USING (product_id)
GROUP BY ALL
"""

SHIPPING_LANE_REPORT_SQL = f"""
WITH o AS ({DEDUP_BY_KEY_SQL}), l AS ({CLEAN_ORDER_ITEMS_SQL}), c AS ({CLEAN_CUSTOMERS_SQL}),
s AS ({CLEAN_SELLERS_SQL}), g AS ({CLEAN_GEOLOCATION_SQL}),
place AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM g GROUP BY prefix
),
lane AS (
    SELECT seller_state, customer_state, freight_value,
        2 * 6371 * asin(sqrt(least(1.0, power(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * power(sin((b.lng - a.lng) / 2), 2)))) AS km
    FROM l JOIN o USING (order_id) LEFT JOIN s USING (seller_id) LEFT JOIN c USING (customer_id)
    LEFT JOIN place a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN place b ON b.prefix = customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS lines, avg(freight_value) AS mean_freight,
    count(km) AS located_lines, avg(km) AS mean_distance_km
FROM lane GROUP BY ALL
"""


def _unmatched(child: str, column: str, parent: str, parent_column: str | None = None) -> str:
    missing = f"{column} NOT IN (SELECT {parent_column or column} FROM {parent} WHERE {parent_column or column} IS NOT NULL)"
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count({column}) AS filled_rows,
    count({column}) FILTER ({missing}) AS unmatched_rows, count(DISTINCT {column}) FILTER ({missing}) AS unmatched_keys
FROM {child}"""


UNMATCHED_KEYS_REPORT_SQL = " UNION ALL ".join([
    _unmatched("shop_orders", "customer_id", "shop_customers"),
    _unmatched("order_lines", "order_id", "shop_orders"),
    _unmatched("order_payments", "order_id", "shop_orders"),
    _unmatched("order_reviews", "order_id", "shop_orders"),
    _unmatched("order_lines", "product_id", "products"),
    _unmatched("order_lines", "seller_id", "sellers"),
    _unmatched("products", "product_category_name", "category_names"),
    _unmatched("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    _unmatched("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
])

_PURCHASES = f"""
o AS (SELECT * FROM ({CLEAN_ORDERS_SQL}) WHERE COLUMNS(*) IS NOT NULL),
c AS (SELECT * FROM ({CLEAN_CUSTOMERS_SQL}) WHERE COLUMNS(*) IS NOT NULL),
b AS (
    SELECT customer_unique_id AS person, order_id, order_purchase_timestamp AS t, date_trunc('month', order_purchase_timestamp) AS m
    FROM o LEFT JOIN c USING (customer_id)
)"""

COHORT_RETENTION_SQL = f"""
WITH {_PURCHASES},
f AS (SELECT person, min(m) AS cohort FROM b WHERE person IS NOT NULL GROUP BY person),
size AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort),
every AS (
    SELECT cohort, n, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM b WHERE person IS NOT NULL)) + 1)) AS k
    FROM size
),
back AS (SELECT cohort, date_diff('month', cohort, m) AS k, count(DISTINCT person) AS r FROM b JOIN f USING (person) GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(k AS INT) AS months_later, n AS cohort_people,
    coalesce(r, 0) AS returning_people, coalesce(r, 0) / n AS retention
FROM every LEFT JOIN back USING (cohort, k)
"""

MONTHLY_CHURN_TREND_SQL = f"""
WITH {_PURCHASES},
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS month FROM b),
known AS (SELECT month, person, max(t) AS t FROM months JOIN b ON m <= month GROUP BY ALL),
judged AS (SELECT month, person, t < max(t) OVER (PARTITION BY month) - INTERVAL 180 DAY AS churned FROM known)
SELECT CAST(month AS DATE) AS month, count(person) AS people, count(person) FILTER (churned) AS churned_people,
    count(person) FILTER (churned) / nullif(count(person), 0) AS churn_rate
FROM judged GROUP BY month
"""

REPURCHASE_CURVE_SQL = f"""
WITH {_PURCHASES},
v AS (SELECT DISTINCT person, date_trunc('second', t) AS t FROM b WHERE person IS NOT NULL),
n AS (SELECT t, lead(t) OVER (PARTITION BY person ORDER BY t) AS back FROM v),
w AS (
    SELECT CAST(floor((epoch(coalesce(back, (SELECT max(t) FROM b))) - epoch(t)) / 86400) AS INT) AS wait, back IS NOT NULL AS ended FROM n
),
every AS (SELECT CAST(unnest(range(0, (SELECT max(wait) FROM w) + 1)) AS INT) AS days),
d AS (
    SELECT days, (SELECT count(*) FROM w WHERE wait >= days) AS waiting, (SELECT count(*) FROM w WHERE wait = days AND ended) AS returned
    FROM every
)
SELECT days, waiting, returned, product(1 - returned / waiting) OVER (ORDER BY days) AS share_away FROM d
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {_PURCHASES},
y AS (SELECT order_id, sum(payment_value) AS paid FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY order_id),
p AS (
    SELECT person, max(t) AS last_purchase, count(*) AS orders, coalesce(round(sum(paid), 2), 0) AS spent
    FROM b LEFT JOIN y USING (order_id) WHERE person IS NOT NULL GROUP BY person
),
s AS (
    SELECT *, CAST(1 + (rank() OVER (ORDER BY last_purchase) - 1) * 5 // count(*) OVER () AS INT) AS r,
        CAST(1 + (rank() OVER (ORDER BY orders) - 1) * 5 // count(*) OVER () AS INT) AS f,
        CAST(1 + (rank() OVER (ORDER BY spent) - 1) * 5 // count(*) OVER () AS INT) AS m
    FROM p
)
SELECT *, concat(r, f, m) AS segment FROM s
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH l AS ({CLEAN_ORDER_ITEMS_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
b AS (
    SELECT DISTINCT order_id, coalesce(product_category_name_english, 'Unknown') AS category
    FROM l LEFT JOIN p USING (product_id) WHERE order_id IS NOT NULL
),
n AS (SELECT category, count(*) AS orders FROM b GROUP BY category),
pairs AS (
    SELECT x.category AS a, y.category AS b, count(*) AS k
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category GROUP BY ALL
)
SELECT a AS category_a, b AS category_b, u.orders AS orders_a, w.orders AS orders_b, k AS orders_both,
    k * (SELECT count(DISTINCT order_id) FROM b) / (u.orders * w.orders) AS lift
FROM pairs JOIN n u ON u.category = a JOIN n w ON w.category = b
"""
