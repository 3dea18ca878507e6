"""Business reports over the marketplace tables: sellers, sales, lanes, retention and churn over time.

Every job takes a Spark session and the folder of raw tables. Rows are reduced
per order, person or key before they are grouped by month, state or seller, so
a seller, product or person with a large share of the rows costs no task more.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspark.functions.times import MICROS_PER_DAY, to_micros
from shopspark.operators.joins import skew_safe_left_join
from shopspark.operators.quantiles import exact_quantile_values
from shopspark.operators.stats import join_small, one_row
from shopspark.plans import cleaning
from shopspark.plans.features import CHURN_DAYS, PERSON, exact_sum
from shopspark.plans.jobs import customer_churn_features_job
from shopspark.session import materialize
from shopspark.sources.folders import read_table
from shopspark.sources.schemas import raw_schema

EARTH_RADIUS_KM = 6371.0

#: Child table and column, parent table and column of every relation between the raw tables.
RELATIONS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)

DRIFT_FEATURES = (
    "customer_lifetime_orders", "customer_avg_order_value", "customer_days_since_last_order",
    "customer_avg_installments", "avg_review_score", "total_reviews",
)
DRIFT_PERCENTILES = (10, 25, 50, 75, 90)


def seller_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, late deliveries and their mean delay in days; an order counts once per seller."""
    raw = cleaning.read_raw_tables(spark, folder, ["shop_orders", "order_lines"])
    orders = cleaning.first_orders(raw["shop_orders"])
    delay = to_micros("order_delivered_customer_date") - to_micros("order_estimated_delivery_date")
    sold = raw["order_lines"].filter("seller_id is not null").select("order_id", "seller_id").distinct()
    late = F.when(F.col("delay") > 0, F.col("delay"))
    return sold.join(orders.select("order_id", delay.alias("delay")), "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(late).alias("late_deliveries"),
        (F.avg(late) / F.lit(float(MICROS_PER_DAY))).alias("mean_delay_days"),
    )


def category_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, revenue and freight per month of purchase and English product category."""
    raw = cleaning.read_raw_tables(spark, folder, ["shop_orders", "order_lines", "products", "category_names"])
    orders = cleaning.first_orders(raw["shop_orders"])
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    lines = cleaning.clean_order_items(raw["order_lines"]).select("order_id", "product_id", "price", "freight_value")
    dated = materialize(lines.join(orders.select("order_id", month.alias("month")), "order_id"))
    products = cleaning.clean_products(raw["products"], raw["category_names"])
    category = F.coalesce("product_category_name_english", F.lit(cleaning.UNKNOWN_CATEGORY))
    named = skew_safe_left_join(dated, products, "product_id").withColumn("category", category)
    money = {"revenue": "price", "freight": "freight_value"}
    per_order = named.groupBy("month", "category", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), *[exact_sum(c).alias(name) for name, c in money.items()]
    )
    return per_order.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        *[F.coalesce(F.sum(name).cast("double"), F.lit(0.0)).alias(name) for name in money],
    )


def _places(locations: DataFrame, prefix: str) -> DataFrame:
    """The mean place of each postal prefix, with the prefix renamed."""
    return locations.groupBy(F.col("geolocation_zip_code_prefix").alias(prefix)).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance (haversine formula) of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    share = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def shipping_lane_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller state and customer state: order lines, mean freight and mean distance."""
    raw = cleaning.read_raw_tables(spark, folder, ["shop_orders", "shop_customers", "order_lines", "sellers", "geolocation"])
    locations = materialize(cleaning.clean_geolocation(raw["geolocation"]))

    def located(people: DataFrame, side: str, key: str) -> DataFrame:
        prefix = f"{side}_zip_code_prefix"
        return join_small(people, _places(locations, prefix), [prefix]).select(
            key, f"{side}_state", F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng")
        )

    customers = located(cleaning.clean_customers(raw["shop_customers"]), "customer", "customer_id")
    sellers = located(cleaning.clean_sellers(raw["sellers"]), "seller", "seller_id")
    orders = cleaning.first_orders(raw["shop_orders"]).select("order_id", "customer_id").join(customers, "customer_id", "left")
    lines = cleaning.clean_order_items(raw["order_lines"]).select("order_id", "seller_id", "freight_value")
    shipped = skew_safe_left_join(materialize(lines.join(orders, "order_id")), sellers, "seller_id")
    km = distance_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    return shipped.withColumn("km", km).groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("freight_value").alias("mean_freight"),
        F.count("km").alias("located_lines"),
        F.avg("km").alias("mean_distance_km"),
    )


def unmatched_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each relation between raw tables: rows with a key, and rows and keys without a partner."""
    parts = []
    for child, column, parent, parent_column in RELATIONS:
        rows = read_table(spark, folder, child, schema=raw_schema(child)).select(F.col(column).alias("key"))
        keys = rows.filter("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        known = read_table(spark, folder, parent, schema=raw_schema(parent)).select(F.col(parent_column).alias("key")).distinct()
        missing = F.col("known").isNull()
        parts.append(
            keys.join(known.withColumn("known", F.lit(True)), "key", "left").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("filled_rows"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("unmatched_rows"),
                F.count_if(missing).alias("unmatched_keys"),
            ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _month(time: Column | str) -> Column:
    """Calendar months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def _first_day(month: int) -> dt.date:
    return dt.date(month // 12, month % 12 + 1, 1)


def _bought(spark: SparkSession, folder: str) -> DataFrame:
    """Order, time and person of every complete purchase; the person may be unknown (null)."""
    raw = cleaning.read_raw_tables(spark, folder, ["shop_orders", "shop_customers"])
    orders = cleaning.clean_orders(raw["shop_orders"]).na.drop("any")
    people = cleaning.clean_customers(raw["shop_customers"]).na.drop("any").select("customer_id", PERSON)
    timed = orders.select("customer_id", "order_id", F.col("order_purchase_timestamp").alias("time"))
    return timed.join(people, "customer_id", "left").drop("customer_id")


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Per person and month: the latest complete purchase; the person may be unknown (null)."""
    bought = _bought(spark, folder)
    return materialize(bought.groupBy(PERSON, _month("time").alias("month")).agg(F.max(to_micros("time")).alias("last")))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers that buy again, for every later month."""
    active = _purchases(spark, folder).filter(F.col(PERSON).isNotNull())
    first = F.min("month").over(Window.partitionBy(PERSON))
    seen = materialize(
        active.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later")).agg(F.count(F.lit(1)).alias("people"))
    )
    last = one_row(seen.agg(F.max(F.col("cohort") + F.col("months_later")).alias("m")))["m"]
    groups = seen.filter("months_later = 0").select("cohort", F.col("people").alias("cohort_people"))
    every = groups.withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort"))))
    returning = F.coalesce("people", F.lit(0))
    return every.join(seen, ["cohort", "months_later"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_later",
        "cohort_people",
        returning.alias("returning_people"),
        (returning / F.col("cohort_people")).alias("retention"),
    )


def monthly_churn_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: people known by its end and those churned, judged as if the data ended there.

    A person is churned from the month whose threshold passes their latest
    purchase until they buy again. Only these changes are counted; running sums
    over the months, a short list, give the totals.
    """
    active = _purchases(spark, folder)
    schema = "month date, people bigint, churned_people bigint, churn_rate double"
    latest = {r["month"]: r["t"] for r in active.groupBy("month").agg(F.max("last").alias("t")).collect()}
    if not latest:
        return spark.createDataFrame([], schema)
    months = range(min(latest), max(latest) + 1)
    thresholds = [t - CHURN_DAYS * MICROS_PER_DAY for t in accumulate((latest.get(m, 0) for m in months), max)]
    by_time = Window.partitionBy(PERSON).orderBy("month")
    passed = F.size(F.filter(F.lit(thresholds).cast("array<bigint>"), lambda t: t <= F.col("last")))
    spans = active.filter(F.col(PERSON).isNotNull()).select(
        "month",
        F.lag("month").over(by_time).isNull().cast("int").alias("new"),
        F.greatest("month", passed + months[0]).alias("lost"),
        F.coalesce(F.lead("month").over(by_time), F.lit(months[-1] + 1)).alias("back"),
    )
    change = lambda month, people, churned: F.struct(F.col(month).alias("month"), people.alias("people"), churned.alias("churned"))
    gone = (F.col("lost") < F.col("back")).cast("int")
    changes = spans.select(F.inline(F.array(
        change("month", F.col("new"), F.lit(0)), change("lost", F.lit(0), gone), change("back", F.lit(0), -gone)
    )))
    sums = {r["month"]: r for r in changes.groupBy("month").agg(F.sum("people").alias("people"), F.sum("churned").alias("churned")).collect()}
    people, churned = (list(accumulate(sums[m][c] if m in sums else 0 for m in months)) for c in ("people", "churned"))
    rows = [(_first_day(m), p, c, c / p if p else None) for m, p, c in zip(months, people, churned, strict=True)]
    return spark.createDataFrame(rows, schema)


def repurchase_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buyers still away after each number of days (Kaplan-Meier estimate).

    Waits that no purchase has ended yet count until the latest purchase of all.
    A wait within a month is found there, one across months from each month's
    first and last purchase, so a very busy buyer is spread over tasks.
    """
    seconds = F.floor(to_micros("time") / 1_000_000)
    visits = materialize(_bought(spark, folder).select(PERSON, _month("time").alias("month"), seconds.alias("t")).distinct())
    end = one_row(visits.agg(F.max("t").alias("t")))["t"]
    known = visits.filter(F.col(PERSON).isNotNull())
    follows = F.lead("t").over(Window.partitionBy(PERSON, "month").orderBy("t"))
    inside = known.select((follows - F.col("t")).alias("wait"), F.lit(1).alias("ended")).filter("wait is not null")
    months = known.groupBy(PERSON, "month").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    back = months.withColumn("back", F.lead("first").over(Window.partitionBy(PERSON).orderBy("month")))
    across = back.select((F.coalesce("back", F.lit(end)) - F.col("last")).alias("wait"), F.col("back").isNotNull().cast("int").alias("ended"))
    per_day = inside.unionByName(across).groupBy(F.floor(F.col("wait") / 86_400).cast("int").alias("days"))
    # At most one row for each day that the data cover.
    found = {r["days"]: r for r in per_day.agg(F.count(F.lit(1)).alias("waits"), F.sum("ended").alias("ended")).collect()}
    rows, waiting, away = [], sum(r["waits"] for r in found.values()), 1.0
    for day in range(max(found, default=-1) + 1):
        waits, ended = (found[day]["waits"], found[day]["ended"]) if day in found else (0, 0)
        away *= 1 - ended / waiting
        rows.append((day, waiting, ended, away))
        waiting -= waits
    return spark.createDataFrame(rows, "days int, waiting bigint, returned bigint, share_away double")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """People scored from 1 to 5 by how recently, how often and for how much they bought.

    A score is the fifth of all people that the value falls into; equal values
    get equal scores. The fifths' borders come from exact quantiles, so people are never ranked in one task.
    """
    bought = _bought(spark, folder).filter(F.col(PERSON).isNotNull())
    payments = cleaning.clean_payments(cleaning.read_raw_tables(spark, folder, ["order_payments"])["order_payments"])
    paid = payments.groupBy("order_id").agg(exact_sum("payment_value").alias("paid"))
    people = materialize(
        bought.join(paid, "order_id", "left").groupBy(PERSON).agg(
            F.max("time").alias("last_purchase"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.round(F.sum("paid"), 2).cast("double"), F.lit(0.0)).alias("spent"),
        )
    )
    values = {"recency_score": to_micros("last_purchase"), "frequency_score": F.col("orders"), "spend_score": F.col("spent")}
    n = people.count()
    # A score above k needs ceil(k n / 5) lower values. A border lies a quarter of the way from the last of these to the next value.
    lower = [m for m in (-(-k * n // 5) for k in range(1, 5)) if m < n]
    measured = people.select(*[v.cast("double").alias(name) for name, v in values.items()])
    borders = exact_quantile_values(measured, list(values), [(m - 0.75) / (n - 1) for m in lower]) if lower else dict.fromkeys(values, [])
    scores = {
        name: sum(((v.cast("double") > F.lit(b)).cast("int") for b in borders[name]), F.lit(1)) for name, v in values.items()
    }
    return people.withColumns(scores).withColumn("segment", F.concat(*[F.col(c).cast("string") for c in scores]))


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product categories that share orders, and how much more often than chance (lift).

    Orders with the same set of categories are counted before the set is taken apart into pairs.
    """
    raw = cleaning.read_raw_tables(spark, folder, ["order_lines", "products", "category_names"])
    lines = cleaning.clean_order_items(raw["order_lines"]).filter("order_id is not null").select("order_id", "product_id").distinct()
    products = cleaning.clean_products(raw["products"], raw["category_names"])
    category = F.coalesce("product_category_name_english", F.lit(cleaning.UNKNOWN_CATEGORY))
    named = skew_safe_left_join(materialize(lines), products, "product_id").select("order_id", category.alias("category"))
    baskets = named.groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("own"))
    baskets = materialize(baskets.groupBy("own").agg(F.count(F.lit(1)).alias("n")))
    total = F.lit(one_row(baskets.agg(F.sum("n").alias("n")))["n"])
    single = baskets.select(F.explode("own").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("orders"))
    later = baskets.select("own", "n", F.posexplode("own").alias("at", "category_a"))
    pairs = later.select("category_a", F.explode(F.expr("slice(own, at + 2, size(own))")).alias("category_b"), "n")
    both = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("orders_both"))
    for side in ("a", "b"):
        both = both.join(single.select(F.col("category").alias(f"category_{side}"), F.col("orders").alias(f"orders_{side}")), f"category_{side}")
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("category_a", "category_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


def churn_feature_drift(spark: SparkSession, saved_folder: str, current_folder: str) -> DataFrame:
    """Percentiles of every person feature in two folders of raw tables, side by side."""
    found = []
    for folder in (saved_folder, current_folder):
        people = materialize(customer_churn_features_job(spark, folder).select(*[F.col(c).cast("double") for c in DRIFT_FEATURES]))
        found.append(exact_quantile_values(people, list(DRIFT_FEATURES), [p / 100 for p in DRIFT_PERCENTILES]))
    rows = [(c, p, *(values[c][i] for values in found)) for c in DRIFT_FEATURES for i, p in enumerate(DRIFT_PERCENTILES)]
    return spark.createDataFrame(rows, "feature string, percentile int, saved_value double, current_value double")
