"""Churn features over the wide order table.

The wide table W has one row per order × line × payment × review, so its
size multiplies. Person-level features never need W itself: each child table
is first reduced to one row per order (counts and sums), and an order with i
lines, p payments and r reviews stands for ``max(i,1)·max(p,1)·max(r,1)`` rows
of W, in which each payment appears ``i·r`` times and each review ``i·p``
times. Weighting the per-order sums that way gives exactly the averages over
W rows, with shuffles of per-order rows only. Statistics over W rows (fences,
medians, means) are likewise computed from the person table weighted by its
row count. W itself is built only for outputs that are per W row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.functions.times import add_micros, parse_timestamp, to_micros, whole_days
from shopspark.operators.joins import skew_safe_left_join
from shopspark.operators.outliers import IQR_FACTOR, fences
from shopspark.operators.quantiles import exact_quantile_values, quantile
from shopspark.operators.sampling import draw_with_replacement
from shopspark.operators.stats import one_row
from shopspark.session import materialize
from shopspark.sources.folders import read_table
from shopspark.sources.schemas import CLEANED_NAMES

CHURN_DAYS = 180
HIGH_SPEND_QUANTILE = 0.90
SEED = 42
FEATURES = (
    "customer_lifetime_orders",
    "customer_avg_order_value",
    "customer_avg_installments",
    "avg_review_score",
)
IMPUTED = ("customer_avg_order_value", "customer_avg_installments", "avg_review_score")
PERSON = "customer_unique_id"
ROW_KEY = "_row_key"
WIDE_SOURCES = ("orders", "customers", "order_items", "payments", "reviews")

WIDE_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "payment_sequential", "payment_type", "payment_installments", "payment_value",
    "review_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
)
PERSON_COLUMNS = (
    "customer_unique_id", "last_purchase", "is_churned", "customer_lifetime_orders",
    "customer_avg_order_value", "customer_days_since_last_order", "customer_avg_installments",
    "avg_review_score", "total_reviews",
)


def load_cleaned(spark: SparkSession, folder: str, names=WIDE_SOURCES) -> dict[str, DataFrame]:
    """Read cleaned tables by their written names."""
    return {short: read_table(spark, folder, CLEANED_NAMES[short]) for short in names}


def complete_rows(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five wide-table inputs with every row holding a null (or NaN) removed."""
    return {k: cleaned[k].na.drop("any") for k in WIDE_SOURCES}


def _fan_out(orders: DataFrame, t: dict[str, DataFrame], lines=None, payments=None, reviews=None) -> DataFrame:
    """Left-join per-order rows to lines, payments and reviews (chosen columns) on order_id."""
    out = orders
    for name, cols in (("order_items", lines), ("payments", payments), ("reviews", reviews)):
        side = t[name] if cols is None else t[name].select("order_id", *cols)
        out = out.join(side, "order_id", "left")
    return out


def wide_order_table(cleaned: dict[str, DataFrame]) -> DataFrame:
    """W: every complete order with its customer, lines, payments and reviews, one row per combination.

    Orders meet customers first (on customer_id), then the three child tables
    on order_id, so the multiplied rows are produced after the last shuffle.
    """
    t = complete_rows(cleaned)
    oc = t["orders"].join(t["customers"], "customer_id", "left")
    return _fan_out(oc, t).select(*WIDE_COLUMNS)


def _at_least_one(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("bigint")


def exact_sum(c: Column | str) -> Column:
    """Sum of doubles as decimals of ten places, so that the order in which rows arrive cannot change it."""
    return F.sum((F.col(c) if isinstance(c, str) else c).cast("decimal(28,10)"))


def order_summary(cleaned: dict[str, DataFrame], reviews_before: int | None = None) -> DataFrame:
    """One row per complete order: its person, purchase time, W-row weights and child sums.

    With ``reviews_before`` (microseconds), reviews created then or later keep their row without a score.
    """
    t = complete_rows(cleaned)
    if reviews_before is not None:
        known = parse_timestamp("review_creation_date") < _ts(reviews_before)
        t["reviews"] = t["reviews"].withColumn("review_score", F.when(known, F.col("review_score")))
    items = t["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    pays = t["payments"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_pays"),
        exact_sum("payment_value").cast("double").alias("value_sum"),
        F.count("payment_value").alias("value_n"),
        F.sum("payment_installments").alias("inst_sum"),
        F.count("payment_installments").alias("inst_n"),
    )
    revs = t["reviews"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_revs"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count("review_id").alias("review_n"),
    )
    per_order = (
        t["orders"].select("order_id", "customer_id", "order_purchase_timestamp")
        .join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .join(revs, "order_id", "left")
        .join(t["customers"].select("customer_id", PERSON), "customer_id", "left")
    )
    i, p, r = _at_least_one("n_items"), _at_least_one("n_pays"), _at_least_one("n_revs")
    return per_order.select(
        "order_id",
        PERSON,
        "order_purchase_timestamp",
        (i * p * r).alias("w_rows"),
        (i * r).alias("w_pay"),
        (i * p).alias("w_rev"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("value_n", "inst_n", "score_n", "review_n")],
        "value_sum",
        "inst_sum",
        "score_sum",
    )


def _ts(micros: int | None) -> Column:
    if micros is None:
        return F.lit(None).cast("timestamp_ntz")
    return add_micros(F.lit(int(micros)))


@dataclass
class ChurnClock:
    """T (latest purchase in W) and the churn threshold T − 180 days, in microseconds."""

    max_purchase: int | None
    threshold: int | None

    @staticmethod
    def of(orders: DataFrame, days: int = CHURN_DAYS) -> ChurnClock:
        row = one_row(orders.agg(F.max(to_micros("order_purchase_timestamp")).alias("t")))
        t = row["t"]
        return ChurnClock(t, None if t is None else t - days * 86_400_000_000)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def person_features(summary: DataFrame, clock: ChurnClock) -> DataFrame:
    """One row per person: last purchase, churn label and the W-row-weighted features."""
    agg = summary.filter(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.sum("w_rows").alias("customer_lifetime_orders"),
        exact_sum(F.col("value_sum") * F.col("w_pay")).alias("_vs"),
        F.sum(F.col("value_n") * F.col("w_pay")).alias("_vn"),
        F.sum(F.col("inst_sum") * F.col("w_pay")).alias("_is"),
        F.sum(F.col("inst_n") * F.col("w_pay")).alias("_in"),
        F.sum(F.col("score_sum") * F.col("w_rev")).alias("_ss"),
        F.sum(F.col("score_n") * F.col("w_rev")).alias("_sn"),
        F.sum(F.col("review_n") * F.col("w_rev")).alias("total_reviews"),
    )
    return agg.select(
        PERSON,
        "last_purchase",
        (F.col("last_purchase") < _ts(clock.threshold)).cast("int").alias("is_churned"),
        F.col("customer_lifetime_orders").cast("bigint"),
        _ratio(F.col("_vs"), F.col("_vn")).alias("customer_avg_order_value"),
        whole_days("last_purchase", _ts(clock.max_purchase)).alias("customer_days_since_last_order"),
        _ratio(F.col("_is"), F.col("_in")).alias("customer_avg_installments"),
        _ratio(F.col("_ss"), F.col("_sn")).alias("avg_review_score"),
        F.col("total_reviews").cast("bigint"),
    )


def high_spend_threshold(cleaned: dict[str, DataFrame], summary: DataFrame, *, approx: bool = False,
                         wide: DataFrame | None = None) -> float | None:
    """90th percentile of payment_value over W rows.

    Exact: each payment weighted by the number of W rows that repeat it.
    Approximate: a bounded-memory sketch over the W rows themselves.
    """
    if approx:
        w = wide if wide is not None else wide_order_table(cleaned)
        return one_row(w.agg(quantile("payment_value", HIGH_SPEND_QUANTILE).alias("p")))["p"]
    pays = complete_rows(cleaned)["payments"].select("order_id", "payment_value")
    weighted = materialize(pays.join(summary.select("order_id", "w_pay"), "order_id"))
    return exact_quantile_values(weighted, ["payment_value"], [HIGH_SPEND_QUANTILE], weight="w_pay")[
        "payment_value"
    ][0]


def high_spender(value: Column, threshold: float | None) -> Column:
    if threshold is None:
        return F.lit(0)
    return F.when(value > F.lit(threshold), 1).otherwise(0)


@dataclass
class ChurnModelInputs:
    """Everything the churn training set is built from, computed once."""

    cleaned: dict[str, DataFrame]
    summary: DataFrame
    clock: ChurnClock
    persons: DataFrame

    @staticmethod
    def build(cleaned: dict[str, DataFrame]) -> ChurnModelInputs:
        summary = materialize(order_summary(cleaned))
        clock = ChurnClock.of(summary.select("order_purchase_timestamp"))
        persons = materialize(person_features(summary, clock))
        return ChurnModelInputs(cleaned, summary, clock, persons)


def persons_at(cleaned: dict[str, DataFrame], cutoff: int, until: int | None = None) -> ChurnModelInputs:
    """People and their features as they were known at ``cutoff`` (microseconds).

    Only purchases before it and reviews created before it count. ``is_churned`` tells
    what happened next: 1 for those without a purchase from ``cutoff`` on (up to ``until``).
    """
    orders = materialize(order_summary(cleaned, reviews_before=cutoff))
    bought = F.col("order_purchase_timestamp")
    later = (bought >= _ts(cutoff)) if until is None else (bought >= _ts(cutoff)) & (bought < _ts(until))
    back = orders.filter(later).select(PERSON).distinct().withColumn("_back", F.lit(0))
    known = orders.filter(bought < _ts(cutoff))
    clock = ChurnClock(cutoff, cutoff)
    persons = person_features(known, clock).join(back, PERSON, "left")
    persons = persons.withColumn("is_churned", F.coalesce("_back", F.lit(1))).drop("_back")
    return ChurnModelInputs(cleaned, known, clock, materialize(persons))


def attach_person_features(inputs: ChurnModelInputs, threshold: float | None) -> DataFrame:
    """Each W row's order_id, person, payment_value and high-spender flag with its person's features."""
    per_order = inputs.summary.select("order_id", PERSON)
    feats = inputs.persons.drop("last_purchase")
    with_feats = skew_safe_left_join(per_order, feats, PERSON)
    t = complete_rows(inputs.cleaned)
    rows = _fan_out(with_feats, t, lines=[], payments=["payment_value"], reviews=[])
    return rows.select(
        "order_id",
        PERSON,
        "payment_value",
        high_spender(F.col("payment_value"), threshold).alias("is_high_spender"),
        *[c for c in PERSON_COLUMNS if c not in (PERSON, "last_purchase")],
    )


STAT_COLUMNS = (
    "max_purchase", "churn_threshold", "high_spend_threshold", "q1", "q3", "lower_fence",
    "upper_fence", "median_value", "median_installments", "median_review_score",
    "mean_orders", "std_orders", "mean_value", "std_value", "mean_installments",
    "std_installments", "mean_score", "std_score",
)
_SHORT = dict(zip(FEATURES, ("orders", "value", "installments", "score")))
_MEDIAN = {
    "customer_avg_order_value": "median_value",
    "customer_avg_installments": "median_installments",
    "avg_review_score": "median_review_score",
}


def fit_statistics(inputs: ChurnModelInputs, high_spend: float | None) -> dict:
    """Fences, medians, means and population deviations over W rows, from the person table.

    A person stands for ``customer_lifetime_orders`` W rows, so every
    statistic weights its person by that count.
    """
    p = inputs.persons
    w = "customer_lifetime_orders"
    q1, q3 = exact_quantile_values(p, ["customer_avg_order_value"], [0.25, 0.75], weight=w)[
        "customer_avg_order_value"
    ]
    lo, hi = fences(q1, q3, IQR_FACTOR)
    stats = {
        "max_purchase": inputs.clock.max_purchase,
        "churn_threshold": inputs.clock.threshold,
        "high_spend_threshold": high_spend,
        "q1": q1, "q3": q3, "lower_fence": lo, "upper_fence": hi,
    }
    inside = _inside_fences(p, stats)
    med = exact_quantile_values(inside, list(IMPUTED), [0.5], weight=w)
    stats.update({_MEDIAN[c]: med[c][0] for c in IMPUTED})
    filled = _filled(inside, stats)
    wt = F.col(w).cast("double")
    mean_row = one_row(filled.agg(*[
        _ratio(exact_sum(F.col(c) * wt), F.sum(w)).alias(f"mean_{_SHORT[c]}") for c in FEATURES
    ]))
    stats.update(mean_row)
    var_row = one_row(filled.agg(*[
        _ratio(
            exact_sum(wt * F.pow(F.col(c) - F.lit(mean_row[f"mean_{_SHORT[c]}"]), 2)), F.sum(w)
        ).alias(f"std_{_SHORT[c]}")
        for c in FEATURES
    ]))
    stats.update({k: (None if v is None else max(v, 0.0) ** 0.5) for k, v in var_row.items()})
    return {k: stats.get(k) for k in STAT_COLUMNS}


def statistics_frame(spark: SparkSession, stats: dict) -> DataFrame:
    """The fitted statistics as a one-row DataFrame (times as timestamp_ntz)."""
    lit_cols = [
        _ts(stats[k]).alias(k) if k in ("max_purchase", "churn_threshold")
        else F.lit(stats[k]).cast("double").alias(k)
        for k in STAT_COLUMNS
    ]
    return spark.range(1).select(*lit_cols)


def _inside_fences(persons: DataFrame, stats: dict) -> DataFrame:
    if stats["lower_fence"] is None:
        return persons.filter(F.lit(False))
    v = F.col("customer_avg_order_value")
    return persons.filter(v.between(F.lit(stats["lower_fence"]), F.lit(stats["upper_fence"])))


def _filled(persons: DataFrame, stats: dict) -> DataFrame:
    return persons.withColumns({
        c: F.coalesce(F.col(c), F.lit(stats[_MEDIAN[c]]).cast("double")) for c in IMPUTED
    }).withColumn("customer_lifetime_orders", F.col("customer_lifetime_orders").cast("double"))


def standardised(c: Column, stats: dict, name: str) -> Column:
    """``(c − mean) / std`` with the fitted statistics of feature ``name``; 0 when std is 0."""
    m, s = stats[f"mean_{_SHORT[name]}"], stats[f"std_{_SHORT[name]}"]
    if m is None:
        return F.lit(None).cast("double")
    if not s:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (c.cast("double") - F.lit(m)) / F.lit(s)


def scale_persons(persons: DataFrame, stats: dict) -> DataFrame:
    """Persons inside the fences with filled and standardised features (fitted statistics applied)."""
    filled = _filled(_inside_fences(persons, stats), stats)
    cols = {c: standardised(F.col(c), stats, c) for c in FEATURES}
    return filled.withColumns(cols).select(PERSON, *FEATURES, "is_churned")


def training_orders(inputs: ChurnModelInputs, stats: dict) -> DataFrame:
    """Orders of people inside the fences: order_id, person, scaled features, label and W rows (``w_rows``)."""
    scaled = scale_persons(inputs.persons, stats)
    per_order = inputs.summary.select("order_id", PERSON, "w_rows").filter(F.col(PERSON).isNotNull())
    return skew_safe_left_join(per_order, scaled, PERSON).filter(F.col("is_churned").isNotNull())


def scaled_rows(inputs: ChurnModelInputs, stats: dict) -> DataFrame:
    """One row per W row of a person inside the fences: person, order, scaled features and label."""
    orders = training_orders(inputs, stats)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), "w_rows"))
    return orders.withColumn("_copy", copies).select(PERSON, "order_id", *FEATURES, "is_churned")


def balance_classes(orders: DataFrame, seed: int = SEED) -> DataFrame:
    """Every class-1 W row once plus exactly as many class-0 rows drawn with replacement.

    ``orders`` are those of :func:`training_orders`. All W rows of an order are alike,
    so orders are drawn by their number of W rows, and only rows of the result are made.
    Class 0 is always the side drawn. No class-1 rows gives an empty result;
    class-1 rows with an empty class-0 pool is an error. ``_row_key`` is unique per
    output row, for the later split; the rows depend on data and seed only.
    """
    orders = materialize(orders.select("order_id", "w_rows", *FEATURES, "is_churned"))
    churned = orders.filter(F.col("is_churned") == 1)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), "w_rows"))
    positives = churned.withColumn("_copy", copies).select(
        *FEATURES, "is_churned", F.concat_ws("|", "order_id", "_copy").alias(ROW_KEY)
    )
    n1 = one_row(churned.agg(F.sum("w_rows").alias("n")))["n"] or 0
    drawn = draw_with_replacement(orders.filter(F.col("is_churned") == 0), n1, seed, ["order_id"], "w_rows")
    return positives.unionByName(drawn.select(*FEATURES, "is_churned", F.concat(F.lit("draw|"), "_draw").alias(ROW_KEY)))
