"""Bounded-memory jobs: each estimate lies within 0.001·n ranks of the exact position."""

import math
from collections import Counter

from pyspark.sql import functions as F

from shopspark.plans import jobs


def _allowed(values, q):
    values = sorted(values)
    n = len(values)
    pos = q * (n - 1)
    slack = max(1, 0.001 * n)
    return {values[i] for i in range(n) if abs(i - pos) <= slack}


def test_median_impute_approx_fill_values(spark, small):
    raw = spark.read.parquet(f"{small}/order_payments.parquet")
    out = jobs.median_impute_approx_job(spark, small)
    missing = raw.filter(F.col("payment_value").isNull() | F.isnan("payment_value")).count()
    values = [r[0] for r in raw.select("payment_value").collect() if r[0] is not None and not math.isnan(r[0])]
    allowed = _allowed(values, 0.5)
    # What is left after taking each original value away once are the fills.
    fills = Counter(r[0] for r in out.select("payment_value").collect()) - Counter(values)
    assert len(fills) == (missing > 0) and set(fills) <= allowed and fills.total() == missing
    assert out.count() == raw.count()
    if missing:
        assert out.filter(F.col("payment_value").isNull()).count() == 0


def test_group_median_fill_approx_within_bounds(spark, small):
    exact = {r["order_id"]: r for r in jobs.group_median_fill_job(spark, small).collect()}
    approx = jobs.group_median_fill_approx_job(spark, small).collect()
    first = jobs._first_orders(spark, small)
    times = {}
    for r in first.select("order_status", "order_delivered_customer_date").collect():
        if r[0] is not None and r[1] is not None:
            times.setdefault(r[0], []).append(r[1])
    for r in approx:
        e = exact[r["order_id"]]
        if e["order_delivered_customer_date"] != r["order_delivered_customer_date"]:
            assert r["order_delivered_customer_date"] in _allowed(times[r["order_status"]], 0.5)


def test_high_spender_flag_approx_joins_the_wide_rows_once(spark, small):
    flagged = jobs.high_spender_flag_approx_job(spark, small)
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    wide = jobs.order_wide_join_job(spark, small).select("order_id", "customer_unique_id", "payment_value")
    assert Counter(map(tuple, flagged.drop("is_high_spender").collect())) == Counter(map(tuple, wide.collect()))
