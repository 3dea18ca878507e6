"""Churn features on a small hand-built case and against a brute-force wide-table aggregate."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopspark.plans import features, jobs

T = dt.datetime


@pytest.fixture(scope="module")
def small_case(spark):
    # Made-up orders: o1 has two lines and two payments, o4 no line, o6 no payment.
    orders = [
        ("o1", "c1", T(2018, 9, 1, 12)), ("o2", "c2", T(2018, 1, 1)), ("o3", "c3", T(2018, 3, 5, 12)),
        ("o4", "c4", T(2018, 3, 5, 11, 59, 59)), ("o5", "c5", T(2017, 6, 1, 18)),
        ("o6", "c6", T(2017, 12, 31, 23)), ("o7", "c7", T(2018, 2, 1)),
    ]
    persons = {"c1": "u1", "c2": "u1", "c3": "u2", "c4": "u3", "c5": "u4", "c6": "u5", "c7": "u6"}
    lines = {"o1": 2, "o2": 1, "o3": 1, "o4": 0, "o5": 1, "o6": 1, "o7": 1}
    pays = {"o1": [(10.0, 1), (30.0, 3)], "o2": [(70.0, 2)], "o3": [(40.0, 1)], "o4": [(50.0, 4)],
            "o5": [(1000.0, 10)], "o6": [], "o7": [(20.0, 1)]}
    reviews = {"o1": 5, "o3": 4, "o5": 1, "o6": 3, "o7": 2}
    when = T(2018, 1, 1)
    cleaned = {
        "orders": spark.createDataFrame(
            [(o, c, "delivered", t, t, t, t, t) for o, c, t in orders],
            "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
            "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
            "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
        ),
        "customers": spark.createDataFrame(
            [(c, u, "01000", "City", "SP") for c, u in persons.items()],
            "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
            "customer_city string, customer_state string",
        ),
        "order_items": spark.createDataFrame(
            [(o, i + 1, "p", "s", when, 1.0, 1.0) for o, n in lines.items() for i in range(n)],
            "order_id string, order_item_id int, product_id string, seller_id string, "
            "shipping_limit_date timestamp_ntz, price double, freight_value double",
        ),
        "payments": spark.createDataFrame(
            [(o, i + 1, "Voucher", inst, v) for o, ps in pays.items() for i, (v, inst) in enumerate(ps)],
            "order_id string, payment_sequential int, payment_type string, payment_installments bigint, "
            "payment_value double",
        ),
        "reviews": spark.createDataFrame(
            [(f"r{o}", o, s, "No Title", "No Message", "2018-01-01 00:00:00", "2018-01-02 00:00:00")
             for o, s in reviews.items()],
            "review_id string, order_id string, review_score bigint, review_comment_title string, "
            "review_comment_message string, review_creation_date string, review_answer_timestamp string",
        ),
    }
    return cleaned


EXPECTED = {
    # person: lifetime rows, avg value, avg installments, avg score, reviews, days, churned
    "u1": (5, 30.0, 2.0, 5.0, 4, 0, 0),
    "u2": (1, 40.0, 1.0, 4.0, 1, 180, 0),
    "u3": (1, 50.0, 4.0, None, 0, 180, 1),
    "u4": (1, 1000.0, 10.0, 1.0, 1, 456, 1),
    "u5": (1, None, None, 3.0, 1, 243, 1),
    "u6": (1, 20.0, 1.0, 2.0, 1, 212, 1),
}


def test_small_case_person_features(small_case):
    inputs = features.ChurnModelInputs.build(small_case)
    assert features.wide_order_table(small_case).count() == 10
    threshold = T(2018, 3, 5, 12)
    assert inputs.clock.threshold == int((threshold - T(1970, 1, 1)).total_seconds()) * 1_000_000
    got = {
        r["customer_unique_id"]: (
            r["customer_lifetime_orders"], r["customer_avg_order_value"], r["customer_avg_installments"],
            r["avg_review_score"], r["total_reviews"], r["customer_days_since_last_order"], r["is_churned"],
        )
        for r in inputs.persons.collect()
    }
    assert got == EXPECTED


def _brute_force_persons(wide):
    t = wide.agg(F.max("order_purchase_timestamp")).first()[0]
    out = {}
    for r in wide.collect():
        u = r["customer_unique_id"]
        if u is None:
            continue
        d = out.setdefault(u, {"last": None, "rows": 0, "v": [], "i": [], "s": [], "rev": 0})
        d["last"] = r["order_purchase_timestamp"] if d["last"] is None else max(d["last"], r["order_purchase_timestamp"])
        d["rows"] += 1
        if r["payment_value"] is not None:
            d["v"].append(r["payment_value"])
        if r["payment_installments"] is not None:
            d["i"].append(r["payment_installments"])
        if r["review_score"] is not None:
            d["s"].append(r["review_score"])
        if r["review_id"] is not None:
            d["rev"] += 1
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    res = {}
    for u, d in out.items():
        res[u] = (
            d["last"], int(d["last"] < t - dt.timedelta(days=180)), d["rows"], mean(d["v"]),
            math.floor((t - d["last"]).total_seconds() / 86400), mean(d["i"]), mean(d["s"]), d["rev"],
        )
    return res


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_per_order_features_equal_brute_force(spark, data_dir, folder_name):
    import os

    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    cleaned = jobs._cleaned(spark, folder)
    summary = features.order_summary(cleaned)
    got = {r[0]: tuple(r[1:]) for r in features.person_features(summary, features.ChurnClock.of(summary)).collect()}
    want = _brute_force_persons(features.wide_order_table(cleaned))
    assert got.keys() == want.keys()
    for u in want:
        assert all(_close(a, b) for a, b in zip(got[u], want[u])), u


def test_sums_do_not_depend_on_row_order(spark):
    from shopspark.plans.features import exact_sum

    amounts = [0.1, 0.2, 0.3, 1e9, 1e-9, 7.77] * 50
    sums = {
        spark.createDataFrame([(v,) for v in order], "v double").repartition(n).agg(exact_sum("v")).first()[0]
        for order, n in ((amounts, 1), (sorted(amounts), 5), (amounts[::-1], 3))
    }
    assert len(sums) == 1
