"""Training set, model files, training from cleaned tables and the churn backtest on a small made-up shop."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopspark.plans import features, jobs, workspace
from shopspark.sources.schemas import raw_schema

START = dt.datetime(2021, 1, 1)
KEY = features.PERSON


def _text(t):
    return t.strftime("%Y-%m-%d %H:%M:%S")


def _orders():
    """(order, person, day, value, installments, score, day of the review); people 0 to 39 stop buying early."""
    rng = random.Random(4)
    out = []
    for p in range(120):
        until = 500 if p < 40 else 1000
        for _ in range(rng.randint(1, 5)):
            day = rng.randint(0, until)
            out.append((f"o{len(out):04}", f"u{p:03}", day, 10.0 + p % 9 + rng.random(), rng.randint(1, 6), rng.randint(1, 5), day + rng.randint(1, 40)))
    return [*out, (f"o{len(out):04}", "u119", 1000, 20.0, 1, 5, 1010)]


def _write(spark, folder, orders):
    t = lambda day: _text(START + dt.timedelta(days=day))
    tables = {
        "shop_orders": [(o, f"c{o}", "delivered", t(d), t(d), t(d + 1), t(d + 3), t(d + 9)) for o, _, d, *_ in orders],
        "shop_customers": [(f"c{o}", u, "01000", "City", "SP") for o, u, *_ in orders],
        "order_lines": [(o, i + 1, "p", "s", t(d), 1.0, 1.0) for o, _, d, *_ in orders for i in range(1 + d % 2)],
        "order_payments": [(o, 1, "voucher", n, v) for o, _, _, v, n, *_ in orders],
        "order_reviews": [(f"r{o}", o, s, None, None, t(r), t(r + 1)) for o, *_, s, r in orders],
        "products": [("p", None, *[None] * 7)], "category_names": [("a", "b")], "sellers": [("s", "01000", "City", "SP")],
        "geolocation": [("01000", 1.0, 1.0, "City", "SP")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, raw_schema(name)).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("shop"), _orders())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_drawn_rows_split_and_weight(spark, shop):
    n = jobs.churn_training_set_job(spark, shop).count()
    drawn = jobs.resample_to_match_job(spark, shop)
    assert drawn.count() == n // 2 and drawn.filter("is_churned = 1").isEmpty()
    split = jobs.train_test_split_job(spark, shop)
    assert split.filter("is_test").count() == -(-n // 5) and split.count() == n
    train = split.filter("not is_test")
    zero, one = (train.filter(F.col("is_churned") == k).count() for k in (0, 1))
    assert _rows(jobs.class_weight_job(spark, shop)) == [(zero, one, zero / one)]


def test_no_churned_rows_and_no_others(spark, shop):
    orders = features.training_orders(*jobs._fitted(spark, shop))
    assert features.balance_classes(orders.filter("is_churned = 0")).isEmpty()
    with pytest.raises(ValueError):
        features.balance_classes(orders.filter("is_churned = 1")).count()


def _mean(x):
    return sum(x) / len(x) if x else None


def test_features_are_those_known_at_the_date(spark, shop):
    cleaned = features.load_cleaned(spark, workspace.cleaned_folder(spark, shop))
    day = lambda n: int((START + dt.timedelta(days=n) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    got = {r[KEY]: r for r in features.persons_at(cleaned, day(600), until=day(800)).persons.collect()}
    orders, want = _orders(), {}
    for _, u, d, value, n, score, review in orders:
        if d < 600:
            own = want.setdefault(u, ([], [], []))
            copies = 1 + d % 2  # one wide row for each line
            own[0].extend([value] * copies)
            own[1].extend([n] * copies)
            own[2].extend([score] * copies if review < 600 else [])
    back = {u for _, u, d, *_ in orders if 600 <= d < 800}
    assert got.keys() == want.keys()
    for u, (values, numbers, scores) in want.items():
        r = got[u]
        assert (r.customer_lifetime_orders, r.is_churned) == (len(values), int(u not in back))
        assert r.customer_avg_order_value == pytest.approx(_mean(values))
        assert r.customer_avg_installments == pytest.approx(_mean(numbers))
        assert r.avg_review_score == (pytest.approx(_mean(scores)) if scores else None)
