import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopspark.operators import dedup, impute, outliers, quality, scale


def test_first_by_key_first_and_last(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("a", 3), (None, 4)], "k string, v int")
    df = df.withColumn("_row_order", F.col("v"))
    first = sorted(r["v"] for r in dedup.first_by_key(df, "k").collect())
    last = sorted(r["v"] for r in dedup.first_by_key(df, "k", keep="last").collect())
    assert first == [1, 2] and last == [3, 4]


def test_first_by_key_independent_of_partitioning(spark):
    rows = [(f"k{i % 37}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int").withColumn("_row_order", F.col("v"))
    a = {tuple(r) for r in dedup.first_by_key(df.repartition(1), "k").collect()}
    b = {tuple(r) for r in dedup.first_by_key(df.repartition(13), "k").collect()}
    assert a == b and len(a) == 37
    again = dedup.first_by_key(dedup.first_by_key(df, "k", keep_order=True), "k")
    assert {tuple(r) for r in again.collect()} == a


def test_duplicate_report(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    r = dedup.duplicate_report(df, ["k"], "t").first()
    assert (r["duplicated_rows"], r["removed_rows"], r["remaining_rows"]) == (3, 2, 2)


def test_distinct_rows_treats_nan_as_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (1.0,)], "v double")
    assert dedup.distinct_rows(df).count() == 2


def test_iqr_fences_filter_and_report(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    s = outliers.iqr_stats(df, ["v"])["v"]
    assert (s["lower"], s["upper"]) == pytest.approx((-2.75, 9.25))
    assert sorted(r["v"] for r in outliers.iqr_filter(df, "v").collect()) == [1.0, 2.0, 3.0]
    rep = outliers.outlier_values(df, ["v"]).collect()
    assert [(r["value"], r["rows"]) for r in rep] == [(10.0, 1)]


def test_median_impute(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v bigint")
    vals = sorted(r["v"] for r in impute.median_impute(df, ["v"]).collect())
    assert vals == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_standard_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, c double")
    m = scale.moments(df, ["x"])["x"]
    assert m == pytest.approx((4.0, 3.535534), rel=1e-6)
    out = scale.standard_scale(df, ["x", "c"]).collect()
    assert all(r["c"] == 0.0 for r in out)
    xs = [r["x"] for r in out]
    assert sum(xs) == pytest.approx(0.0, abs=1e-12)


def test_group_median_fill(spark):
    t0 = dt.datetime(2020, 1, 1)
    rows = [
        ("a", t0), ("a", t0 + dt.timedelta(seconds=1)), ("a", None),
        ("b", None), ("b", None), (None, None),
    ]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz")
    out = impute.group_median_fill(df, "g", ["t"]).collect()
    filled = [r["t"] for r in out if r["g"] == "a"]
    assert t0 + dt.timedelta(microseconds=500_000) in filled
    assert all(r["t"] is None for r in out if r["g"] != "a")


def test_missing_percentage_text(spark):
    df = spark.createDataFrame([(None,)] + [(1,)] * 31, "v int")
    assert quality.missing_percentage(df).first()["Missing Percentage"] == "3.12%"


def test_skew_safe_join_matches_plain_join(spark):
    from shopspark.operators.joins import skew_safe_left_join

    big = spark.createDataFrame(
        [("hot" if i % 3 else f"k{i}", i) for i in range(3000)] + [(None, -1)], "k string, i int"
    )
    small = spark.createDataFrame([("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(0, 3000, 3)], "k string, v double")
    got = sorted((tuple(r) for r in skew_safe_left_join(big, small, "k", max_hot=10).collect()), key=str)
    want = sorted((tuple(r) for r in big.join(small, "k", "left").select("k", "i", "v").collect()), key=str)
    assert got == want


def test_approximate_quantiles_stay_within_rank_bound(spark):
    import random

    from shopspark.operators.quantiles import quantile

    rng = random.Random(3)
    values = [float(rng.randint(0, 5000)) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    n = len(ordered)
    for q in (0.25, 0.5, 0.75, 0.9):
        est = df.agg(quantile("v", q)).first()[0]
        lo = max(0, int(q * (n - 1) - 0.001 * n))
        hi = min(n - 1, int(q * (n - 1) + 0.001 * n) + 1)
        assert ordered[lo] <= est <= ordered[hi]
        assert est in set(values)


def test_exact_quantiles_match_percentile(spark):
    import random

    import shopspark.operators.quantiles as Q

    rng = random.Random(1)
    # A third of the rows share one value; weights expand rows.
    rows = [(rng.random() * 1000 if i % 3 else 5.0, rng.randint(1, 4)) for i in range(6000)]
    rows += [(None, 1), (float("nan"), 1)]
    df = spark.createDataFrame(rows, "v double, w bigint")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    probs = F.array(*[F.lit(q) for q in qs])
    clean = F.when(~F.isnan("v"), F.col("v"))
    for weight in (None, "w"):
        got = Q.exact_quantile_values(df, ["v"], qs, weight=weight)["v"]
        want = df.agg(F.percentile(clean, probs, F.col(weight)) if weight else F.percentile(clean, probs)).first()[0]
        assert got == pytest.approx(want, rel=1e-12)


def test_group_medians_with_hot_group(spark):
    import shopspark.operators.impute as I

    t0 = dt.datetime(2021, 1, 1)
    rows = [("big", t0 + dt.timedelta(seconds=(i * 7919) % 5000)) for i in range(3000)]
    rows += [("big", None), ("small", t0), ("small", t0 + dt.timedelta(seconds=3)), ("none", None)]
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz")
    got = {r["g"]: r["t__median"] for r in I.group_time_medians(df, "g", ["t"]).collect()}
    seconds = sorted((i * 7919) % 5000 for i in range(3000))
    assert got == {
        "big": t0 + dt.timedelta(seconds=(seconds[1499] + seconds[1500]) / 2),
        "small": t0 + dt.timedelta(seconds=1.5),
        "none": None,
    }


def test_large_tables_deduplicate_like_small_ones(spark, monkeypatch):
    rows = [(None, 0.0, 1), (None, -0.0, 2), ("a", float("nan"), 3), ("a", None, 4), ("b", 1.0, 5), ("c", 1.0, 6), ("c", 1.0, 7)]
    df = spark.createDataFrame(rows, "k string, v double, _row_order int")
    data = df.drop("_row_order")

    def results():
        found = (
            dedup.first_by_key(df, "k"), dedup.first_by_key(df, "k", keep="last", keep_order=True), dedup.distinct_rows(data),
            dedup.duplicate_report(data, ["k"], "t"), dedup.duplicate_report(data, None, "t"),
        )
        return [sorted(map(str, x.collect())) for x in found]

    small = [[x.replace("-0.0", "0.0") for x in r] for r in results()]
    monkeypatch.setattr(dedup, "LARGE_ROWS", 1)
    alone, repeated = dedup.split_repeated(df, ["k"])
    assert [r["k"] for r in alone.collect()] == ["b"] and repeated.count() == 6
    assert [[x.replace("-0.0", "0.0") for x in r] for r in results()] == small
    monkeypatch.setattr(dedup, "MAX_REPEATED", 1)
    assert dedup.split_repeated(df, ["k"])[0] is None
