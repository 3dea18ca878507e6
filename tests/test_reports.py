"""Business reports against their expected SQL, and drift between folders."""

import datetime as dt
import os

import pytest

from shopspark.plans import reports
from shopspark.plans import reports_sql as R
from tests.test_expected_sql import _duck, _sorted

CHECKED = [
    "seller_delivery_report", "category_sales_by_month", "shipping_lane_report", "unmatched_keys_report",
    "cohort_retention", "monthly_churn_trend", "repurchase_curve", "customer_segments", "categories_bought_together",
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_reports_match_expected_sql(spark, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = getattr(reports, name)(spark, folder)
    want = _sorted(_duck(folder).execute(getattr(R, f"{name.upper()}_SQL")).fetchall())
    got = _sorted(got.collect())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert _plain(a) == pytest.approx(_plain(b), abs=2e-6)  # means may round either way


def _plain(row):
    return [x.isoformat() if isinstance(x, dt.datetime) else x for x in row]


def test_distance(spark):
    from pyspark.sql import functions as F

    places = [(0.0, 0.0, 0.0, 180.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 90.0, 0.0)]
    km = reports.distance_km(*(F.col(c) for c in "abcd"))
    got = [r[0] for r in spark.createDataFrame(places, "a double, b double, c double, d double").select(km).collect()]
    assert got == pytest.approx([20015.0868, 0.0, 10007.5434], abs=1e-3)


def test_equal_folders_show_no_drift(spark, small):
    rows = reports.churn_feature_drift(spark, small, small).collect()
    assert len(rows) == 30
    assert all(r["saved_value"] == r["current_value"] for r in rows)
    for name in reports.DRIFT_FEATURES:
        values = [r["current_value"] for r in rows if r["feature"] == name]
        assert values == sorted(values)
