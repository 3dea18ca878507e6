"""Jobs compared with their expected-result SQL run in DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from shopspark.plans import jobs
from shopspark.plans import expected_sql as R

CHECKED = [
    "clean_orders", "clean_customers", "clean_order_items", "clean_payments", "clean_reviews",
    "clean_sellers", "clean_geolocation", "clean_products", "order_wide_join",
    "customer_churn_features", "high_spender_flag", "attach_customer_features", "accuracy",
    "duplicate_report", "iqr_outlier_report", "iqr_filter", "median_impute", "standard_scale",
    "status_delivery_medians", "group_median_fill", "title_case", "upper_case", "dedup_by_key",
    "untranslated_categories", "fill_from_column", "feature_statistics", "classification_report",
    "table_profile", "data_quality_report", "outlier_report_all_tables", "split_by_label", "scaled_feature_matrix",
    "select_features", "union_all",
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_jobs_match_expected_sql(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    con = _duck(folder)
    for name in CHECKED:
        got = _sorted(getattr(jobs, f"{name}_job")(spark, folder).collect())
        want = _sorted(con.execute(getattr(R, f"{name.upper()}_SQL")).fetchall())
        assert got == want, name
