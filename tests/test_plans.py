"""Physical plans: no Python UDF nodes and nothing forced through a single partition."""

import contextlib
import io

import pytest

from shopspark.plans import jobs

ROW_LEVEL_JOBS = [
    "clean_orders", "clean_products", "clean_customers", "clean_payments", "order_wide_join",
    "customer_churn_features", "attach_customer_features", "scaled_feature_matrix",
    "churn_training_set", "train_test_split", "group_median_fill", "iqr_filter",
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ROW_LEVEL_JOBS)
def test_plan_stays_in_the_jvm_and_partitioned(spark, small, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan, name
    assert "SinglePartition" not in plan, name


def test_iqr_fences_reach_the_scan(spark, small):
    plan = _plan(jobs.iqr_filter_job(spark, small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(payment_value" in line for line in pushed)
    assert any("LessThanOrEqual(payment_value" in line for line in pushed)
