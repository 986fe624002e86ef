"""Physical plans: built-in expressions only, filters and projections pushed into the scans."""

import pytest

from tidemark.plans import warehouse_jobs

# Jobs whose work stays entirely inside Spark's own operators.
JVM_ONLY = (
    "revenue_summary", "revenue_by_category", "revenue_by_state", "revenue_by_seller", "product_review_metrics",
    "payment_revenue", "total_revenue", "active_customers", "units_sold", "average_review_score", "churn_rate", "churn_by_segment",
    "product_sales_rank", "next_month_forecast", "retention_targets", "revenue_change_drivers", "category_growth",
    "monthly_kpi_report", "bought_together", "recommend_products", "dim_products", "customer_ltv_by_person",
    "payment_type_mix", "review_response_time", "revenue_by_zip_region", "delivery_performance",
    "seller_review_metrics",
)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, data_root, name):
    plan = physical_plan(getattr(warehouse_jobs, name)(spark, str(data_root / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_valid_order_filter_and_columns_reach_the_scan(spark, data_root):
    df = warehouse_jobs.revenue_by_state(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_status), Not(In(order_status, [canceled,cancelled]))" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string>" in plan
    assert "ReadSchema: struct<order_id:string,price:decimal(18,2),freight_value:decimal(18,2)>" in plan


def test_churn_top_two_is_limited_before_the_shuffle(spark, data_root):
    df = warehouse_jobs.churn_prediction_dataset(spark, str(data_root / "sf0.001"))
    from tidemark.operators import features
    from tidemark.plans.inputs import Inputs

    plan = physical_plan(features.churn_prediction_dataset(Inputs(spark, str(data_root / "sf0.001")).orders))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert df.count() > 0
