"""Laws that tie the marts, features and KPIs to each other, on real rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import valid_order
from tidemark.operators import features, kpis, marts
from tidemark.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or Decimal(0)


def test_corrected_summary_revenue_equals_state_seller_and_month_totals(inputs):
    i = inputs
    corrected = marts.revenue_summary(i.orders, i.items, i.payments, fan_out=False).first().total_revenue
    assert corrected == total(marts.revenue_by_state(i.orders, i.customers, i.items), "revenue")
    assert corrected == total(marts.revenue_by_seller(i.items, i.orders, i.sellers), "revenue")
    assert corrected == total(features.monthly_revenue_forecast(i.items, i.orders), "revenue")
    assert corrected == total(kpis.monthly_kpi_report(i.orders, i.items, i.payments, i.reviews), "item_revenue")


def test_segment_counts_sum_to_the_overall_churn_counts(inputs):
    overall = kpis.churn_rate(inputs.orders).first()
    segments = kpis.churn_by_segment(inputs.orders, inputs.customers).agg(
        F.sum("customers"), F.sum("inactive_customers")
    ).first()
    assert (overall.customers, overall.inactive_customers) == tuple(segments)


def test_monthly_payment_revenue_sums_to_all_payments_of_valid_orders(inputs):
    monthly = total(kpis.payment_revenue(inputs.orders, inputs.payments), "revenue")
    valid = inputs.orders.where(valid_order()).select("order_id")
    assert monthly == total(inputs.payments.join(valid, "order_id", "left_semi"), "payment_value")


def test_revenue_change_parts_sum_to_the_month_change(inputs):
    drivers = kpis.revenue_change_drivers(inputs.items, inputs.orders, inputs.products)
    bad = drivers.groupBy("order_month").agg(F.sum("change").alias("s"), F.first("month_change").alias("m")).where("s != m")
    assert bad.count() == 0
    months = drivers.select("order_month").distinct().count()
    first, last = drivers.agg(F.min("order_month"), F.max("order_month")).first()
    assert months == (last.year - first.year) * 12 + last.month - first.month + 1


def test_results_do_not_depend_on_partitioning(spark, inputs):
    i = inputs
    base = sorted(tuple(r) for r in features.customer_ltv(i.orders, i.items, i.payments).collect())
    shuffled = features.customer_ltv(i.orders.repartition(13), i.items.repartition(5, "product_id"), i.payments.repartition(2))
    assert sorted(tuple(r) for r in shuffled.collect()) == base
