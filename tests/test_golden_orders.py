"""Hand-checked results on a five-order example that pins the fan-out and NULL rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import (
    customers,
    features,
    geography,
    incremental,
    kpis,
    marts,
    model_inputs,
    profiling,
    references,
    sales,
    staging,
)
from tidemark.sources.raw import schema_of


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def staged(spark):
    # Five made-up orders whose results were worked out by hand.
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 23:59:00", None, None, None, "2018-01-20 00:00:00"),
        ("o2", "c1", "delivered", "2018-04-02 00:01:00", None, None, None, "2018-04-20 00:00:00"),
        ("o3", "c2", "canceled", "2018-01-15 12:00:00", None, None, None, "2018-02-01 00:00:00"),
        ("o4", "c3", "shipped", "2018-04-10 12:00:00", None, None, None, "2018-04-30 00:00:00"),
        ("o5", "c2", None, "2018-02-01 12:00:00", None, None, None, "2018-02-20 00:00:00"),
    ]
    d = Decimal
    items = [
        ("o1", 1, "p1", "s1", "x", d("10.00"), d("2.00")),
        ("o1", 2, "p1", "s1", "x", d("10.00"), d("2.00")),
        ("o2", 1, "p2", "s2", "x", d("30.00"), d("5.00")),
        ("o3", 1, "p3", "s1", "x", d("100.00"), d("0.00")),
    ]
    payments = [
        ("o1", 1, "credit_card", 1, d("20.00")),
        ("o1", 2, "voucher", 1, d("6.00")),
        ("o2", 1, "credit_card", 1, d("35.00")),
        ("o3", 1, "credit_card", 1, d("100.00")),
        ("o4", 1, "boleto", 1, d("7.00")),
    ]
    reviews = [("r1", "o1", 2, None, None, "2018-01-05 00:00:00", None), ("r2", "o2", 5, None, None, "2018-04-05 00:00:00", None)]
    customers = [("c1", "u1", 1, "x", " SP "), ("c2", "u2", 2, "y", "rj"), ("c3", "u3", 3, "z", "MG")]
    sellers = [("s1", 1, "a", "sp"), ("s2", 2, "b", "rj")]
    products = [
        ("p1", "beleza", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("p2", "pc_gamer", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("p3", None, None, None, None, 1.0, 1.0, 1.0, 1.0),
    ]
    translation = [("beleza", " Beauty ")]

    def make(rows, name):
        return spark.createDataFrame(rows, schema_of(name))

    return {
        "orders": staging.stg_orders(make(orders, "shop_orders")),
        "items": staging.stg_order_items(make(items, "order_items")),
        "payments": staging.stg_order_payments(make(payments, "order_payments")),
        "reviews": staging.stg_order_reviews(make(reviews, "order_reviews")),
        "customers": staging.stg_customers(make(customers, "customers")),
        "sellers": staging.stg_sellers(make(sellers, "sellers")),
        "products": staging.stg_products(make(products, "products")),
        "translation": staging.stg_category_translation(make(translation, "category_translation")),
    }


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_dim_products_keeps_slugs_unless_translating(staged):
    got = dict(rows(marts.dim_products(staged["products"], staged["translation"]).select("product_id", "category_name")))
    assert got == {"p1": "beleza", "p2": "pc_gamer", "p3": "unknown"}
    fixed = dict(rows(marts.dim_products(staged["products"], staged["translation"], translate=True).select("product_id", "category_name")))
    assert fixed["p1"] == "beauty"


def test_fact_sales_keeps_cancelled_orders(staged):
    fact = marts.fact_sales(staged["items"], staged["orders"])
    assert fact.count() == 4
    assert fact.where("order_id = 'o3'").count() == 1


def test_revenue_summary_fan_out(staged):
    (r,) = marts.revenue_summary(staged["orders"], staged["items"], staged["payments"]).collect()
    assert (r.total_orders, r.total_revenue, r.active_customers) == (3, Decimal("83.00"), 2)
    assert r.average_order_value == pytest.approx(16.6)
    (c,) = marts.revenue_summary(staged["orders"], staged["items"], staged["payments"], fan_out=False).collect()
    assert c.total_revenue == Decimal("59.00")
    assert c.average_order_value == pytest.approx(59 / 3)


def test_revenue_by_category_untranslated_rows_have_null_names(staged):
    got = sorted(
        (r.category_name or "", float(r.revenue), r.order_count, r.avg_order_value)
        for r in marts.revenue_by_category(staged["items"], staged["products"], staged["translation"]).collect()
    )
    assert got == [("", 35.0, 1, 35.0), ("", 100.0, 1, 100.0), ("beauty", 24.0, 1, 24.0)]


def test_revenue_by_state_counts_orders_without_items(staged):
    got = {r.customer_state: (r.revenue, r.order_count, r.avg_order_value)
           for r in marts.revenue_by_state(staged["orders"], staged["customers"], staged["items"]).collect()}
    assert got == {"mg": (None, 1, None), "sp": (Decimal("59.00"), 2, 29.5)}


def test_revenue_by_seller(staged):
    got = {r.seller_id: (r.revenue, r.order_count)
           for r in marts.revenue_by_seller(staged["items"], staged["orders"], staged["sellers"]).collect()}
    assert got == {"s2": (Decimal("35.00"), 1), "s1": (Decimal("24.00"), 1)}


def test_product_review_metrics_counts_reviews_per_unit(staged):
    got = {r.product_id: tuple(r)[1:] for r in marts.product_review_metrics(staged["reviews"], staged["items"]).collect()}
    assert got == {"p1": (2, 2.0, 2, 1.0), "p2": (1, 5.0, 0, 0.0)}


def test_customer_ltv(staged):
    ltv = {r.customer_id: r for r in features.customer_ltv(staged["orders"], staged["items"], staged["payments"]).collect()}
    assert set(ltv) == {"c1", "c3"}
    c1 = ltv["c1"]
    assert (c1.total_orders, c1.total_revenue, c1.total_payment_value) == (2, Decimal("83.00"), Decimal("87.00"))
    assert c1.avg_order_value == pytest.approx(41.5) and c1.avg_revenue_per_order == pytest.approx(41.5)
    assert (c1.customer_age_days, c1.is_repeat_customer) == (91, True)
    c3 = ltv["c3"]
    assert (c3.total_orders, c3.total_revenue, c3.total_payment_value, c3.avg_order_value) == (1, None, Decimal("7.00"), None)
    assert (c3.avg_revenue_per_order, c3.customer_age_days) == (0.0, 0)
    flat = {r.customer_id: r for r in features.customer_ltv(staged["orders"], staged["items"], staged["payments"], fan_out=False).collect()}
    assert (flat["c1"].total_revenue, flat["c1"].total_payment_value) == (Decimal("59.00"), Decimal("61.00"))


def test_churn_gap_counts_midnights(staged):
    got = {r.customer_id: (r.days_since_last_order, r.churn_label)
           for r in features.churn_prediction_dataset(staged["orders"]).collect()}
    assert got == {"c1": (91, 1), "c3": (None, 0)}


def test_monthly_forecasts(staged):
    monthly = rows(features.monthly_revenue_forecast(staged["items"], staged["orders"]), "order_month")
    assert [(m.month, float(r), float(p), float(n), f) for m, r, p, n, f in monthly] == [
        (1, 24.0, 0.0, 35.0, 24.0),
        (4, 35.0, 24.0, 0.0, pytest.approx(35.7)),
    ]
    volume = rows(features.order_volume_forecast(staged["orders"]), "order_month")
    assert [(m.month, v, p, f) for m, v, p, f in volume] == [(1, 1, None, 1.0), (4, 2, 1, pytest.approx(2.04))]


def test_revenue_by_category_options(staged):
    named = sorted(
        (r.category_name, float(r.revenue))
        for r in marts.revenue_by_category(
            staged["items"], staged["products"], staged["translation"], fill_unknown=True
        ).collect()
    )
    assert named == [("beauty", 24.0), ("unknown", 35.0), ("unknown", 100.0)]
    valid_only = sorted(
        (r.category_name or "", float(r.revenue))
        for r in marts.revenue_by_category(
            staged["items"], staged["products"], staged["translation"], orders=staged["orders"]
        ).collect()
    )
    assert valid_only == [("", 35.0), ("beauty", 24.0)]


def test_review_metrics_without_fan_out_count_each_review_once(staged):
    got = {r.product_id: tuple(r)[1:] for r in marts.product_review_metrics(staged["reviews"], staged["items"], fan_out=False).collect()}
    assert got == {"p1": (1, 2.0, 1, 1.0), "p2": (1, 5.0, 0, 0.0)}


def test_cohorts_have_a_row_for_months_without_purchases(staged):
    got = rows(customers.cohort_retention(staged["orders"], staged["customers"]), "cohort_month", "month_number")
    assert [(m.month, *rest) for m, *rest in got] == [
        (1, 0, 1, 1, 1.0), (1, 1, 1, 0, 0.0), (1, 2, 1, 0, 0.0), (1, 3, 1, 1, 1.0), (4, 0, 1, 1, 1.0)
    ]


def test_rfm_scores_count_persons_with_lower_values(staged):
    got = rows(customers.rfm_segments(staged["orders"], staged["items"], staged["customers"]), "customer_unique_id")
    assert [(r[0], *r[2:]) for r in got] == [("u1", 2, Decimal("59.00"), 1, 3, 3), ("u3", 1, Decimal("0.00"), 3, 1, 1)]


def test_churn_snapshots_use_earlier_orders_only(staged):
    got = rows(customers.churn_snapshots(staged["orders"], staged["items"], horizon_days=30), "cutoff")
    assert [(r[0].month, *r[1:]) for r in got] == [
        (2, "c1", 1, Decimal("24.00"), 31, 31, 1), (3, "c1", 1, Decimal("24.00"), 59, 59, 1)
    ]


def test_wrongly_paid_orders(staged):
    got = rows(sales.payment_reconciliation(staged["items"], staged["payments"], staged["orders"]), "order_id")
    assert [(r[0], r[1], r[5]) for r in got] == [("o1", True, Decimal("2.00")), ("o4", True, Decimal("7.00"))]


def test_drift_names_missing_extra_and_changed_rows(staged):
    fact = marts.fact_sales(staged["items"], staged["orders"])
    stored = fact.where("order_id <> 'o3'")
    seller = F.when(F.col("order_item_id") == 2, "s9").otherwise(F.col("seller_id"))
    expected = fact.where("order_id <> 'o2'").withColumn("seller_id", seller)
    got = rows(incremental.table_drift(stored, expected, ["order_id", "order_item_id"]), "order_id")
    assert got == [("o1", 2, "changed", ["seller_id"]), ("o2", 1, "extra", []), ("o3", 1, "missing", [])]


# Ninety-one days after the last order of c1.
NINETY_ONE_DAYS_ON = dt.datetime(2018, 7, 2)


def months(found):
    """Rows whose first value is a month, with its number instead."""
    return [(r[0].month, *r[1:]) for r in found]


def test_revenue_counts_each_payment_of_a_valid_order_once(staged):
    got = months(rows(kpis.payment_revenue(staged["orders"], staged["payments"]), "order_month"))
    assert got == [(1, Decimal("26.00"), 1, 26.0), (4, Decimal("42.00"), 2, 21.0)]
    assert rows(kpis.total_revenue(staged["orders"], staged["payments"])) == [(Decimal("68.00"), 3, pytest.approx(68 / 3))]
    nothing = staged["orders"].where("order_status = 'canceled'")
    assert rows(kpis.total_revenue(nothing, staged["payments"])) == [(Decimal("0.00"), 0, None)]


def test_customers_and_units_of_a_month(staged):
    assert months(rows(kpis.active_customers(staged["orders"]), "order_month")) == [(1, 1), (4, 2)]
    assert months(rows(kpis.units_sold(staged["items"], staged["orders"]), "order_month")) == [(1, 2), (4, 1)]
    ltv = features.customer_ltv(staged["orders"], staged["items"], staged["payments"])
    assert rows(kpis.repeat_purchase_rate(ltv)) == [(2, 1, 0.5)]
    assert rows(kpis.repeat_purchase_rate(ltv.limit(0))) == [(0, 0, None)]


def test_review_scores_and_answers(staged):
    assert rows(kpis.average_review_score(staged["reviews"], staged["orders"])) == [(2, 3.5)]
    # Only the poor review is answered, a day and a half after it was written.
    answered = F.when(F.col("review_score") == 2, F.col("review_created_at") + F.expr("interval 36 hours"))
    reviews = staged["reviews"].withColumn("review_answered_at", answered)
    assert months(rows(kpis.review_response_time(reviews, staged["orders"]), "review_month")) == [(1, 2, 1, 1, 1.0), (4, 5, 1, 0, None)]
    # The seller of two units in an order has its review once.
    assert rows(marts.seller_review_metrics(reviews, staged["items"]), "seller_id") == [("s1", 1, 2.0, 1, 1.0), ("s2", 1, 5.0, 0, 0.0)]


def test_a_customer_is_inactive_after_more_than_ninety_days(staged):
    day_before = NINETY_ONE_DAYS_ON - dt.timedelta(days=1)
    assert rows(kpis.churn_rate(staged["orders"], day_before)) == [(2, 0, 0.0)]
    assert rows(kpis.churn_rate(staged["orders"], NINETY_ONE_DAYS_ON)) == [(2, 1, 0.5)]
    by_state = kpis.churn_by_segment(staged["orders"], staged["customers"], NINETY_ONE_DAYS_ON)
    assert rows(by_state, "customer_state") == [("mg", 1, 0, 0.0), ("sp", 1, 1, 1.0)]
    ltv = features.customer_ltv(staged["orders"], staged["items"], staged["payments"])
    assert rows(kpis.retention_targets(ltv, day_before)) == []
    assert rows(kpis.retention_targets(ltv, NINETY_ONE_DAYS_ON)) == [(1, "c1", Decimal("83.00"), ts("2018-04-02 00:01:00"), 91)]


def test_sales_rank_puts_equal_products_in_order_of_their_ids(staged):
    unsold = staged["products"].where("product_id = 'p3'").withColumn("product_id", F.lit("p0"))
    got = kpis.product_sales_rank(staged["items"], staged["orders"], staged["products"].unionByName(unsold), k=3)
    assert rows(got, "direction", "rank") == [
        ("best", 1, "p1", 2), ("best", 2, "p2", 1), ("best", 3, "p0", 0),
        ("worst", 1, "p0", 0), ("worst", 2, "p3", 0), ("worst", 3, "p2", 1),
    ]


def test_next_month_grows_by_two_percent(staged):
    monthly = features.monthly_revenue_forecast(staged["items"], staged["orders"])
    volume = features.order_volume_forecast(staged["orders"])
    assert months(rows(kpis.next_month_forecast(monthly, volume))) == [(5, pytest.approx(35.7), pytest.approx(2.04))]
    assert rows(kpis.next_month_forecast(monthly.limit(0), volume)) == []


def test_categories_change_also_in_months_without_sales(staged):
    tables = staged["items"], staged["orders"], staged["products"]
    drivers = months(rows(kpis.revenue_change_drivers(*tables), "order_month", "category"))
    assert [(m, c, int(change), int(total)) for m, c, _, _, change, total in drivers] == [
        (2, "beleza", -24, -24), (2, "pc_gamer", 0, -24), (3, "beleza", 0, 0), (3, "pc_gamer", 0, 0), (4, "beleza", 0, 35), (4, "pc_gamer", 35, 35),
    ]
    growth = months(rows(kpis.category_growth(*tables), "order_month", "rank"))
    assert [(m, c, g, r) for m, c, _, _, g, r in growth] == [
        (2, "beleza", -1.0, 1), (2, "pc_gamer", None, 2), (3, "beleza", None, 1), (3, "pc_gamer", None, 2), (4, "beleza", None, 1), (4, "pc_gamer", None, 2),
    ]


def test_payment_types_share_a_month(staged):
    got = months(rows(kpis.payment_type_mix(staged["orders"], staged["payments"]), "order_month", "payment_type"))
    assert got == [
        (1, "credit_card", 1, Decimal("20.00"), pytest.approx(20 / 26)),
        (1, "voucher", 1, Decimal("6.00"), pytest.approx(6 / 26)),
        (4, "boleto", 1, Decimal("7.00"), pytest.approx(7 / 42)),
        (4, "credit_card", 1, Decimal("35.00"), pytest.approx(35 / 42)),
    ]


def test_an_order_is_late_from_the_day_after_its_estimate(staged):
    # o1 comes two days late, o4 later on the estimated day, o2 not yet; o3 is late but cancelled.
    hours = F.when(F.col("order_id").isin("o1", "o3"), 48).when(F.col("order_id") == "o4", 3)
    arrived = F.col("estimated_delivery_at") + F.make_dt_interval(hours=hours)
    orders = staged["orders"].withColumn("delivered_customer_at", arrived)
    got = rows(kpis.delivery_performance(orders, staged["customers"]), "customer_state")
    assert [(r[0], r[1].month, *r[2:]) for r in got] == [("mg", 4, 1, 0, 0.0, None), ("sp", 1, 1, 1, 1.0, 2.0)]


def test_cube_counts_a_customer_once_in_every_total(staged):
    cube = sales.sales_cube(staged["items"], staged["orders"], staged["customers"], staged["products"])
    got = {(r[0] and r[0].month, r[1], r[2]): (int(r[3]), *r[4:]) for r in cube.collect()}
    january, april, both = (24, 2, 1, 1), (35, 1, 1, 1), (59, 3, 2, 1)
    expected = {(None, state, None): both for state in (None, "sp")}
    for month, category, value in ((1, "beleza", january), (4, "pc_gamer", april)):
        for state in (None, "sp"):
            expected |= {(month, state, category): value, (month, state, None): value, (None, state, category): value}
    assert got == expected


def test_freight_by_distance(spark, staged):
    # One degree along the equator is 111 km. The far outlier does not move a median of three points.
    points = [(1, 0.0, 0.0), (1, 0.0, 0.0), (1, 50.0, 50.0), (2, 0.0, 1.0)]
    places = spark.createDataFrame(points, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    orders = staged["orders"].withColumn("delivered_customer_at", F.col("order_purchase_at") + F.expr("interval 2 minutes"))
    tables = orders, staged["items"], staged["customers"], staged["sellers"]
    assert rows(geography.shipping_by_distance(*tables, places), "distance_band_km") == [(0, 2, 2.0, 1.0), (100, 1, 5.0, 0.0)]
    unknown = places.where("geolocation_zip_code_prefix = 1")
    assert rows(geography.shipping_by_distance(*tables, unknown), "distance_band_km") == [(None, 1, 5.0, 0.0), (0, 2, 2.0, 1.0)]


def test_order_history_numbers_versions_and_counts_repeats(staged):
    first = staged["orders"].where("order_id = 'o1'").withColumn("updated_at", F.lit("2018-01-02").cast("timestamp_ntz"))
    later = first.withColumns({
        "order_status": F.lit("returned"),
        "updated_at": F.lit("2018-01-09").cast("timestamp_ntz"),
        "received_at": F.lit("2018-01-10").cast("timestamp_ntz"),
        "batch_id": F.lit(1).cast("bigint"),
    })
    history = incremental.order_history(first, later.unionByName(later.withColumn("batch_id", F.lit(2).cast("bigint"))))
    got = rows(history.select("version", "order_status", "valid_from", "valid_to", "is_current", "deliveries"), "version")
    assert got == [
        (1, "delivered", ts("2018-01-02"), ts("2018-01-09"), False, 1), (2, "returned", ts("2018-01-09"), None, True, 2)
    ]


def test_references_to_missing_rows_fail_and_null_does_not(staged):
    orders = staged["orders"].withColumn("customer_id", F.when(F.col("order_id") != "o4", F.col("customer_id")))
    tables = {"orders": orders, "customers": staged["customers"].where("customer_id = 'c1'")}
    got = references.check_references(tables, [("orders", "customer_id", "customers", "customer_id")])
    assert rows(got) == [("orders", "customer_id", "customers", 2, 1, False)]


def test_keys_have_neither_nulls_nor_repeats(spark):
    table = spark.createDataFrame([(1, 1, 1), (2, None, 1), (3, 2, 2)], "key int, gap int, twice int")
    assert rows(profiling.profile_candidate_keys({"t": table})) == [("t", "key")]


def test_model_inputs_of_customers_and_months(spark, staged):
    ltv = features.customer_ltv(staged["orders"], staged["items"], staged["payments"])
    churn = features.churn_prediction_dataset(staged["orders"])
    per_day = pytest.approx(2 / 91)
    assert rows(model_inputs.churn_features(churn, ltv), "customer_id") == [
        ("c1", 91, 1, 2, 83.0, 41.5, 91, True, 41.5, per_day, 1.0, 0),
        ("c3", None, 0, 1, 0.0, 0.0, 0, False, 0.0, 0.0, None, 0),
    ]
    assert rows(model_inputs.ltv_features(ltv)) == [("c1", 2, 83.0, 41.5, 91, True, 41.5, per_day)]
    monthly = features.monthly_revenue_forecast(staged["items"], staged["orders"])
    assert months(rows(model_inputs.forecast_features(monthly), "order_month")) == [
        (1, 24.0, 0.0, 35.0, 0, 1, 24.0, 0.0), (4, 35.0, 24.0, 0.0, 1, 4, 11.0, 0.0)
    ]
    labels = spark.createDataFrame([(1,), (0,), (0,)], "churn_label int")
    assert rows(model_inputs.balanced_class_weights(labels), "churn_label") == [(0, 2, 0.75), (1, 1, 1.5)]
