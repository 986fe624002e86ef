"""Forecasts learn from the past only; waits and rolling customers equal plain counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import customers, models
from tidemark.plans import ml_jobs, warehouse_jobs
from tidemark.plans.inputs import Inputs
from tidemark.sources.files import list_folder
from tidemark.sources.warehouse import Warehouse

ORDER = "order_id string, customer_id string, order_status string, order_purchase_at timestamp_ntz"


def orders_of(spark, rows):
    return spark.createDataFrame([(f"o{i:03}", c, s, dt.datetime.fromisoformat(t)) for i, (c, s, t) in enumerate(rows)], ORDER)


def pair_quality(df, label, score, positive):
    """Share of (positive, other) pairs in which the positive one scores higher, equal scores counting half."""
    rows = df.select(F.when(positive, 1).otherwise(0).alias(label), score)
    return models.roc_auc(rows, label, score).first()[0]


def test_churn_forecast_learns_from_the_past_only(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    i = Inputs(spark, data_dir)
    snapshots = customers.churn_snapshots(i.orders, i.items)
    found = ml_jobs.train_churn_forecast(spark, data_dir)
    latest = snapshots.agg(F.max("cutoff")).first()[0]
    expected = {(r.customer_id, r.churn_label) for r in snapshots.where(F.col("cutoff") == F.lit(latest)).collect()}
    assert {(r.customer_id, r.churn_label) for r in found.collect()} == expected
    assert found.where("churn_probability < 0 or churn_probability > 1").count() == 0
    assert pair_quality(found, "stayed_away", "churn_probability", F.col("churn_label") == 1) >= 0.55
    scores = Warehouse(spark).read(ml_jobs.CHURN_FORECAST)
    assert scores.count() == customers.customer_standing(i.orders, i.items).count()
    # Outcomes that were open at the latest cutoff must not matter.
    data = models._past_and_latest(snapshots, 90).where("not is_test")
    assert data.agg(F.max("cutoff")).first()[0] + dt.timedelta(days=90) <= latest


def test_spend_forecast(spark, data_root):
    found = ml_jobs.train_spend_forecast(spark, str(data_root / "sf0.01"))
    assert found.where("predicted_spend < 0").count() == 0
    spent = found.withColumn("predicted_spend", F.col("predicted_spend") / found.agg(F.max("predicted_spend")).first()[0])
    assert pair_quality(spent, "spent", "predicted_spend", F.col("actual_spend") > 0) >= 0.55
    assert Warehouse(spark).read("spend_forecast_metrics").columns == ["mae", "rmse", "r2"]


def test_spend_counts_orders_from_the_cutoff_to_the_horizon(spark):
    orders = orders_of(spark, [("c", "delivered", t) for t in ("2021-03-01", "2021-05-29T23:59:59", "2021-05-30", "2021-02-28T23:59:59")] + [("c", "canceled", "2021-03-02")])
    items = spark.createDataFrame([(f"o{i:03}", 10 ** i) for i in range(5)], "order_id string, value int").select("order_id", F.col("value").cast("decimal(19,2)").alias("total_item_value"))
    snapshots = spark.createDataFrame([("c", dt.datetime(2021, 3, 1)), ("d", dt.datetime(2021, 3, 1))], "customer_id string, cutoff timestamp_ntz")
    assert {r.customer_id: int(r.actual_spend) for r in customers.with_spend(snapshots, orders, items).collect()} == {"c": 11, "d": 0}


def test_no_past_trains_nothing(spark):
    schema = "cutoff timestamp_ntz, customer_id string, total_orders long, total_revenue decimal(38,2), days_since_last_order long, customer_age_days long, churn_label int"
    for rows in ([], [(dt.datetime(2021, 2, 1), "c", 1, None, 1, 1, 0), (dt.datetime(2021, 3, 1), "c", 1, None, 1, 1, 0)]):
        trained = models.train_churn_forecast(spark.createDataFrame(rows, schema))
        assert trained.model is None and trained.predictions.count() == 0


def test_metrics_leave_the_model_alone(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ml_jobs.train_churn_model(spark, data_dir)
    saved = list_folder(spark, f"{ml_jobs.model_path(spark, ml_jobs.CHURN_MODEL)}/metadata")
    stored = Warehouse(spark).current_path("churn_model_test_predictions")
    assert 0 <= ml_jobs.churn_classification_metrics(spark, data_dir).first().accuracy <= 1
    ml_jobs.churn_roc_auc(spark, data_dir).count()
    assert list_folder(spark, f"{ml_jobs.model_path(spark, ml_jobs.CHURN_MODEL)}/metadata") == saved
    assert Warehouse(spark).current_path("churn_model_test_predictions") == stored


def test_waits_of_a_worked_example(spark):
    orders = orders_of(spark, [
        ("a1", "delivered", "2021-01-01"), ("a2", "delivered", "2021-01-05"), ("a1", "canceled", "2021-01-06"),
        ("a1", "created", "2021-02-04"), ("b", "delivered", "2021-01-31T23:59:00"), ("nobody", "delivered", "2021-09-01"),
    ])
    persons = spark.createDataFrame([("a1", "a", "x"), ("a2", "a", "x"), ("b", "b", "x")], "customer_id string, customer_unique_id string, customer_state string")
    # Waits: 4 days and 30 days ended; 0 and 4 days still open at the latest kept order.
    found = [tuple(r) for r in customers.time_to_next_order(orders, persons).orderBy("days").collect()]
    assert found == [("x", 4, 3, 1, pytest.approx(2 / 3)), ("x", 30, 1, 1, pytest.approx(0.0))]


def test_rolling_customers_are_close_to_exact(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    found = {r.day: r for r in warehouse_jobs.rolling_active_customers(spark, data_dir).collect()}
    bought = {}
    for r in Inputs(spark, data_dir).orders.where("order_status is not null and order_status not in ('canceled', 'cancelled')").collect():
        bought.setdefault(r.order_purchase_at.date(), set()).add(r.customer_id)
    days = [min(bought) + dt.timedelta(days=k) for k in range((max(bought) - min(bought)).days + 1)]
    assert sorted(found) == days
    for day in days:
        for span in (7, 30, 90):
            exact = len(set().union(*[bought.get(day - dt.timedelta(days=k), set()) for k in range(span)]))
            estimate = found[day][f"active_{span}_days"]
            assert abs(estimate - exact) <= max(1, 0.05 * exact) and (estimate == 0) == (exact == 0)
