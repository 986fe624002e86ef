"""Model inputs, forests and metrics: laws on real rows, metrics against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidemark.operators import features, model_inputs, models
from tidemark.plans.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    i = Inputs(spark, str(data_root / "sf0.01"))
    ltv = features.customer_ltv(i.orders, i.items, i.payments)
    churn = model_inputs.churn_features(features.churn_prediction_dataset(i.orders), ltv)
    return {
        "churn": churn.cache(),
        "ltv": model_inputs.ltv_features(ltv).cache(),
        "monthly": model_inputs.forecast_features(features.monthly_revenue_forecast(i.items, i.orders)).cache(),
    }


def test_split_depends_only_on_key_and_seed(spark, inputs):
    a = inputs["churn"].repartition(7)
    b = inputs["churn"].repartition(3, "churn_label").orderBy(F.rand(1))
    sa = {r.customer_id: r.is_test for r in model_inputs.train_test_split(a).collect()}
    sb = {r.customer_id: r.is_test for r in model_inputs.train_test_split(b).collect()}
    assert sa == sb
    many = spark.range(20000).select(F.col("id").cast("string").alias("customer_id"))
    share = model_inputs.train_test_split(many).where("is_test").count() / 20000
    assert abs(share - 0.2) <= 0.01


def test_churn_model_laws(spark, inputs, tmp_path):
    trained = models.train_churn_model(inputs["churn"])
    preds = trained.predictions.collect()
    assert preds and all(0.0 <= p.churn_probability <= 1.0 and p.churn_prediction in (0, 1) for p in preds)
    labels = [p.churn_label for p in preds]
    majority = max(set(labels), key=labels.count)
    accuracy = sum(p.churn_prediction == p.churn_label for p in preds) / len(preds)
    assert accuracy >= sum(lbl == majority for lbl in labels) / len(labels)
    path = str(tmp_path / "churn")
    trained.model.write().overwrite().save(path)
    again = models.score_churn(PipelineModel.load(path), inputs["churn"])
    first = {r.customer_id: r.churn_probability for r in models.score_churn(trained.model, inputs["churn"]).collect()}
    second = {r.customer_id: r.churn_probability for r in again.collect()}
    assert first == second


def test_one_class_training_reports_zero_probability(spark, inputs):
    only_zero = inputs["churn"].where("churn_label = 0")
    preds = models.train_churn_model(only_zero).predictions.collect()
    assert preds and all(p.churn_probability == 0.0 and p.churn_prediction == 0 for p in preds)
    empty = models.train_churn_model(inputs["churn"].where(F.lit(False)))
    assert empty.model is None and empty.predictions.count() == 0


def test_ltv_model_laws(inputs):
    trained = models.train_ltv_model(inputs["ltv"])
    split = model_inputs.train_test_split(inputs["ltv"])
    train = inputs["ltv"].join(split.where("NOT is_test"), "customer_id")
    lo, hi, mean = train.agg(F.min("total_revenue"), F.max("total_revenue"), F.avg("total_revenue")).first()
    preds = trained.predictions.collect()
    assert all(lo - 1e-6 <= p.predicted_ltv <= hi + 1e-6 for p in preds)
    mae = np.mean([abs(p.total_revenue - p.predicted_ltv) for p in preds])
    baseline = np.mean([abs(p.total_revenue - mean) for p in preds])
    assert mae < baseline


def test_revenue_model_needs_two_months(spark, inputs):
    one = models.train_revenue_model(inputs["monthly"].limit(1))
    assert one.model is None and one.predictions.count() == 0
    trained = models.train_revenue_model(inputs["monthly"])
    lo, hi = inputs["monthly"].agg(F.min("revenue"), F.max("revenue")).first()
    assert all(lo - 1e-6 <= p.predicted_revenue <= hi + 1e-6 for p in trained.predictions.collect())


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_metrics_match_brute_force(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 300)
    p = np.round(rng.random(300), 1)  # coarse scores, so many ties
    pred = (p > 0.5).astype(int)
    df = spark.createDataFrame(
        [(f"c{i}", int(a), float(b), int(c)) for i, (a, b, c) in enumerate(zip(y, p, pred))],
        "customer_id string, churn_label int, churn_probability double, churn_prediction int",
    )
    (auc,) = models.roc_auc(df).first()
    assert auc == pytest.approx(brute_auc(list(zip(y, p))))
    m = models.classification_metrics(df).first()
    tp = int(((y == 1) & (pred == 1)).sum())
    assert m.accuracy == pytest.approx((y == pred).mean())
    assert m.precision == pytest.approx(tp / pred.sum()) and m.recall == pytest.approx(tp / y.sum())
    report = {r.label: r for r in models.classification_report(df).collect()}
    for cls in (0, 1):
        t = int(((y == cls) & (pred == cls)).sum())
        prec, rec = t / (pred == cls).sum(), t / (y == cls).sum()
        assert report[str(cls)].f1 == pytest.approx(2 * prec * rec / (prec + rec))
        assert report[str(cls)].support == int((y == cls).sum())
    assert report["macro avg"].precision == pytest.approx((report["0"].precision + report["1"].precision) / 2)
    one_class = df.withColumn("churn_label", F.lit(0))
    assert models.roc_auc(one_class).first()[0] is None


def test_regression_metrics(spark):
    y = np.array([1.0, 2.0, 4.0, 8.0])
    p = np.array([1.5, 2.0, 3.0, 9.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    r = models.regression_metrics(df, "y", "p").first()
    assert r.mae == pytest.approx(np.abs(y - p).mean())
    assert r.rmse == pytest.approx(np.sqrt(((y - p) ** 2).mean()))
    assert r.r2 == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    flat = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "y double, p double")
    assert models.regression_metrics(flat, "y", "p").first().r2 is None


def test_regression_metrics_agree_with_mllib(spark, inputs):
    from pyspark.ml.evaluation import RegressionEvaluator

    preds = models.train_ltv_model(inputs["ltv"]).predictions.cache()
    ours = models.regression_metrics(preds, "total_revenue", "predicted_ltv").first()
    for metric, value in (("mae", ours.mae), ("rmse", ours.rmse), ("r2", ours.r2)):
        ev = RegressionEvaluator(labelCol="total_revenue", predictionCol="predicted_ltv", metricName=metric)
        assert value == pytest.approx(ev.evaluate(preds), rel=1e-9)


def test_many_rows_train_as_few_groups(spark, monkeypatch):
    monkeypatch.setattr(models, "SINGLE_ROWS", 1000)
    # Made up for the test: customers with three orders and more come back and spend 50 for each order.
    orders = (F.col("id") % 6 + 1).alias("total_orders")
    rows = spark.range(40_000).select(
        F.concat(F.lit("c"), "id").alias("customer_id"), orders, (F.col("id") % 7 * 10.0).alias("total_revenue"),
        (F.col("id") % 5).alias("days_since_last_order"), F.lit(9).alias("customer_age_days"),
        F.when(F.col("id") % 4 == 0, F.lit("2024-05-01")).otherwise(F.lit("2024-01-01")).cast("timestamp_ntz").alias("cutoff"),
        F.when(orders >= 3, 0).otherwise(1).alias("churn_label"), (orders * 50).cast("decimal(38,2)").alias("actual_spend"),
    )
    data = models.numeric_inputs(rows, models.SNAPSHOT_INPUTS).select("*", F.col("actual_spend").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    _, groups = models.grouped_rows(data, models.SNAPSHOT_INPUTS, False, 32)
    assert groups.count() <= 6 * 7 * 5 * models.GROUP_SHARES
    assert groups.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first() == data.agg(F.count("*"), F.sum("label")).first()
    churn = models.train_churn_forecast(rows)
    assert type(churn.model.stages[0]).__name__ == "Bucketizer"
    assert churn.predictions.count() == 10_000
    assert churn.predictions.where((F.col("churn_probability") > 0.5) != (F.col("churn_label") == 1)).isEmpty()
    spend = models.train_spend_forecast(rows).predictions
    assert spend.where(F.abs(F.col("predicted_spend") - F.col("actual_spend").cast("double")) > 10).isEmpty()
