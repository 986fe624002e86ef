"""The training run saves models that the scoring run reloads; score tables follow the rules."""

from pyspark.sql import functions as F

from tidemark.plans import ml_jobs
from tidemark.plans.inputs import Inputs
from tidemark.sources.warehouse import Warehouse


def test_missing_models_score_nothing(spark, data_root, tmp_path):
    out = ml_jobs.score_saved_models(spark, str(data_root / "sf0.001"), str(tmp_path / "empty"))
    assert out.count() == 0


def test_training_run_saves_scores_and_reports(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    models_dir = str(tmp_path / "models")
    report = {(r.model, r.metric): r.value for r in ml_jobs.train_revenue_models(spark, data_dir, models_dir).collect()}
    assert {m for m, _ in report} == {"churn", "ltv", "revenue"}
    assert {k for m, k in report if m == "churn"} == {"accuracy", "precision", "recall", "roc_auc"}
    assert all(0.0 <= report[("churn", k)] <= 1.0 for k in ("accuracy", "precision", "recall", "roc_auc"))
    counts = {r.table_name: r.row_count for r in ml_jobs.score_saved_models(spark, data_dir, models_dir).collect()}
    i = Inputs(spark, data_dir)
    assert counts == {
        "customer_churn_score": ml_jobs._churn_features(i).count(),
        "customer_ltv_prediction": ml_jobs._ltv_features(i).count(),
        "revenue_forecast_prediction": ml_jobs._forecast_features(i).count(),
    }
    scores = Warehouse(spark).read("customer_churn_score")
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_query_log_only_grows(spark, data_root):
    from tidemark.plans import assistant_jobs

    data_dir = str(data_root / "sf0.001")
    assistant_jobs.answer_batch(spark, data_dir)
    before = Warehouse(spark).read(assistant_jobs.QUERY_LOG).count()
    batch = assistant_jobs.answer_batch(spark, data_dir, rebuild_index=False).count()
    assert Warehouse(spark).read(assistant_jobs.QUERY_LOG).count() == before + batch
