"""Model jobs: feature tables, training, metrics, saving and scoring.

Fitted models are saved under ``<warehouse>/models/<name>`` and score
tables are published in the marts layer. Scoring replaces a score table
only when it produced rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import customers, features, model_inputs, models
from tidemark.plans.inputs import Inputs
from tidemark.plans.quality_jobs import verify_source_tables
from tidemark.sources.files import exists, read_marker, write_marker
from tidemark.sources.warehouse import Warehouse

CHURN_MODEL, LTV_MODEL, REVENUE_MODEL = "churn_model", "ltv_model", "revenue_model"


def model_path(spark: SparkSession, name: str, model_dir: str | None = None) -> str:
    """Folder of a saved model: under ``model_dir``, by default ``<warehouse>/models``."""
    return f"{(model_dir or Warehouse(spark).root + '/models').rstrip('/')}/{name}"


def _churn_features(i: Inputs) -> DataFrame:
    ltv = features.customer_ltv(i.orders, i.items, i.payments)
    return model_inputs.churn_features(features.churn_prediction_dataset(i.orders), ltv)


def _ltv_features(i: Inputs) -> DataFrame:
    return model_inputs.ltv_features(features.customer_ltv(i.orders, i.items, i.payments))


def _forecast_features(i: Inputs) -> DataFrame:
    return model_inputs.forecast_features(features.monthly_revenue_forecast(i.items, i.orders))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn model inputs: labelled customers with lifetime features and ratios."""
    return _churn_features(Inputs(spark, data_dir))


def ltv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-value model inputs for customers with revenue."""
    return _ltv_features(Inputs(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue model inputs: index, month of year, difference, two-month lag."""
    return _forecast_features(Inputs(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of churn feature rows (by key hash)."""
    return model_inputs.train_test_split(_churn_features(Inputs(spark, data_dir)), "customer_id")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label row weights that balance the churn labels."""
    return model_inputs.balanced_class_weights(_churn_features(Inputs(spark, data_dir)), "churn_label")


# Beside stored test predictions, tells the features that the model was trained on.
TRAINED_FILE = "_trained_on"


def _features_state(feats: DataFrame) -> str:
    """A short text that changes when any feature row does."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *feats.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return " ".join(str(value) for value in feats.agg(F.count(F.lit(1)), *sums).first())


def _store(spark: SparkSession, trained: models.Trained, name: str, model_dir: str | None = None, state: str = "") -> models.Trained:
    """Save a fitted model and its test predictions; the result reads the stored predictions."""
    if trained.model is not None:
        trained.model.write().overwrite().save(model_path(spark, name, model_dir))
    stored = Warehouse(spark).publish_table(trained.predictions, f"{name}_test_predictions", comment="Predictions of the test rows.")
    write_marker(spark, f"{Warehouse(spark).path(f'{name}_test_predictions')}/{TRAINED_FILE}", state)
    trained.release()
    return models.Trained(trained.model, stored)


def _fit_churn(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> models.Trained:
    feats = _churn_features(Inputs(spark, data_dir))
    return _store(spark, models.train_churn_model(feats), CHURN_MODEL, model_dir, _features_state(feats))


def _fit_ltv(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> models.Trained:
    feats = _ltv_features(Inputs(spark, data_dir))
    return _store(spark, models.train_ltv_model(feats), LTV_MODEL, model_dir, _features_state(feats))


def _fit_revenue(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> models.Trained:
    feats = _forecast_features(Inputs(spark, data_dir))
    return _store(spark, models.train_revenue_model(feats), REVENUE_MODEL, model_dir, _features_state(feats))


def _test_predictions(spark: SparkSession, data_dir: str, name: str, feats, fit) -> DataFrame:
    """Stored test predictions of a model, which is trained first only if the features have changed since."""
    marker = f"{Warehouse(spark).path(f'{name}_test_predictions')}/{TRAINED_FILE}"
    if exists(spark, marker) and read_marker(spark, marker) == _features_state(feats(Inputs(spark, data_dir))):
        return Warehouse(spark).read(f"{name}_test_predictions")
    return fit(spark, data_dir).predictions


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the churn forest; test-split predictions."""
    return _fit_churn(spark, data_dir).predictions


def train_ltv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the lifetime-value forest; test-split predictions."""
    return _fit_ltv(spark, data_dir).predictions


def train_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the monthly revenue forest; test-split predictions."""
    return _fit_revenue(spark, data_dir).predictions


def churn_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the churn model on its test rows."""
    return models.classification_metrics(_test_predictions(spark, data_dir, CHURN_MODEL, _churn_features, _fit_churn))


def churn_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the churn model on its test rows."""
    return models.roc_auc(_test_predictions(spark, data_dir, CHURN_MODEL, _churn_features, _fit_churn))


def churn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages."""
    return models.classification_report(_test_predictions(spark, data_dir, CHURN_MODEL, _churn_features, _fit_churn))


def ltv_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R squared of the lifetime-value model."""
    return models.regression_metrics(_test_predictions(spark, data_dir, LTV_MODEL, _ltv_features, _fit_ltv), "total_revenue", "predicted_ltv")


def revenue_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R squared of the monthly revenue model."""
    return models.regression_metrics(_test_predictions(spark, data_dir, REVENUE_MODEL, _forecast_features, _fit_revenue), "revenue", "predicted_revenue")


def _load(spark: SparkSession, name: str, model_dir: str | None = None) -> PipelineModel | None:
    path = model_path(spark, name, model_dir)
    if not exists(spark, f"{path}/metadata"):
        return None
    return PipelineModel.load(path)


def _model_for(spark: SparkSession, data_dir: str, name: str, fit) -> PipelineModel | None:
    model = _load(spark, name)
    if model is None:
        model = fit(spark, data_dir).model
    return model


def _score_and_write(spark: SparkSession, scored: DataFrame, table: str) -> DataFrame:
    """Replace the score table and return it; an empty result leaves the table alone."""
    return Warehouse(spark).read(table) if Warehouse(spark).replace_unless_empty(scored, table) else scored


def score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled customer with the saved churn model (trained first if absent)."""
    model = _model_for(spark, data_dir, CHURN_MODEL, _fit_churn)
    feats = _churn_features(Inputs(spark, data_dir))
    if model is None:
        return feats.select("customer_id", F.lit(0.0).alias("churn_probability"), F.lit(0).alias("churn_prediction")).where(F.lit(False))
    return _score_and_write(spark, models.score_churn(model, feats), "customer_churn_score")


def score_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with revenue with the saved lifetime-value model."""
    model = _model_for(spark, data_dir, LTV_MODEL, _fit_ltv)
    feats = _ltv_features(Inputs(spark, data_dir))
    if model is None:
        return feats.select("customer_id", F.lit(0.0).alias("predicted_ltv")).where(F.lit(False))
    return _score_and_write(spark, models.score_ltv(model, feats), "customer_ltv_prediction")


def score_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every existing month with the saved monthly revenue model."""
    model = _model_for(spark, data_dir, REVENUE_MODEL, _fit_revenue)
    feats = _forecast_features(Inputs(spark, data_dir))
    if model is None:
        return feats.select("order_month", F.lit(0.0).alias("predicted_revenue")).where(F.lit(False))
    return _score_and_write(spark, models.score_revenue(model, feats), "revenue_forecast_prediction")


_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def score_saved_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Reload the three saved models and rewrite the score tables.

    When any model is missing nothing is scored or written and no rows
    return. One row per written table with its row count.
    """
    loaded = {name: _load(spark, name, model_dir) for name in (CHURN_MODEL, LTV_MODEL, REVENUE_MODEL)}
    if any(m is None for m in loaded.values()):
        return spark.createDataFrame([], _COUNT_SCHEMA)
    i = Inputs(spark, data_dir)
    scored = {
        "customer_churn_score": models.score_churn(loaded[CHURN_MODEL], _churn_features(i)),
        "customer_ltv_prediction": models.score_ltv(loaded[LTV_MODEL], _ltv_features(i)),
        "revenue_forecast_prediction": models.score_revenue(loaded[REVENUE_MODEL], _forecast_features(i)),
    }
    wh = Warehouse(spark)
    # An empty result leaves the table of the run before, which does not count here.
    counts = [(table, wh.read(table).count() if wh.replace_unless_empty(df, table) else 0) for table, df in scored.items()]
    return spark.createDataFrame(counts, _COUNT_SCHEMA)


def train_revenue_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Whole run: verify inputs, train and save the three models, report metrics, score.

    One row per (model, metric). A model with no training rows is skipped
    and reports nothing.
    """
    verify_source_tables(spark, data_dir).count()
    churn = _fit_churn(spark, data_dir, model_dir)
    ltv = _fit_ltv(spark, data_dir, model_dir)
    revenue = _fit_revenue(spark, data_dir, model_dir)

    def long(df: DataFrame, model: str) -> DataFrame:
        cols = df.columns
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols]))
            .alias("m")
        ).select(F.lit(model).alias("model"), "m.metric", "m.value")

    parts = []
    if churn.model is not None:
        parts.append(long(models.classification_metrics(churn.predictions), "churn"))
        parts.append(long(models.roc_auc(churn.predictions), "churn"))
    if ltv.model is not None:
        parts.append(long(models.regression_metrics(ltv.predictions, "total_revenue", "predicted_ltv"), "ltv"))
    if revenue.model is not None:
        parts.append(long(models.regression_metrics(revenue.predictions, "revenue", "predicted_revenue"), "revenue"))
    score_saved_models(spark, data_dir, model_dir).count()
    if not parts:
        schema = "model string, metric string, value double"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHURN_FORECAST, SPEND_FORECAST = "churn_forecast", "spend_forecast"


def _score_standing(spark: SparkSession, i: Inputs, trained: models.Trained, table: str, column: str) -> None:
    """Score every customer as of the latest purchase and replace the forecast table."""
    if trained.model is not None:
        scored = models.score_customers(trained.model, customers.customer_standing(i.orders, i.items), column)
        Warehouse(spark).replace_unless_empty(scored, table)


def train_churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from past months who stays away, test on the latest month, score today's customers."""
    i = Inputs(spark, data_dir)
    trained = _store(spark, models.train_churn_forecast(customers.churn_snapshots(i.orders, i.items)), f"{CHURN_FORECAST}_model")
    _score_standing(spark, i, trained, CHURN_FORECAST, "churn_probability")
    return trained.predictions


def train_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from past months what customers spend next, test on the latest month, score today's customers.

    The test errors go to the table ``spend_forecast_metrics``.
    """
    i = Inputs(spark, data_dir)
    snapshots = customers.with_spend(customers.churn_snapshots(i.orders, i.items), i.orders, i.items)
    trained = _store(spark, models.train_spend_forecast(snapshots), f"{SPEND_FORECAST}_model")
    metrics = models.regression_metrics(trained.predictions, "actual_spend", "predicted_spend")
    Warehouse(spark).publish_table(metrics, f"{SPEND_FORECAST}_metrics", comment="Errors of the spend forecast on the latest month.")
    _score_standing(spark, i, trained, SPEND_FORECAST, "predicted_spend")
    return trained.predictions
