"""Churn, lifetime-value and monthly revenue forests with MLlib, and their metrics.

Training, prediction and every metric run on the executors: features are
assembled with ``VectorAssembler``, forests are MLlib random forests, and
metrics are aggregates over prediction DataFrames. Fitted models are saved
as ``PipelineModel`` folders and scored with ``transform``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ntz_lit
from tidemark.operators.model_inputs import (
    CHURN_INPUTS,
    LTV_INPUTS,
    REVENUE_INPUTS,
    split_flag,
    with_class_weights,
)

# What snapshots tell of a customer at a cutoff.
SNAPSHOT_INPUTS = ("total_orders", "total_revenue", "days_since_last_order", "customer_age_days")
# Forest settings shared by all models.
NUM_TREES = 100
FOREST_SEED = 42
MAX_DEPTH = 10
# Ranges of a score between 0 and 1 that the ROC curve is summed in.
SCORE_RANGES = 1000
# Statistics memory per training pass: a larger budget splits more nodes per
# pass over the data; node ids are cached (and checkpointed) between passes.
FOREST_MEMORY_MB = 1024
# Up to this many training rows go into a forest one by one, more of them as groups of
# like rows. Each group is dealt out in shares, so that a tree's random draw of rows
# takes it in part.
SINGLE_ROWS, GROUP_SHARES = 500_000, 8
TEST_SIZE = 0.2
SPLIT_SEED = 42


@dataclass
class Trained:
    """A fitted pipeline (None when nothing could be trained) and its predictions of the test rows.

    The rows that it was made of stay cached until ``release``, so that storing
    the predictions does not compute the features again.
    """

    model: PipelineModel | None
    predictions: DataFrame
    rows: DataFrame | None = None

    def release(self) -> None:
        if self.rows is not None:
            self.rows.unpersist()


def numeric_inputs(df: DataFrame, inputs: tuple[str, ...]) -> DataFrame:
    """Read NULL inputs as 0 and booleans as 0/1, all as doubles."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in inputs})


def _assembler(inputs: tuple[str, ...]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="keep")


def grouped_rows(rows: DataFrame, inputs: tuple[str, ...], classes: bool, max_bins: int) -> tuple[Bucketizer, DataFrame]:
    """Training rows counted up by what a forest tells apart: ``<input>_range, label, weight``.

    A forest splits an input between ``max_bins`` ranges at most. Rows of equal
    ranges therefore always share a leaf, so their total weight and mean label
    tell it all that the rows do. With ``classes`` each label has groups of its own.
    """
    ranges = [f"{c}_range" for c in inputs]
    cut = QuantileDiscretizer(inputCols=list(inputs), outputCols=ranges, numBuckets=max_bins, handleInvalid="keep").fit(rows)
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(GROUP_SHARES)).alias("share")
    own_class = (F.col("label") if classes else F.lit(0.0)).alias("class")
    groups = cut.transform(rows).groupBy(*ranges, share, own_class)
    return cut, groups.agg(F.avg("label").alias("label"), F.sum("weight").alias("weight")).drop("share", "class")


def _fit_forest(rows: DataFrame, inputs: tuple[str, ...], forest: RandomForestClassifier | RandomForestRegressor) -> PipelineModel:
    """Fit a forest on all ``rows`` (inputs, label, weight)."""
    if rows.count() <= SINGLE_ROWS:
        return Pipeline(stages=[_assembler(inputs), forest]).fit(rows)
    cut, groups = grouped_rows(rows, inputs, isinstance(forest, RandomForestClassifier), forest.getMaxBins())
    assembler = _assembler(tuple(cut.getOutputCols()))
    # Few small rows with much work each: spread over all cores.
    groups = assembler.transform(groups).select("features", "label", "weight")
    groups = groups.repartition(rows.sparkSession.sparkContext.defaultParallelism).persist()
    model = PipelineModel(stages=[cut, assembler, forest.fit(groups)])
    groups.unpersist()
    return model


def _split(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("is_test", split_flag(key, TEST_SIZE, SPLIT_SEED))


def _churn_probability(model_col: str = "probability"):
    # A forest that only saw class 0 emits a one-element probability vector.
    return F.coalesce(F.get(vector_to_array(F.col(model_col)), 1), F.lit(0.0))


def train_churn_model(features: DataFrame) -> Trained:
    """Weighted 100-tree churn classifier; returns test-split predictions.

    Training rows carry balanced class weights computed on the training
    split. An empty input trains nothing.
    """
    data = numeric_inputs(_split(features, "customer_id"), CHURN_INPUTS).withColumn(
        "label", F.col("churn_label").cast("double")
    ).persist()
    train = with_class_weights(data.where(~F.col("is_test")), "churn_label", "weight")
    if train.isEmpty():
        data.unpersist()
        return Trained(None, _empty_churn_predictions(features))
    model = _fit_forest(train, CHURN_INPUTS, _classifier())
    predictions = churn_scores(model, data.where(F.col("is_test"))).select(
        "customer_id", "churn_label", "churn_probability", "churn_prediction"
    )
    return Trained(model, predictions, data)


def _classifier() -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        seed=FOREST_SEED,
        maxMemoryInMB=FOREST_MEMORY_MB,
        cacheNodeIds=True,
    )


def _regressor() -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        seed=FOREST_SEED,
        featureSubsetStrategy="all",
        maxMemoryInMB=FOREST_MEMORY_MB,
        cacheNodeIds=True,
    )


def _empty_churn_predictions(features: DataFrame) -> DataFrame:
    return features.select(
        "customer_id",
        F.col("churn_label").cast("int").alias("churn_label"),
        F.lit(0.0).alias("churn_probability"),
        F.lit(0).alias("churn_prediction"),
    ).where(F.lit(False))


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Apply a churn model: ``churn_probability`` of class 1 and a 0/1 prediction."""
    scored = model.transform(numeric_inputs(features, CHURN_INPUTS))
    return scored.withColumns(
        {
            "churn_probability": _churn_probability(),
            "churn_prediction": F.col("prediction").cast("int"),
        }
    )


def _train_regressor(features: DataFrame, key: str, target: str, inputs: tuple[str, ...],
                     min_rows: int = 1) -> Trained:
    data = numeric_inputs(_split(features, key), inputs).withColumn("label", F.col(target).cast("double")).persist()
    train = data.where(~F.col("is_test"))
    if data.limit(min_rows).count() < min_rows or train.isEmpty():
        data.unpersist()
        return Trained(None, data.withColumn("prediction", F.lit(None).cast("double")).where(F.lit(False)))
    model = _fit_forest(train.withColumn("weight", F.lit(1.0)), inputs, _regressor())
    return Trained(model, model.transform(data.where(F.col("is_test"))), data)


def train_ltv_model(features: DataFrame) -> Trained:
    """100-tree lifetime-value regressor on ``total_revenue``; test-split predictions."""
    trained = _train_regressor(features, "customer_id", "total_revenue", LTV_INPUTS)
    scored = trained.predictions.select("customer_id", F.col("total_revenue").cast("double"), F.col("prediction").alias("predicted_ltv"))
    return replace(trained, predictions=scored)


def train_revenue_model(features: DataFrame) -> Trained:
    """100-tree monthly revenue regressor; needs at least two months."""
    trained = _train_regressor(features, "order_month", "revenue", REVENUE_INPUTS, min_rows=2)
    scored = trained.predictions.select("order_month", F.col("revenue").cast("double"), F.col("prediction").alias("predicted_revenue"))
    return replace(trained, predictions=scored)


def _past_and_latest(snapshots: DataFrame, horizon_days: int) -> DataFrame:
    """Snapshot rows of the latest cutoff (``is_test``) and of those whose outcome was known by then."""
    latest = snapshots.agg(F.max("cutoff")).first()[0]
    if latest is None:
        return snapshots.withColumn("is_test", F.lit(True))
    known = F.col("cutoff") + F.make_dt_interval(F.lit(horizon_days)) <= ntz_lit(latest)
    is_test = F.col("cutoff") == ntz_lit(latest)
    return snapshots.where(known | is_test).withColumn("is_test", is_test)


def train_churn_forecast(snapshots: DataFrame, horizon_days: int = 90) -> Trained:
    """Learn from past months who stays away, and predict it for the latest month.

    ``snapshots`` are rows of ``customers.churn_snapshots``. No outcome that was
    still open at the latest cutoff is learnt from. Without such rows nothing is
    trained and nothing predicted.
    """
    data = numeric_inputs(_past_and_latest(snapshots, horizon_days), SNAPSHOT_INPUTS).withColumn("label", F.col("churn_label").cast("double")).persist()
    train, test = with_class_weights(data.where(~F.col("is_test")), "churn_label", "weight"), data.where("is_test")
    if train.isEmpty():
        return Trained(None, test.select("customer_id", "cutoff", "churn_label", F.lit(0.0).alias("churn_probability")).where(F.lit(False)), data)
    model = _fit_forest(train, SNAPSHOT_INPUTS, _classifier())
    scored = model.transform(test).select("customer_id", "cutoff", "churn_label", _churn_probability().alias("churn_probability"))
    return Trained(model, scored, data)


def train_spend_forecast(snapshots: DataFrame, horizon_days: int = 90) -> Trained:
    """Learn from past months what customers spend in the days after, and predict it for the latest month.

    ``snapshots`` also have ``actual_spend``; otherwise as in ``train_churn_forecast``.
    """
    data = numeric_inputs(_past_and_latest(snapshots, horizon_days), SNAPSHOT_INPUTS).withColumn("label", F.col("actual_spend").cast("double")).persist()
    train, test = data.where(~F.col("is_test")), data.where("is_test")
    if train.isEmpty():
        return Trained(None, test.select("customer_id", "cutoff", "actual_spend", F.lit(0.0).alias("predicted_spend")).where(F.lit(False)), data)
    model = _fit_forest(train.withColumn("weight", F.lit(1.0)), SNAPSHOT_INPUTS, _regressor())
    scored = model.transform(test).select("customer_id", "cutoff", "actual_spend", F.greatest("prediction", F.lit(0.0)).alias("predicted_spend"))
    return Trained(model, scored, data)


def score_customers(model: PipelineModel, standing: DataFrame, name: str) -> DataFrame:
    """``customer_id, <name>`` by a forecast model for customers as they stand now."""
    scored = model.transform(numeric_inputs(standing, SNAPSHOT_INPUTS))
    value = _churn_probability() if "probability" in scored.columns else F.greatest("prediction", F.lit(0.0))
    return scored.select("customer_id", value.alias(name))


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``customer_id, churn_probability, churn_prediction`` for every feature row."""
    return churn_scores(model, features).select("customer_id", "churn_probability", "churn_prediction")


def score_ltv(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``customer_id, predicted_ltv`` for every feature row."""
    return model.transform(numeric_inputs(features, LTV_INPUTS)).select(
        "customer_id", F.col("prediction").alias("predicted_ltv")
    )


def score_revenue(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``order_month, predicted_revenue`` for every existing month."""
    return model.transform(numeric_inputs(features, REVENUE_INPUTS)).select(
        "order_month", F.col("prediction").alias("predicted_revenue")
    )


# Metrics. Each is one aggregate over a prediction DataFrame.

def _safe_ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_metrics(df: DataFrame, label: str = "churn_label", prediction: str = "churn_prediction") -> DataFrame:
    """Accuracy, and precision and recall of class 1 (0 on a zero divisor)."""
    y, p = F.col(label), F.col(prediction)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == p).alias("correct"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if(p == 1).alias("pp"),
        F.count_if(y == 1).alias("ap"),
    )
    return counts.select(
        _safe_ratio(F.col("correct"), F.col("n")).alias("accuracy"),
        _safe_ratio(F.col("tp"), F.col("pp")).alias("precision"),
        _safe_ratio(F.col("tp"), F.col("ap")).alias("recall"),
    )


def roc_auc(df: DataFrame, label: str = "churn_label", score: str = "churn_probability") -> DataFrame:
    """Exact area under the ROC curve (ties count one half); NULL with fewer than two classes.

    Rows are first reduced to one row per distinct score with its positive
    and negative counts. The negatives below each score are those of all lower
    score ranges plus a running count within its own range, so no task holds
    all scores.
    """
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    ).withColumn("range", F.coalesce(F.floor(F.col("s") * SCORE_RANGES), F.lit(-1)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    lower = per_score.groupBy("range").agg(F.sum("neg").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before.orderBy("range")), F.lit(0)).alias("lower")
    )
    per_score = per_score.join(lower, "range")
    below = F.col("lower") + F.coalesce(F.sum("neg").over(before.partitionBy("range").orderBy("s")), F.lit(0))
    wins = per_score.select((F.col("pos").cast("double") * (below + F.col("neg") * 0.5)).alias("w"), "pos", "neg")
    totals = wins.agg(F.sum("w").alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return totals.select(
        F.when((F.coalesce("p", F.lit(0)) > 0) & (F.coalesce("n", F.lit(0)) > 0),
               F.col("w") / (F.col("p").cast("double") * F.col("n"))).alias("roc_auc")
    )


def classification_report(df: DataFrame, label: str = "churn_label", prediction: str = "churn_prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    y = F.col(label).cast("string")
    p = F.col(prediction).cast("string")
    pairs = df.select(y.alias("y"), p.alias("p"))
    classes = pairs.select(F.col("y").alias("label")).union(pairs.select(F.col("p").alias("label"))).distinct()
    support = pairs.groupBy(F.col("y").alias("label")).agg(F.count(F.lit(1)).alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    correct = pairs.where(F.col("y") == F.col("p")).groupBy(F.col("y").alias("label")).agg(
        F.count(F.lit(1)).alias("tp")
    )
    per_class = (
        classes.join(support, "label", "left").join(predicted, "label", "left").join(correct, "label", "left")
        .fillna(0, ["support", "predicted", "tp"])
    )
    prec = _safe_ratio(F.col("tp"), F.col("predicted"))
    rec = _safe_ratio(F.col("tp"), F.col("support"))
    rows = per_class.select("label", prec.alias("precision"), rec.alias("recall"), F.col("support").cast("bigint"))
    rows = rows.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ),
    ).select("label", "precision", "recall", "f1", "support")
    macro = rows.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    weighted = rows.agg(
        F.lit("weighted avg").alias("label"),
        _safe_ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision"),
        _safe_ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall"),
        _safe_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted).where(F.col("support").isNotNull())


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MAE, RMSE and R squared; R squared is NULL for a constant label or no rows."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        F.var_pop(y).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("n")
    return stats.select(
        "mae",
        F.sqrt("mse").alias("rmse"),
        F.when((F.col("n") > 0) & (sst > 0), 1 - F.col("sse") / sst).alias("r2"),
    )
