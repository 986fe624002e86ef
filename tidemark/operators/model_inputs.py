"""Model inputs: feature rows, the seeded train/test split and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio_or_zero

# Churn model inputs, in the order the classifier sees them.
CHURN_INPUTS = (
    "days_since_last_order",
    "is_new_customer",
    "total_orders",
    "avg_order_value",
    "customer_age_days",
    "is_repeat_customer",
    "revenue_per_order",
    "orders_per_day",
    "recency_ratio",
)

# Lifetime-value model inputs.
LTV_INPUTS = (
    "total_orders",
    "avg_order_value",
    "customer_age_days",
    "is_repeat_customer",
    "revenue_per_order",
    "orders_per_day",
)

# Monthly revenue model inputs.
REVENUE_INPUTS = ("month_index", "month_of_year", "prior_month_revenue", "lag2_revenue")


def churn_features(churn: DataFrame, ltv: DataFrame, new_customer_days: int = 180) -> DataFrame:
    """Labelled customers joined to lifetime features, plus derived ratios.

    Lifetime columns default to 0 (``is_repeat_customer`` to false) when the
    customer has no lifetime row. ``is_new_customer`` flags a gap between the
    last two orders longer than ``new_customer_days``.
    """
    l = ltv.select(
        "customer_id", "total_orders", "total_revenue", "avg_order_value", "customer_age_days", "is_repeat_customer"
    )
    joined = churn.select("customer_id", "days_since_last_order", "churn_label").join(l, "customer_id", "left")
    base = joined.select(
        "customer_id",
        "days_since_last_order",
        "churn_label",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("customer_age_days", F.lit(0)).cast("bigint").alias("customer_age_days"),
        F.coalesce("is_repeat_customer", F.lit(False)).alias("is_repeat_customer"),
    )
    age_or_one = F.when(F.col("customer_age_days") == 0, F.lit(1)).otherwise(F.col("customer_age_days"))
    return base.select(
        "*",
        ratio_or_zero("total_revenue", "total_orders").alias("revenue_per_order"),
        ratio_or_zero("total_orders", "customer_age_days").alias("orders_per_day"),
        (F.col("days_since_last_order").cast("double") / age_or_one.cast("double")).alias("recency_ratio"),
        F.when(F.col("days_since_last_order") > new_customer_days, F.lit(1)).otherwise(F.lit(0)).cast("int")
        .alias("is_new_customer"),
    )


def ltv_features(ltv: DataFrame) -> DataFrame:
    """Customers with revenue, plus revenue per order and orders per day."""
    rows = ltv.where(F.col("total_revenue").isNotNull())
    return rows.select(
        "customer_id",
        "total_orders",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "avg_order_value",
        "customer_age_days",
        "is_repeat_customer",
        ratio_or_zero("total_revenue", "total_orders").alias("revenue_per_order"),
        ratio_or_zero("total_orders", "customer_age_days").alias("orders_per_day"),
    )


def forecast_features(monthly: DataFrame) -> DataFrame:
    """Monthly revenue rows with a month index, month of year, difference and two-month lag.

    The index is the 0-based position among months; months with NULL
    revenue are dropped after indexing. The window runs over one row per
    month.
    """
    by_month = Window.orderBy("order_month")
    indexed = monthly.where(F.col("order_month").isNotNull()).select(
        "order_month",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("prior_month_revenue").cast("double").alias("prior_month_revenue"),
        F.col("next_month_revenue").cast("double").alias("next_month_revenue"),
        (F.row_number().over(by_month) - 1).cast("bigint").alias("month_index"),
        F.month("order_month").cast("int").alias("month_of_year"),
        F.coalesce(F.lag(F.col("revenue").cast("double"), 2).over(by_month), F.lit(0.0)).alias("lag2_revenue"),
    )
    return indexed.where(F.col("revenue").isNotNull()).select(
        "order_month",
        "revenue",
        "prior_month_revenue",
        "next_month_revenue",
        "month_index",
        "month_of_year",
        (F.col("revenue") - F.col("prior_month_revenue")).alias("prior_diff"),
        "lag2_revenue",
    )


def split_flag(key, test_size: float = 0.2, seed: int = 42):
    """Column that is true for test rows.

    A row is a test row when the first 8 hex digits of ``md5('<seed>:<key>')``,
    read as a fraction of 2^32, fall below ``test_size``. The assignment
    depends only on the key and the seed - not on partitioning, row order or
    labels - so reruns and re-partitioned inputs split identically.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string") if isinstance(key, str) else key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return bucket < F.lit(test_size)


def train_test_split(df: DataFrame, key: str = "customer_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``key, is_test`` for every input row (seeded, unstratified)."""
    return df.select(key, split_flag(key, test_size, seed).alias("is_test"))


def balanced_class_weights(df: DataFrame, label: str = "churn_label") -> DataFrame:
    """Per-label row weight ``total rows / (labels x rows with the label)``.

    The per-label counts are one tiny aggregate; the totals come from a
    window over those few rows.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    return counts.select(
        F.col(label),
        "rows",
        (total.cast("double") / (classes * F.col("rows")).cast("double")).alias("weight"),
    )


def with_class_weights(df: DataFrame, label: str = "churn_label", weight_col: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight (the weight table has one row per label)."""
    weights = F.broadcast(balanced_class_weights(df, label).select(label, F.col("weight").alias(weight_col)))
    return df.join(weights, label, "left")
