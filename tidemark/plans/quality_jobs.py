"""Profiling and data-quality jobs over the raw exports and the derived tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import features, marts, profiling, quality, references, staging
from tidemark.operators.quality import NOT_NULL, UNIQUE
from tidemark.plans.inputs import Inputs
from tidemark.sources.raw import RAW_TABLES
from tidemark.sources.warehouse import MARTS, RAW, Warehouse

# Reference time for the freshness check of the order change feed.
FRESHNESS_AS_OF = dt.datetime(2024, 3, 1)

# Declared not-null and unique columns of the raw exports.
RAW_NOT_NULL = (
    ("shop_orders", "order_id"),
    ("shop_orders", "customer_id"),
    ("customers", "customer_id"),
    ("order_items", "order_item_id"),
    ("products", "product_id"),
    ("order_reviews", "review_id"),
    ("sellers", "seller_id"),
    ("order_payments", "order_id"),
    ("geolocation", "geolocation_zip_code_prefix"),
    ("category_translation", "product_category_name"),
)
RAW_UNIQUE = (
    ("shop_orders", "order_id"),
    ("customers", "customer_id"),
    ("order_items", "order_item_id"),
    ("products", "product_id"),
    ("order_reviews", "review_id"),
    ("sellers", "seller_id"),
)

# Staged name of each raw table.
STAGED_NAME = {
    "shop_orders": "stg_orders",
    "customers": "stg_customers",
    "order_items": "stg_order_items",
    "products": "stg_products",
    "order_reviews": "stg_order_reviews",
    "sellers": "stg_sellers",
    "order_payments": "stg_order_payments",
    "geolocation": "stg_geolocation",
    "category_translation": "stg_category_translation",
}


def declared_checks() -> list[tuple[str, str, str]]:
    """The 55 declared checks as ``(table, column, rule)``."""
    rules: list[tuple[str, str, str]] = []
    for t, c in RAW_UNIQUE:
        rules += [(t, c, NOT_NULL), (t, c, UNIQUE)]
    for t, c in RAW_NOT_NULL:
        if (t, c) not in RAW_UNIQUE:
            rules.append((t, c, NOT_NULL))
    for t, c in RAW_UNIQUE:
        rules += [(STAGED_NAME[t], c, NOT_NULL), (STAGED_NAME[t], c, UNIQUE)]
    for t, c in RAW_NOT_NULL:
        if (t, c) not in RAW_UNIQUE:
            rules.append((STAGED_NAME[t], c, NOT_NULL))
    rules += [
        ("stg_order_items", "order_id", NOT_NULL),
        ("stg_order_reviews", "order_id", NOT_NULL),
        ("stg_category_translation", "product_category_name_english", NOT_NULL),
    ]
    for t, c in (
        ("dim_customers", "customer_id"),
        ("dim_products", "product_id"),
        ("dim_sellers", "seller_id"),
        ("fact_reviews", "review_id"),
        ("fact_sales", "order_item_id"),
    ):
        rules += [(t, c, NOT_NULL), (t, c, UNIQUE)]
    for t, c in (
        ("fact_payments", "order_id"),
        ("fact_sales", "order_id"),
        ("revenue_summary", "total_orders"),
        ("revenue_by_category", "category_name"),
        ("revenue_by_seller", "seller_id"),
        ("product_review_metrics", "product_id"),
        ("customer_ltv", "customer_id"),
        ("churn_prediction_dataset", "customer_id"),
        ("monthly_revenue_forecast", "order_month"),
        ("order_volume_forecast", "order_month"),
    ):
        rules.append((t, c, NOT_NULL))
    return rules


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The nine raw exports, schema-checked, by table name."""
    i = Inputs(spark, data_dir)
    return {name: i.raw(name) for name in RAW_TABLES}


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of every raw table."""
    return profiling.profile_columns(raw_tables(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, names and types of every raw table."""
    return profiling.profile_shape(spark, raw_tables(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five columns with most NULLs per raw table."""
    return profiling.profile_nulls(raw_tables(spark, data_dir))


def profile_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns whose values identify their table's rows."""
    return profiling.profile_candidate_keys(raw_tables(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct counts of every raw column."""
    return profiling.approx_distinct_profile(raw_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the ten declared raw not-null columns."""
    tables = raw_tables(spark, data_dir)
    rules = [(t, c, NOT_NULL) for t, c in RAW_NOT_NULL]
    return quality.run_checks(tables, rules).select("table_name", "column_name", "failures", "passed")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the six declared raw unique columns."""
    tables = raw_tables(spark, data_dir)
    frames = [quality.repeated_values(t, tables[t], c) for t, c in RAW_UNIQUE]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Raw, staged, mart and feature tables named by the declared checks."""
    i = Inputs(spark, data_dir)
    tables = raw_tables(spark, data_dir)
    tables.update({STAGED_NAME[t]: i.staged(STAGED_NAME[t]) for t in RAW_TABLES})
    tables.update(
        {
            "dim_customers": marts.dim_customers(i.customers),
            "dim_products": marts.dim_products(i.products, i.translation),
            "dim_sellers": marts.dim_sellers(i.sellers),
            "fact_reviews": marts.fact_reviews(i.reviews, i.orders),
            "fact_sales": marts.fact_sales(i.items, i.orders),
            "fact_payments": marts.fact_payments(i.payments, i.orders),
            "revenue_summary": marts.revenue_summary(i.orders, i.items, i.payments),
            "revenue_by_category": marts.revenue_by_category(i.items, i.products, i.translation),
            "revenue_by_seller": marts.revenue_by_seller(i.items, i.orders, i.sellers),
            "product_review_metrics": marts.product_review_metrics(i.reviews, i.items),
            "customer_ltv": features.customer_ltv(i.orders, i.items, i.payments),
            "churn_prediction_dataset": features.churn_prediction_dataset(i.orders),
            "monthly_revenue_forecast": features.monthly_revenue_forecast(i.items, i.orders),
            "order_volume_forecast": features.order_volume_forecast(i.orders),
        }
    )
    return tables


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 55 declared checks over raw, staged, mart and feature tables."""
    return quality.run_checks(check_tables(spark, data_dir), declared_checks())


def check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest arrived order change at the reference time."""
    updates = Inputs(spark, data_dir).raw("order_updates")
    return quality.source_freshness(updates, "received_at", FRESHNESS_AS_OF, "order_updates")


# Tables the training run reads, in the order they are verified.
MODEL_INPUT_TABLES = (
    "customer_ltv",
    "churn_prediction_dataset",
    "monthly_revenue_forecast",
    "order_volume_forecast",
    "revenue_by_category",
    "revenue_by_state",
    "revenue_by_seller",
    "product_review_metrics",
)


def verify_source_tables(spark: SparkSession, data_dir: str, sample: int = 5) -> DataFrame:
    """Count rows of each model input table and take a few sample rows.

    A table that cannot be built or read is reported with ``readable`` false
    and never stops the others.
    """
    i = Inputs(spark, data_dir)
    builders = {
        "customer_ltv": lambda: features.customer_ltv(i.orders, i.items, i.payments),
        "churn_prediction_dataset": lambda: features.churn_prediction_dataset(i.orders),
        "monthly_revenue_forecast": lambda: features.monthly_revenue_forecast(i.items, i.orders),
        "order_volume_forecast": lambda: features.order_volume_forecast(i.orders),
        "revenue_by_category": lambda: marts.revenue_by_category(i.items, i.products, i.translation),
        "revenue_by_state": lambda: marts.revenue_by_state(i.orders, i.customers, i.items),
        "revenue_by_seller": lambda: marts.revenue_by_seller(i.items, i.orders, i.sellers),
        "product_review_metrics": lambda: marts.product_review_metrics(i.reviews, i.items),
    }
    return quality.verify_tables(spark, {name: builders[name] for name in MODEL_INPUT_TABLES}, sample)


# Mart and feature tables the declared checks read from the marts layer.
CHECKED_MARTS = (
    "dim_customers", "dim_products", "dim_sellers", "fact_reviews", "fact_sales", "fact_payments",
    "revenue_summary", "revenue_by_category", "revenue_by_seller", "product_review_metrics",
    "customer_ltv", "churn_prediction_dataset", "monthly_revenue_forecast", "order_volume_forecast",
)


def stored_check_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The checked tables as stored by the last load and refresh (nothing is recomputed but staging)."""
    wh = Warehouse(spark)
    tables = {name: wh.read(name, RAW) for name in RAW_TABLES}
    for stg_name, (raw_name, stage) in staging.STAGERS.items():
        tables[stg_name] = stage(tables[raw_name])
    tables.update({name: wh.read(name, MARTS) for name in CHECKED_MARTS})
    return tables


def run_stored_checks(spark: SparkSession) -> DataFrame:
    """The 55 declared checks over the stored raw and marts layers (run after a refresh)."""
    return quality.run_checks(stored_check_tables(spark), declared_checks())


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw table that refer to something its defining table does not hold."""
    i = Inputs(spark, data_dir)
    return references.check_references({name: i.raw(name) for name in RAW_TABLES})
