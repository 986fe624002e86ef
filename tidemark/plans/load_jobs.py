"""Loading the raw layer and rebuilding the warehouse from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features, marts, profiling
from tidemark.operators.staging_views import STAGING_QUERIES
from tidemark.plans.warehouse_jobs import publish
from tidemark.session import ensure_checkpoint_dir
from tidemark.sources.csv_exports import load_csv_tables
from tidemark.sources.raw import RAW_TABLES, table_path, validate_schema
from tidemark.sources.warehouse import MARTS, RAW, STAGING, Warehouse


def _count_rows(frames: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """``table_name, layer, row_count`` for named frames, as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count"
        )
        for name, layer, df in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine raw exports with their fixed schemas into the raw layer.

    Every file is validated before anything is written; a file whose
    columns or types differ fails the job with the table's name. Rows are
    loaded as read, repeats included.
    """
    checked = {name: validate_schema(spark.read.parquet(table_path(data_dir, name)), name) for name in RAW_TABLES}
    wh = Warehouse(spark)
    stored = [(name, RAW, wh.publish_table(df, name, RAW, comment=f"Raw export {name}.")) for name, df in checked.items()]
    return _count_rows(stored).select("table_name", "row_count")


def load_csv_exports(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the nine raw exports from ``<csv_dir>/<table>.csv``; one row for each loaded column.

    ``characters`` is the number of characters in a text column.
    """
    stored = load_csv_tables(spark, {name: f"{csv_dir.rstrip('/')}/{name}.csv" for name in RAW_TABLES})
    return profiling.profile_contents(stored)


def publish_views(spark: SparkSession) -> None:
    """Publish the staging results as views over the stored raw tables."""
    for name, query in STAGING_QUERIES.items():
        Warehouse(spark).publish_view(query, name, STAGING)


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw exports and publish the staging views; one row for each view as another session reads it."""
    ingest_raw_tables(spark, data_dir)
    publish_views(spark)
    other = spark.newSession()
    counts = []
    for name in STAGING_QUERIES:
        view = other.table(f"{STAGING}.{name}")
        counts.append((name, len(view.columns), view.count()))
    return spark.createDataFrame(counts, "view_name string, column_count int, row_count bigint")


def refresh_from_raw(spark: SparkSession) -> DataFrame:
    """Rebuild staging views, dimensions, facts, marts and features from the raw layer.

    Staging results are published as views over the raw tables; every mart
    and feature table is written to the marts layer with its descriptions.
    Returns ``table_name, layer, row_count`` per published object.
    """
    Warehouse(spark).ensure_layer(MARTS)
    publish_views(spark)
    staged = {name: spark.table(f"{STAGING}.{name}") for name in STAGING_QUERIES}
    o, it, p, r = staged["stg_orders"], staged["stg_order_items"], staged["stg_order_payments"], staged["stg_order_reviews"]
    c, s, pr, t = staged["stg_customers"], staged["stg_sellers"], staged["stg_products"], staged["stg_category_translation"]
    ensure_checkpoint_dir(spark)
    # Four tables are sums of these rows.
    totals = marts.order_totals(o, it, p).checkpoint()
    builds = {
        "dim_customers": lambda: marts.dim_customers(c),
        "dim_sellers": lambda: marts.dim_sellers(s),
        "dim_products": lambda: marts.dim_products(pr, t),
        "fact_payments": lambda: marts.fact_payments(p, o),
        "fact_reviews": lambda: marts.fact_reviews(r, o),
        "fact_sales": lambda: marts.fact_sales(it, o),
        "revenue_summary": lambda: marts.revenue_summary(o, it, p, totals=totals),
        "revenue_by_category": lambda: marts.revenue_by_category(it, pr, t),
        "revenue_by_state": lambda: marts.revenue_by_state(o, c, it, totals),
        "revenue_by_seller": lambda: marts.revenue_by_seller(it, o, s),
        "product_review_metrics": lambda: marts.product_review_metrics(r, it),
        "customer_ltv": lambda: features.customer_ltv(o, it, p, totals=totals),
        "churn_prediction_dataset": lambda: features.churn_prediction_dataset(o),
        "monthly_revenue_forecast": lambda: features.monthly_revenue_forecast(it, o, totals=totals),
        "order_volume_forecast": lambda: features.order_volume_forecast(o),
    }
    published = [(name, STAGING, df) for name, df in staged.items()]
    published += [(name, MARTS, publish(spark, build(), name)) for name, build in builds.items()]
    return _count_rows(published)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw exports from ``data_dir``, then rebuild everything from the raw layer."""
    ingest_raw_tables(spark, data_dir)
    return refresh_from_raw(spark)
