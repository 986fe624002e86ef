"""Jobs that build staged views, dimensions, facts, marts, feature tables and KPIs.

Each job takes a Spark session and the folder holding the raw exports,
composes operators into one plan, publishes the result where the table
belongs, and returns it. Jobs that store a table return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import basket, complaints, customers, features, forecast, geography, kpis, marts, sales
from tidemark.plans.inputs import Inputs
from tidemark.sources.warehouse import MARTS, Warehouse

# Table descriptions stored in the catalog next to each published table.
TABLE_COMMENTS = {
    "dim_customers": "Distinct staged customer rows.",
    "dim_sellers": "Distinct staged seller rows.",
    "dim_products": "Products with a display category name and physical size.",
    "fact_payments": "Payment rows joined to their orders, all statuses.",
    "fact_reviews": "Review rows joined to their orders, all statuses.",
    "fact_sales": "One row per item of a known order, with the order's customer and times.",
    "revenue_summary": "One-row revenue summary over valid orders.",
    "revenue_by_category": "Item revenue, distinct orders and average order value per category.",
    "revenue_by_state": "Item revenue, distinct orders and average order value per customer state.",
    "revenue_by_seller": "Item revenue, distinct orders and average order value per seller.",
    "product_review_metrics": "Review count, mean score and poor-review share per product.",
    "customer_ltv": "Lifetime value features per customer over valid orders.",
    "churn_prediction_dataset": "Gap between each customer's last two valid orders and a churn label.",
    "monthly_revenue_forecast": "Monthly item revenue with neighbouring months and a naive forecast.",
    "churn_snapshots": "What was known of each customer at each month start, and whether they stayed away for 90 days.",
    "sales_cube": "Revenue, units, orders and customers by month, state and category, with every subtotal.",
    "category_revenue_forecast": "Foreseen revenue per category and month beside the naive forecast.",
    "category_revenue_forecast_errors": "Summed absolute errors of both forecasts over past months.",
    "dim_cities": "One row per city and state, whatever its spelling.",
    "order_volume_forecast": "Monthly distinct valid orders with the prior month and a naive forecast.",
}

# Column descriptions stored as schema metadata of the published tables.
COLUMN_COMMENTS = {
    "order_id": "Order identifier.",
    "customer_id": "Customer identifier as used on the order.",
    "product_id": "Product identifier.",
    "seller_id": "Seller identifier.",
    "order_purchase_at": "Purchase time, zone-less.",
    "updated_at": "Latest of purchase, approval, carrier hand-over and delivery time.",
    "total_item_value": "Price plus freight of the item.",
    "revenue": "Sum of item price plus freight.",
    "order_count": "Distinct orders.",
    "avg_order_value": "Revenue divided by distinct orders.",
    "order_month": "First instant of the purchase month.",
    "churn_label": "1 when the gap between the last two orders exceeds 90 days.",
}


def publish(spark: SparkSession, df: DataFrame, name: str, layer: str = MARTS) -> DataFrame:
    """Replace ``layer.name`` with ``df``, with its descriptions, and return the stored table."""
    comments = {c: COLUMN_COMMENTS[c] for c in df.columns if c in COLUMN_COMMENTS}
    return Warehouse(spark).publish_table(df, name, layer, TABLE_COMMENTS.get(name), comments)


# Staging results: row-preserving views over the raw exports.

def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order snapshot: typed stamps and the last-change time per order."""
    return Inputs(spark, data_dir).orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged items with the exact item value (price plus freight)."""
    return Inputs(spark, data_dir).items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payments with a lower-cased payment type."""
    return Inputs(spark, data_dir).payments


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews: space-trimmed comments and typed stamps."""
    return Inputs(spark, data_dir).reviews


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers with trimmed, lower-cased city and state."""
    return Inputs(spark, data_dir).customers


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sellers with trimmed, lower-cased city and state."""
    return Inputs(spark, data_dir).sellers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products with the length columns renamed."""
    return Inputs(spark, data_dir).products


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged category names with trimmed, lower-cased English names."""
    return Inputs(spark, data_dir).translation


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged zip-prefix coordinates with normalised city and state."""
    return Inputs(spark, data_dir).geolocation


# Dimensions and facts, stored in the marts layer.

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension, stored in the marts layer."""
    return publish(spark, marts.dim_customers(Inputs(spark, data_dir).customers), "dim_customers")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension, stored in the marts layer."""
    return publish(spark, marts.dim_sellers(Inputs(spark, data_dir).sellers), "dim_sellers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension with a display category and physical size."""
    i = Inputs(spark, data_dir)
    return marts.dim_products(i.products, i.translation)


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fact, stored in the marts layer."""
    i = Inputs(spark, data_dir)
    return publish(spark, marts.fact_payments(i.payments, i.orders), "fact_payments")


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review fact, stored in the marts layer."""
    i = Inputs(spark, data_dir)
    return publish(spark, marts.fact_reviews(i.reviews, i.orders), "fact_reviews")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact (one row per item of a known order), stored in the marts layer."""
    i = Inputs(spark, data_dir)
    return publish(spark, marts.fact_sales(i.items, i.orders), "fact_sales")


# Revenue marts.

def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row revenue summary over valid orders."""
    i = Inputs(spark, data_dir)
    return marts.revenue_summary(i.orders, i.items, i.payments)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and average order value per category."""
    i = Inputs(spark, data_dir)
    return marts.revenue_by_category(i.items, i.products, i.translation)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and average order value per customer state."""
    i = Inputs(spark, data_dir)
    return marts.revenue_by_state(i.orders, i.customers, i.items)


def revenue_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and average order value per seller."""
    i = Inputs(spark, data_dir)
    return marts.revenue_by_seller(i.items, i.orders, i.sellers)


def product_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean score and poor-review share per product."""
    i = Inputs(spark, data_dir)
    return marts.product_review_metrics(i.reviews, i.items)


# Feature tables, stored in the marts layer.

def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value features per customer, stored in the marts layer."""
    i = Inputs(spark, data_dir)
    return publish(spark, features.customer_ltv(i.orders, i.items, i.payments), "customer_ltv")


def churn_prediction_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between each customer's last two orders and a churn label, stored."""
    i = Inputs(spark, data_dir)
    return publish(spark, features.churn_prediction_dataset(i.orders), "churn_prediction_dataset")


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly item revenue with neighbours and a naive forecast, stored."""
    i = Inputs(spark, data_dir)
    return publish(spark, features.monthly_revenue_forecast(i.items, i.orders), "monthly_revenue_forecast")


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly valid-order count with the prior month and a naive forecast, stored."""
    i = Inputs(spark, data_dir)
    return publish(spark, features.order_volume_forecast(i.orders), "order_volume_forecast")


# KPIs and business questions.

def payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment revenue, order count and revenue per order."""
    i = Inputs(spark, data_dir)
    return kpis.payment_revenue(i.orders, i.payments)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue, order count and average order value, each payment counted once."""
    i = Inputs(spark, data_dir)
    return kpis.total_revenue(i.orders, i.payments)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchasing customers per month."""
    return kpis.active_customers(Inputs(spark, data_dir).orders)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers with more than one valid order."""
    i = Inputs(spark, data_dir)
    return kpis.repeat_purchase_rate(features.customer_ltv(i.orders, i.items, i.payments))


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows of valid orders per month."""
    i = Inputs(spark, data_dir)
    return kpis.units_sold(i.items, i.orders)


def average_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows of valid orders and their mean score."""
    i = Inputs(spark, data_dir)
    return kpis.average_review_score(i.reviews, i.orders)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers inactive for over 90 days at the reference date."""
    return kpis.churn_rate(Inputs(spark, data_dir).orders)


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per customer state at the reference date."""
    i = Inputs(spark, data_dir)
    return kpis.churn_by_segment(i.orders, i.customers)


def product_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best- and worst-selling products by units."""
    i = Inputs(spark, data_dir)
    return kpis.product_sales_rank(i.items, i.orders, i.products)


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order volume forecast for the month after the last."""
    i = Inputs(spark, data_dir)
    return kpis.next_month_forecast(
        features.monthly_revenue_forecast(i.items, i.orders), features.order_volume_forecast(i.orders)
    )


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred inactive customers with the highest lifetime revenue."""
    i = Inputs(spark, data_dir)
    return kpis.retention_targets(features.customer_ltv(i.orders, i.items, i.payments))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue change split into category contributions."""
    i = Inputs(spark, data_dir)
    return kpis.revenue_change_drivers(i.items, i.orders, i.products)


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month growth per category, ranked within the month."""
    i = Inputs(spark, data_dir)
    return kpis.category_growth(i.items, i.orders, i.products)


def monthly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly row of revenue, customer, product and review KPIs."""
    i = Inputs(spark, data_dir)
    return kpis.monthly_kpi_report(i.orders, i.items, i.payments, i.reviews)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift."""
    i = Inputs(spark, data_dir)
    return basket.bought_together(i.items, i.orders)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unbought products per customer, scored by co-purchase counts."""
    i = Inputs(spark, data_dir)
    return basket.recommend_products(i.items, i.orders)


def customer_ltv_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per person: customer ids of one ``customer_unique_id`` grouped together."""
    i = Inputs(spark, data_dir)
    return features.customer_ltv(i.orders, i.items, i.payments, customers=i.customers)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment rows, value and share per payment type."""
    i = Inputs(spark, data_dir)
    return kpis.payment_type_mix(i.orders, i.payments)


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, answers and mean days to answer per month and score."""
    i = Inputs(spark, data_dir)
    return kpis.review_response_time(i.reviews, i.orders)


def revenue_by_zip_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and customers per customer zip prefix, with median coordinates."""
    i = Inputs(spark, data_dir)
    return geography.revenue_by_zip_region(i.orders, i.customers, i.items, i.geolocation)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-delivery share and mean days late per customer state and purchase month."""
    i = Inputs(spark, data_dir)
    return kpis.delivery_performance(i.orders, i.customers)


def seller_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean score and poor-review share per seller."""
    i = Inputs(spark, data_dir)
    return marts.seller_review_metrics(i.reviews, i.items)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in each later month."""
    i = Inputs(spark, data_dir)
    return customers.cohort_retention(i.orders, i.customers)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on recency, frequency and spending."""
    i = Inputs(spark, data_dir)
    return customers.rfm_segments(i.orders, i.items, i.customers)


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers of each state take to order again."""
    i = Inputs(spark, data_dir)
    return customers.time_to_next_order(i.orders, i.customers)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's customers and estimate rolling spans from the stored sketches."""
    i = Inputs(spark, data_dir)
    days = Warehouse(spark).publish_table(customers.daily_customers(i.orders), "daily_customers", comment="Sketch of each day's customers.")
    return customers.rolling_active_customers(days)


def churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history as known at each month start with the outcome after it, stored."""
    i = Inputs(spark, data_dir)
    return publish(spark, customers.churn_snapshots(i.orders, i.items), "churn_snapshots")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month, customer state and category with every subtotal, stored."""
    i = Inputs(spark, data_dir)
    return publish(spark, sales.sales_cube(i.items, i.orders, i.customers, i.products), "sales_cube")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments do not add up to the value of their items."""
    i = Inputs(spark, data_dir)
    return sales.payment_reconciliation(i.items, i.payments, i.orders)


def shipping_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight and delivery time by distance between seller and customer."""
    i = Inputs(spark, data_dir)
    return geography.shipping_by_distance(i.orders, i.items, i.customers, i.sellers, i.geolocation)


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's coming months and store the forecasts with their back-test errors."""
    i = Inputs(spark, data_dir)
    grid = kpis.month_category_grid(i.items, i.orders, i.products).select("order_month", "category", "revenue")
    stored = publish(spark, forecast.forecast_category_revenue(grid), "category_revenue_forecast")
    publish(spark, forecast.back_test_errors(stored), "category_revenue_forecast_errors")
    return stored


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is bought along with any set of products."""
    i = Inputs(spark, data_dir)
    return basket.basket_rules(i.items, i.orders)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that mark the poor reviews of each product category."""
    i = Inputs(spark, data_dir)
    return complaints.complaint_terms(i.reviews, i.items, i.products)


def dim_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City dimension over customers, sellers and geolocation, stored."""
    i = Inputs(spark, data_dir)
    return publish(spark, geography.city_dimension(i.raw("customers"), i.raw("sellers"), i.raw("geolocation")), "dim_cities")
