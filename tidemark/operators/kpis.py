"""Documented KPIs and business questions.

All KPIs use valid orders and calendar months of the purchase time. Each is
a short chain of aggregations; where several KPIs share a month, they are
computed from one per-order frame so the big tables are scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MONEY_TYPE, day_diff, money_sum, month_start, ntz_lit, valid_order
from tidemark.operators.marts import items_per_order, payments_per_order

# Reference date for the churn and retention questions.
DEFAULT_AS_OF = dt.datetime(2024, 1, 1)


def _valid_months(orders: DataFrame) -> DataFrame:
    return orders.where(valid_order()).select(
        "order_id", "customer_id", month_start("order_purchase_at").alias("order_month")
    )


def _ratio(num, den):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def payment_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly revenue as the sum of payments of valid orders, with order count."""
    paid = payments_per_order(payments).select("order_id", "payments_value")
    monthly = (
        _valid_months(orders)
        .join(paid, "order_id", "left")
        .groupBy("order_month")
        .agg(
            F.coalesce(money_sum("payments_value"), F.lit(0).cast(MONEY_TYPE)).alias("revenue"),
            F.countDistinct("order_id").alias("order_count"),
        )
    )
    return monthly.select("order_month", "revenue", "order_count", _ratio("revenue", "order_count").alias("revenue_per_order"))


def total_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """All-time payments of valid orders, their number, and revenue per order: one row."""
    paid = payments_per_order(payments).select("order_id", "payments_value")
    totals = orders.where(valid_order()).select("order_id").join(paid, "order_id", "left").agg(
        F.coalesce(money_sum("payments_value"), F.lit(0).cast(MONEY_TYPE)).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return totals.select("total_revenue", "order_count", _ratio("total_revenue", "order_count").alias("average_order_value"))


def active_customers(orders: DataFrame) -> DataFrame:
    """Distinct purchasing customers per month."""
    return _valid_months(orders).groupBy("order_month").agg(F.countDistinct("customer_id").alias("active_customers"))


def repeat_purchase_rate(ltv: DataFrame) -> DataFrame:
    """Share of customers (rows of the lifetime-value table) with more than one order."""
    counts = ltv.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_repeat_customer")).alias("repeat_customers"),
    )
    return counts.select("customers", "repeat_customers", _ratio("repeat_customers", "customers").alias("repeat_purchase_rate"))


def units_sold(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows of valid orders per purchase month."""
    per_order = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("units"))
    return (
        _valid_months(orders)
        .join(per_order, "order_id")
        .groupBy("order_month")
        .agg(F.sum("units").cast("bigint").alias("units_sold"))
    )


def average_review_score(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review rows of valid orders and their mean score (one row)."""
    valid_reviews = reviews.join(orders.where(valid_order()).select("order_id"), "order_id", "left_semi")
    return valid_reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("review_score").cast("double")).alias("average_review_score"),
    )


def _last_purchase(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (
        orders.where(valid_order() & (F.col("order_purchase_at") <= ntz_lit(as_of)))
        .groupBy("customer_id")
        .agg(F.max("order_purchase_at").alias("last_order_at"))
    )


def _inactive(as_of: dt.datetime, inactive_days: int):
    return day_diff(ntz_lit(as_of), F.col("last_order_at")) > inactive_days


def churn_rate(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, inactive_days: int = 90) -> DataFrame:
    """Share of customers whose last valid order is over ``inactive_days`` before ``as_of``."""
    counts = _last_purchase(orders, as_of).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(_inactive(as_of, inactive_days)).alias("inactive_customers"),
    )
    return counts.select("customers", "inactive_customers", _ratio("inactive_customers", "customers").alias("churn_rate"))


def churn_by_segment(
    orders: DataFrame,
    customers: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    inactive_days: int = 90,
    by: str = "customer_state",
) -> DataFrame:
    """Churn rate per customer segment; unknown customers form the NULL segment.

    Each customer is first reduced to one row (last purchase), so the lookup
    of the segment joins one row per customer.
    """
    last = _last_purchase(orders, as_of)
    segmented = last.join(customers.select("customer_id", by), "customer_id", "left")
    counts = segmented.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(_inactive(as_of, inactive_days)).alias("inactive_customers"),
    )
    return counts.select(by, "customers", "inactive_customers", _ratio("inactive_customers", "customers").alias("churn_rate"))


def product_sales_rank(items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best- and worst-selling products by units; unsold products count 0.

    Each end is a global top-k (``orderBy().limit()``), which Spark runs as a
    per-partition top-k followed by one small merge.
    """
    valid_items = items.join(orders.where(valid_order()).select("order_id"), "order_id", "left_semi")
    sold = valid_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    units = products.select("product_id").join(sold, "product_id", "left").select(
        "product_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")
    )

    def top(direction: str, order):
        picked = units.orderBy(order, F.col("product_id").asc()).limit(k)
        rank = F.row_number().over(Window.orderBy(order, F.col("product_id").asc()))
        return picked.select(F.lit(direction).alias("direction"), rank.cast("int").alias("rank"), "product_id", "units")

    return top("best", F.col("units").desc()).unionByName(top("worst", F.col("units").asc()))


def next_month_forecast(monthly: DataFrame, volume: DataFrame, growth: float = 1.02) -> DataFrame:
    """Revenue and order volume of the month after the last month with revenue."""
    last = monthly.agg(
        F.max("order_month").alias("last_month"),
        F.max_by("revenue", "order_month").alias("last_revenue"),
    ).where(F.col("last_month").isNotNull())
    joined = last.join(
        volume.select(F.col("order_month").alias("last_month"), "order_volume"), "last_month", "left"
    )
    return joined.select(
        F.add_months("last_month", 1).cast("timestamp_ntz").alias("forecast_month"),
        (F.col("last_revenue").cast("double") * F.lit(growth)).alias("revenue_forecast"),
        (F.col("order_volume").cast("double") * F.lit(growth)).alias("volume_forecast"),
    )


def retention_targets(
    ltv: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, inactive_days: int = 90, k: int = 100
) -> DataFrame:
    """The ``k`` inactive customers with the highest lifetime revenue."""
    days = day_diff(ntz_lit(as_of), F.col("last_order_at"))
    inactive = ltv.where(F.col("total_revenue").isNotNull()).select(
        "customer_id", "total_revenue", "last_order_at", days.alias("days_inactive")
    ).where(F.col("days_inactive") > inactive_days)
    order = [F.col("total_revenue").desc(), F.col("customer_id").asc()]
    picked = inactive.orderBy(*order).limit(k)
    return picked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "total_revenue",
        "last_order_at",
        "days_inactive",
    )


def month_category_grid(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Zero-filled ``order_month, category, revenue, prior_revenue`` for every month and category.

    Items of valid orders are summed per (month, product) before the product
    lookup, so the category join sees the much smaller aggregate. The grid
    spans every calendar month from the first to the last month with
    revenue. The two bounds are a scalar subquery that reads only months; a
    category holds one sum for each month, so its series fits in a map.
    """
    per_month_product = (
        items.select("order_id", "product_id", "total_item_value")
        .join(_valid_months(orders).select("order_id", "order_month"), "order_id")
        .groupBy("order_month", "product_id")
        .agg(F.sum("total_item_value").alias("value"))
    )
    cells = (
        per_month_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
        .groupBy("order_month", F.coalesce("product_category_name", F.lit("unknown")).alias("category"))
        .agg(money_sum("value").alias("revenue"))
    )
    first, last = (cells.agg(edge("order_month")).scalar() for edge in (F.min, F.max))
    span = F.sequence(first.cast("date"), last.cast("date"), F.expr("interval 1 month")).cast("array<timestamp_ntz>")
    dated = F.when(F.col("order_month").isNotNull(), F.struct("order_month", "revenue"))
    series = cells.groupBy("category").agg(F.map_from_entries(F.collect_list(dated)).alias("by_month"))
    filled = series.select("category", "by_month", F.explode(span).alias("order_month")).select(
        "order_month",
        "category",
        F.coalesce(F.try_element_at("by_month", F.col("order_month")), F.lit(0).cast(MONEY_TYPE)).alias("revenue"),
    )
    prior = F.lag("revenue").over(Window.partitionBy("category").orderBy("order_month"))
    return filled.select("order_month", "category", "revenue", prior.alias("prior_revenue")).where(
        F.col("order_month") > first
    )


def revenue_change_drivers(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each month's revenue change split into category contributions summing to the total."""
    grid = month_category_grid(items, orders, products)
    change = (F.col("revenue") - F.col("prior_revenue")).cast(MONEY_TYPE)
    with_change = grid.select("order_month", "category", "revenue", "prior_revenue", change.alias("change"))
    month_total = F.sum("change").over(Window.partitionBy("order_month")).cast(MONEY_TYPE)
    return with_change.select(
        "order_month", "category", "revenue", "prior_revenue", "change", month_total.alias("month_change")
    )


def category_growth(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Month-on-month growth per category, ranked within the month (NULL growth last)."""
    grid = month_category_grid(items, orders, products)
    growth = F.when(
        F.col("prior_revenue") != 0,
        (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"),
    )
    rated = grid.select("order_month", "category", "revenue", "prior_revenue", growth.alias("growth_rate"))
    rank = F.row_number().over(
        Window.partitionBy("order_month").orderBy(
            F.round("growth_rate", 6).desc_nulls_last(), F.col("category").asc()
        )
    )
    return rated.select("order_month", "category", "revenue", "prior_revenue", "growth_rate", rank.cast("int").alias("rank"))


def monthly_kpi_report(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per month with payment revenue, orders, customers, units, item revenue and review score.

    Items, payments and reviews are each reduced to one row per order and
    joined to the valid orders once; every KPI is then one aggregate of that
    per-order frame.
    """
    review_o = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scored")
    )
    per_order = (
        _valid_months(orders)
        .join(payments_per_order(payments).select("order_id", "payments_value"), "order_id", "left")
        .join(items_per_order(items).select("order_id", "items_value", "item_rows"), "order_id", "left")
        .join(review_o, "order_id", "left")
    )
    monthly = per_order.groupBy("order_month").agg(
        F.coalesce(money_sum("payments_value"), F.lit(0).cast(MONEY_TYPE)).alias("payment_revenue"),
        F.countDistinct("order_id").alias("order_count"),
        F.countDistinct("customer_id").alias("active_customers"),
        F.coalesce(F.sum("item_rows"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(money_sum("items_value"), F.lit(0).cast(MONEY_TYPE)).alias("item_revenue"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("scored").cast("double")).alias("avg_review_score"),
    )
    return monthly.select(
        "order_month",
        "payment_revenue",
        "order_count",
        _ratio("payment_revenue", "order_count").alias("revenue_per_order"),
        "active_customers",
        "units_sold",
        "item_revenue",
        "avg_review_score",
    )


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly payment rows, value and value share per staged payment type, over valid orders.

    Types are compared as staged (lower-cased, not trimmed), so ``'boleto '``
    and ``'boleto'`` stay apart. The share is the type's value over the
    month's value, NULL when the month's value is 0.
    """
    months = _valid_months(orders).select("order_id", "order_month")
    per_type = (
        payments.select("order_id", "payment_type", "payment_value")
        .join(months, "order_id")
        .groupBy("order_month", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), money_sum("payment_value").alias("payment_value"))
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("order_month"))
    share = F.when(month_total != 0, F.col("payment_value").cast("double") / month_total.cast("double"))
    return per_type.select("order_month", "payment_type", "payments", "payment_value", share.alias("value_share"))


def review_response_time(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per review month and score: reviews, answered reviews and mean days to answer.

    Reviews of valid orders only; the month is the calendar month of the
    review's creation, and days count calendar midnights from creation to
    answer. The mean is an exact integer sum over the count.
    """
    valid = orders.where(valid_order()).select("order_id")
    scoped = reviews.join(valid, "order_id", "left_semi")
    days = day_diff("review_answered_at", "review_created_at")
    grouped = scoped.groupBy(month_start("review_created_at").alias("review_month"), "review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answered_at").alias("answered"),
        F.sum(days).alias("days"),
        F.count(days).alias("timed"),
    )
    return grouped.select(
        "review_month",
        "review_score",
        "reviews",
        "answered",
        F.try_divide(F.col("days").cast("double"), F.col("timed").cast("double")).alias("avg_response_days"),
    )


def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Late deliveries per customer state and purchase month, over delivered valid orders.

    An order is late when it was delivered on a later calendar day than
    its estimate. Orders are counted per customer and month before the
    state lookup, so one customer with many orders never skews the join;
    unknown customers form the NULL state.
    """
    late_days = day_diff("delivered_customer_at", "estimated_delivery_at")
    delivered = orders.where(valid_order() & F.col("delivered_customer_at").isNotNull()).select(
        "customer_id", month_start("order_purchase_at").alias("order_month"), late_days.alias("late_days")
    )
    per_customer = delivered.groupBy("customer_id", "order_month").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("late_days") > 0).alias("late"),
        F.sum(F.when(F.col("late_days") > 0, F.col("late_days"))).alias("late_days"),
    )
    located = per_customer.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    grouped = located.groupBy("customer_state", "order_month").agg(
        F.sum("delivered").cast("bigint").alias("delivered_orders"),
        F.sum("late").cast("bigint").alias("late_orders"),
        F.sum("late_days").alias("late_days"),
    )
    return grouped.select(
        "customer_state",
        "order_month",
        "delivered_orders",
        "late_orders",
        _ratio("late_orders", "delivered_orders").alias("late_share"),
        _ratio("late_days", "late_orders").alias("avg_days_late"),
    )
