"""Feature tables over valid orders: lifetime value, churn gap, monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MONEY_TYPE, day_diff, money_sum, month_start, valid_order
from tidemark.operators.marts import order_totals


def by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with ``customer_id`` replaced by the person (``customer_unique_id``) owning it.

    One person can own several customer ids; orders of ids missing from
    ``customers`` keep their own id.
    """
    owners = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    joined = orders.join(owners, "customer_id", "left")
    return joined.withColumn("customer_id", F.coalesce("customer_unique_id", "customer_id")).select(*orders.columns)


def customer_ltv(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    fan_out: bool = True,
    customers: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Per-customer lifetime value features over valid orders.

    Per order, item value is multiplied by the order's payment rows and
    payment value by its item rows (``fan_out``), as a join of items to
    payments would; ``fan_out=False`` counts each once. Orders without
    items have NULL value and are skipped by the averages. With
    ``customers``, rows are per person (``customer_unique_id``) instead of
    per customer id. ``totals`` are the stored ``order_totals`` of the orders,
    items and payments, if at hand.
    """
    if totals is None:
        totals = order_totals(orders if customers is None else by_person(orders, customers), items, payments)
    elif customers is not None:
        totals = by_person(totals, customers)
    if fan_out:
        item_fan = F.greatest(F.coalesce("payment_rows", F.lit(0)), F.lit(1))
        pay_fan = F.greatest(F.coalesce("item_rows", F.lit(0)), F.lit(1))
    else:
        item_fan = pay_fan = F.lit(1)
    per_order = totals.select(
        "order_id",
        "customer_id",
        "order_purchase_at",
        "updated_at",
        (F.col("items_value") * item_fan).alias("order_value"),
        (F.col("payments_value") * pay_fan).alias("payment_value"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.min("order_purchase_at").alias("first_order_at"),
        F.max("order_purchase_at").alias("last_order_at"),
        F.countDistinct("order_id").alias("total_orders"),
        money_sum("order_value").alias("total_revenue"),
        money_sum("payment_value").alias("total_payment_value"),
        # Exact decimal sum over the count, so the mean does not depend on summation order.
        F.try_divide(F.sum("order_value").cast("double"), F.count("order_value").cast("double")).alias("avg_order_value"),
        F.max("updated_at").alias("last_activity_at"),
    )
    return per_customer.select(
        "customer_id",
        "first_order_at",
        "last_order_at",
        "total_orders",
        "total_revenue",
        "total_payment_value",
        "avg_order_value",
        day_diff("last_order_at", "first_order_at").alias("customer_age_days"),
        (F.col("total_orders") > 1).alias("is_repeat_customer"),
        F.when(
            F.col("total_revenue") > 0,
            F.col("total_revenue").cast("double") / F.col("total_orders").cast("double"),
        )
        .otherwise(F.lit(0.0))
        .alias("avg_revenue_per_order"),
        "last_activity_at",
    )


def churn_prediction_dataset(orders: DataFrame, gap_days: int = 90, customers: DataFrame | None = None) -> DataFrame:
    """Gap in days between each customer's last two valid orders, and a churn label.

    The label is 1 when the gap exceeds ``gap_days`` (0 for a single order).
    With ``customers``, rows are per person (``customer_unique_id``).
    Only the newest two orders per customer are kept; Spark evaluates the
    ``row_number() <= 2`` filter as a partial top-2 on each input partition
    before the shuffle, so a customer with a huge order history sends at
    most two rows per partition to the final task.
    """
    if customers is not None:
        orders = by_person(orders, customers)
    newest_first = Window.partitionBy("customer_id").orderBy(F.col("order_purchase_at").desc())
    top2 = (
        orders.where(valid_order())
        .select("customer_id", "order_purchase_at")
        .withColumn("rn", F.row_number().over(newest_first))
        .where(F.col("rn") <= 2)
    )
    pairs = top2.groupBy("customer_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("order_purchase_at"))).alias("last_order_at"),
        F.max(F.when(F.col("rn") == 2, F.col("order_purchase_at"))).alias("second_last_order_at"),
    )
    gap = day_diff("last_order_at", "second_last_order_at")
    return pairs.select(
        "customer_id",
        "last_order_at",
        "second_last_order_at",
        gap.alias("days_since_last_order"),
        F.when(gap > gap_days, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("churn_label"),
    )


def monthly_item_revenue(items: DataFrame, orders: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """``order_month, revenue`` - item value of valid orders per purchase month.

    Items are summed per order before meeting the orders, so the join sees
    one row per order and the month aggregation is partial on every task.
    ``totals`` are the stored ``order_totals``, if at hand.
    """
    month = month_start("order_purchase_at").alias("order_month")
    if totals is None:
        valid = orders.where(valid_order()).select("order_id", month)
        per_order = items.groupBy("order_id").agg(F.sum("total_item_value").alias("value"))
        sold = valid.join(per_order, "order_id")
    else:
        sold = totals.where("item_rows is not null").select(month, F.col("items_value").alias("value"))
    return sold.groupBy("order_month").agg(money_sum("value").alias("revenue"))


def monthly_revenue_forecast(
    items: DataFrame, orders: DataFrame, growth: float = 1.02, totals: DataFrame | None = None
) -> DataFrame:
    """Monthly revenue with the neighbouring months' revenue and a naive forecast.

    Neighbours go by row order, so months without revenue are skipped. The
    forecast is the month's own revenue grown by ``growth`` unless the prior
    row is missing or zero. The window runs over one row per month.
    """
    monthly = monthly_item_revenue(items, orders, totals)
    by_month = Window.orderBy("order_month")
    prior = F.lag("revenue").over(by_month)
    nxt = F.lead("revenue").over(by_month)
    with_neighbours = monthly.select(
        "order_month",
        "revenue",
        prior.alias("prior_raw"),
        F.coalesce(prior, F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("prior_month_revenue"),
        F.coalesce(nxt, F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("next_month_revenue"),
    )
    forecast = (
        F.when(F.col("prior_raw").isNull() | (F.col("prior_raw") == 0), F.col("revenue").cast("double"))
        .otherwise(F.col("revenue").cast("double") * F.lit(growth))
    )
    return with_neighbours.select(
        "order_month", "revenue", "prior_month_revenue", "next_month_revenue", forecast.alias("forecast_revenue")
    )


def order_volume_forecast(orders: DataFrame, growth: float = 1.02) -> DataFrame:
    """Monthly distinct valid orders, the previous row's count and a naive forecast."""
    monthly = (
        orders.where(valid_order())
        .groupBy(month_start("order_purchase_at").alias("order_month"))
        .agg(F.countDistinct("order_id").alias("order_volume"))
    )
    prior = F.lag("order_volume").over(Window.orderBy("order_month"))
    return monthly.select(
        "order_month",
        "order_volume",
        prior.alias("prior_month_volume"),
        F.when(prior.isNull(), F.col("order_volume").cast("double"))
        .otherwise(F.col("order_volume").cast("double") * F.lit(growth))
        .alias("forecast_volume"),
    )
