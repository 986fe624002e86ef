"""Sales by month, state and category with all subtotals, and orders paid wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import MONEY_TYPE, money_sum, month_start, valid_order


def payment_reconciliation(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of any status whose payments differ from the value of their items.

    Items and payments are stacked and summed per order, so neither side
    multiplies the other. ``difference`` is negative where too little was paid.
    """
    nothing = F.lit(0).cast(MONEY_TYPE)
    amounts = items.select("order_id", F.col("total_item_value").alias("item"), nothing.alias("paid")).union(
        payments.select("order_id", nothing, "payment_value")
    )
    totals = amounts.groupBy("order_id").agg(
        F.coalesce(money_sum("item"), nothing).alias("items_total"), F.coalesce(money_sum("paid"), nothing).alias("paid_total")
    )
    known = orders.select("order_id", "order_status", F.lit(True).alias("known"))
    return totals.where("items_total <> paid_total").join(known, "order_id", "left").select(
        "order_id",
        F.coalesce("known", F.lit(False)).alias("is_known"),
        "order_status",
        "items_total",
        "paid_total",
        (F.col("paid_total") - F.col("items_total")).cast(MONEY_TYPE).alias("difference"),
    )


def sales_cube(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units, orders and customers by month, customer state and category, with every subtotal.

    NULL marks a column that is totalled over. Distinct orders and customers
    become plain sums: a row is marked where it is the first of its order, its
    customer, or its customer within a month or category. So only the small
    table of month, state and category is expanded into subtotals.
    """
    unknown = F.lit("unknown")
    valid = orders.where(valid_order()).select("order_id", "customer_id", month_start("order_purchase_at").alias("order_month"))
    sold = (
        items.select("order_id", "product_id", "total_item_value")
        .join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left")
        .join(valid, "order_id")
        .groupBy("order_id", "customer_id", "order_month", F.coalesce("category", unknown).alias("category"))
        .agg(F.sum("total_item_value").alias("revenue"), F.count(F.lit(1)).alias("units"))
    )

    def first_of(*keys: str):
        rest = [c for c in ("order_month", "category") if c not in keys]
        return (F.row_number().over(Window.partitionBy(*keys).orderBy(*rest)) == 1).cast("int")

    per_customer = (
        sold.withColumn("first_of_order", first_of("order_id"))
        .groupBy("customer_id", "order_month", "category")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("first_of_order").alias("whole_orders"),
        )
        .withColumns({
            "in_all": first_of("customer_id"),
            "in_month": first_of("customer_id", "order_month"),
            "in_category": first_of("customer_id", "category"),
        })
    )
    sums = ("revenue", "units", "orders", "whole_orders", "in_all", "in_month", "in_category", "in_cell")
    cells = (
        per_customer.withColumn("in_cell", F.lit(1))
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .groupBy("order_month", F.coalesce("customer_state", unknown).alias("customer_state"), "category")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    cube = cells.cube("order_month", "customer_state", "category").agg(*[F.sum(c).alias(c) for c in sums])
    all_months, all_categories = F.col("order_month").isNull(), F.col("category").isNull()
    customers_in = (
        F.when(all_months & all_categories, F.col("in_all"))
        .when(all_categories, F.col("in_month"))
        .when(all_months, F.col("in_category"))
        .otherwise(F.col("in_cell"))
    )
    return cube.where("units > 0").select(
        "order_month",
        "customer_state",
        "category",
        F.col("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
        F.when(all_categories, F.col("whole_orders")).otherwise(F.col("orders")).cast("bigint").alias("orders"),
        customers_in.cast("bigint").alias("customers"),
    )
