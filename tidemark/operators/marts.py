"""Dimensions, facts and revenue marts over staged tables.

Inputs are staged DataFrames (see ``tidemark.operators.staging``). Facts keep
cancelled orders; the revenue marts use valid orders only, except revenue
by category and product review metrics, which cover all orders.

Where an order joins to several item rows and several payment rows, the
joined rows are never materialised: items and payments are first reduced
to one row per order (sum and row count), and the fan-out the marts
reproduce is applied as a multiplier. The result is exact and the work is
linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import money_sum, valid_order
from tidemark.functions.joins import broadcast_if_small


def dim_customers(customers: DataFrame) -> DataFrame:
    """Distinct staged customer rows over all five columns."""
    return customers.distinct()


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct staged seller rows over all four columns."""
    return sellers.distinct()


def dim_products(products: DataFrame, translation: DataFrame, translate: bool = False) -> DataFrame:
    """Products with a display category name and physical size.

    By default the product's category slug is matched against the staged
    *English* name, so slugs normally stay untranslated and published
    figures keep their established category labels; ``translate=True``
    matches on the slug itself. The name is the matched English one, else
    the slug, else ``'unknown'``.
    """
    t = broadcast_if_small(translation.select(
        F.col("product_category_name").alias("t_slug"),
        F.col("product_category_name_english").alias("t_english"),
    ))
    match_on = "t_slug" if translate else "t_english"
    joined = products.join(t, products["product_category_name"] == t[match_on], "left")
    return joined.select(
        "product_id",
        F.coalesce("t_english", "product_category_name", F.lit("unknown")).alias("category_name"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments joined to their orders; payments of unknown orders are dropped."""
    o = orders.select("order_id", "customer_id", "order_purchase_at")
    return payments.join(o, "order_id").select(
        "order_id",
        "customer_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "order_purchase_at",
    )


def fact_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews joined to their orders; repeated review rows stay repeated."""
    o = orders.select("order_id", "customer_id")
    return reviews.join(o, "order_id").select(
        "review_id",
        "order_id",
        "customer_id",
        "review_score",
        "review_created_at",
        "review_answered_at",
    )


FACT_SALES_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_purchase_at",
    "delivered_customer_at",
    "updated_at",
    "price",
    "freight_value",
    "total_item_value",
)


def fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per item of a known order, with the order's customer and times."""
    o = orders.select("order_id", "customer_id", "order_purchase_at", "delivered_customer_at", "updated_at")
    return items.join(o, "order_id").select(*FACT_SALES_COLUMNS)


def items_per_order(items: DataFrame) -> DataFrame:
    """``order_id, items_value, item_rows, valued_items`` - one row per order with items."""
    return items.groupBy("order_id").agg(
        F.sum("total_item_value").alias("items_value"),
        F.count(F.lit(1)).alias("item_rows"),
        F.count("total_item_value").alias("valued_items"),
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """``order_id, payments_value, payment_rows`` - one row per order with payments."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payments_value"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def order_totals(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per valid order: its customer and times, and the sums and row counts of its items and payments.

    Several marts need these rows. A job that builds more than one of them can
    store the result and give it to each as ``totals``.
    """
    return (
        orders.where(valid_order())
        .select("order_id", "customer_id", "order_purchase_at", "updated_at")
        .join(items_per_order(items), "order_id", "left")
        .join(payments_per_order(payments), "order_id", "left")
    )


def _fan(rows: str, fan_out: bool):
    return F.greatest(F.coalesce(F.col(rows), F.lit(0)), F.lit(1)) if fan_out else F.lit(1)


def revenue_summary(
    orders: DataFrame, items: DataFrame, payments: DataFrame, fan_out: bool = True, totals: DataFrame | None = None
) -> DataFrame:
    """One row: distinct valid orders, revenue, average item value and active customers.

    With ``fan_out`` (the default) each item counts once per payment row of
    its order, reproducing a join of items to payments; ``fan_out=False``
    counts each item once. ``totals`` are the stored ``order_totals`` of the
    three tables, if at hand.
    """
    if totals is None:
        totals = order_totals(orders, items, payments)
    joined = totals.withColumn("fan", _fan("payment_rows", fan_out))
    value = F.col("items_value") * F.col("fan")
    return joined.agg(
        F.countDistinct("order_id").alias("total_orders"),
        money_sum(value).alias("total_revenue"),
        F.try_divide(F.sum(value).cast("double"), F.sum(F.col("valued_items") * F.col("fan")).cast("double"))
        .alias("average_order_value"),
        F.countDistinct("customer_id").alias("active_customers"),
    )


def revenue_by_category(
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    orders: DataFrame | None = None,
    fill_unknown: bool = False,
) -> DataFrame:
    """Revenue, distinct orders and average order value per original category.

    All orders count unless ``orders`` is given, in which case only items of
    its valid orders do. Groups are the original category slugs (NULL is one
    group); the English name is attached after aggregating, NULL when the
    slug has no translation (``fill_unknown=True`` names those ``'unknown'``).
    """
    if orders is not None:
        items = items.join(orders.where(valid_order()).select("order_id"), "order_id", "left_semi")
    by_slug = (
        items.select("order_id", "product_id", "total_item_value")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(money_sum("total_item_value").alias("revenue"), F.countDistinct("order_id").alias("order_count"))
    )
    t = broadcast_if_small(translation.select("product_category_name", "product_category_name_english"))
    named = by_slug.join(t, by_slug["product_category_name"] == t["product_category_name"], "left")
    name = F.col("product_category_name_english")
    if fill_unknown:
        name = F.coalesce(name, F.lit("unknown"))
    return named.select(
        name.alias("category_name"),
        "revenue",
        "order_count",
        F.try_divide(F.col("revenue").cast("double"), F.col("order_count").cast("double")).alias("avg_order_value"),
    )


def revenue_by_state(
    orders: DataFrame, customers: DataFrame, items: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Revenue, distinct orders and average order value per customer state.

    Valid orders are reduced to one row per customer before the customer
    lookup, so a customer holding a large share of orders never skews the
    join; orders without items still count, and unknown customers form the
    NULL state. ``totals`` are the stored ``order_totals``, if at hand.
    """
    if totals is None:
        valid = orders.where(valid_order()).select("order_id", "customer_id")
        totals = valid.join(items_per_order(items).select("order_id", "items_value"), "order_id", "left")
    per_customer = totals.groupBy("customer_id").agg(
        F.sum("items_value").alias("revenue"), F.countDistinct("order_id").alias("orders")
    )
    states = per_customer.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return (
        states.groupBy("customer_state")
        .agg(money_sum("revenue").alias("revenue"), F.sum("orders").cast("bigint").alias("order_count"))
        .select(
            "customer_state",
            "revenue",
            "order_count",
            F.try_divide(F.col("revenue").cast("double"), F.col("order_count").cast("double")).alias("avg_order_value"),
        )
    )


def revenue_by_seller(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue, distinct orders and average order value per seller of valid orders.

    Aggregates before attaching the seller's location, so the lookup joins
    one row per seller however many items a seller holds.
    """
    valid_items = items.join(orders.where(valid_order()).select("order_id"), "order_id", "left_semi")
    per_seller = valid_items.groupBy("seller_id").agg(
        money_sum("total_item_value").alias("revenue"), F.countDistinct("order_id").alias("order_count")
    )
    return per_seller.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left").select(
        "seller_id",
        "seller_city",
        "seller_state",
        "revenue",
        "order_count",
        F.try_divide(F.col("revenue").cast("double"), F.col("order_count").cast("double")).alias("avg_order_value"),
    )


def product_review_metrics(reviews: DataFrame, items: DataFrame, fan_out: bool = True) -> DataFrame:
    """Review count, mean score, poor-review count and share per product.

    Every review is paired with every item row of its order (``fan_out``),
    so a review counts once per unit bought; ``fan_out=False`` pairs it once
    per distinct product of the order. Reviews and items are both reduced
    per order first and the pairs are weighted, never enumerated.
    """
    units = items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("units"))
    if not fan_out:
        units = units.withColumn("units", F.lit(1).cast("bigint"))
    per_order = reviews.groupBy("order_id").agg(
        F.count("review_id").alias("with_id"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.count_if(F.col("review_score") <= 2).alias("negative"),
    )
    pairs = units.join(per_order, "order_id")
    per_product = pairs.groupBy("product_id").agg(
        F.sum(F.col("units") * F.col("with_id")).alias("review_count"),
        F.sum(F.col("units") * F.col("score_sum")).alias("score_sum"),
        F.sum(F.col("units") * F.col("scored")).alias("scored"),
        F.sum(F.col("units") * F.col("negative")).alias("negative_review_count"),
    )
    return per_product.select(
        "product_id",
        F.col("review_count").cast("bigint").alias("review_count"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double")).alias("avg_review_score"),
        F.col("negative_review_count").cast("bigint").alias("negative_review_count"),
        F.when(F.col("review_count") == 0, F.lit(0.0))
        .otherwise(F.col("negative_review_count").cast("double") / F.col("review_count").cast("double"))
        .alias("negative_review_ratio"),
    )


def seller_review_metrics(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Review count, mean score and poor-review share per seller.

    Each review row counts once for every distinct seller of its order's
    items (units and several products of one seller do not multiply it);
    reviews of orders without items vanish. Reviews are reduced per order
    and sellers per (order, seller) before the join, so the pairs are
    weighted, never enumerated.
    """
    sellers = items.select("order_id", "seller_id").distinct()
    per_order = reviews.groupBy("order_id").agg(
        F.count("review_id").alias("with_id"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.count_if(F.col("review_score") <= 2).alias("negative"),
    )
    per_seller = sellers.join(per_order, "order_id").groupBy("seller_id").agg(
        F.sum("with_id").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scored").alias("scored"),
        F.sum("negative").alias("negative_review_count"),
    )
    return per_seller.select(
        "seller_id",
        F.col("review_count").cast("bigint").alias("review_count"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double")).alias("avg_review_score"),
        F.col("negative_review_count").cast("bigint").alias("negative_review_count"),
        F.when(F.col("review_count") == 0, F.lit(0.0))
        .otherwise(F.col("negative_review_count").cast("double") / F.col("review_count").cast("double"))
        .alias("negative_review_ratio"),
    )
