"""Staging: row-preserving clean-up of each raw table.

Each function keeps every input row, types the text timestamps, normalises
free-form labels and renames columns. They are narrow projections, so
Catalyst folds them into whatever reads them and prunes unused columns down
to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import norm_text, to_ntz, trim_spaces

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_at",
    "order_approved_at",
    "delivered_carrier_at",
    "delivered_customer_at",
    "estimated_delivery_at",
    "updated_at",
)


def stage_order_columns(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed order stamps plus ``updated_at``; extra raw columns in ``keep`` are carried.

    ``updated_at`` is the latest of purchase, approval, carrier hand-over and
    delivery - never the delivery estimate - and NULL when the purchase stamp
    is NULL. ``greatest`` skips NULL arguments, hence the explicit guard.
    """
    purchase = to_ntz("order_purchase_timestamp")
    approved = to_ntz("order_approved_at")
    carrier = to_ntz("order_delivered_carrier_date")
    delivered = to_ntz("order_delivered_customer_date")
    staged = raw.select(
        "order_id",
        "customer_id",
        "order_status",
        purchase.alias("order_purchase_at"),
        approved.alias("order_approved_at"),
        carrier.alias("delivered_carrier_at"),
        delivered.alias("delivered_customer_at"),
        to_ntz("order_estimated_delivery_date").alias("estimated_delivery_at"),
        *keep,
    )
    updated = F.when(
        F.col("order_purchase_at").isNotNull(),
        F.greatest("order_purchase_at", "order_approved_at", "delivered_carrier_at", "delivered_customer_at"),
    )
    return staged.select(*ORDER_COLUMNS[:-1], updated.alias("updated_at"), *keep)


def stg_orders(raw: DataFrame) -> DataFrame:
    """Order snapshot with zone-less timestamps and a last-change time per order."""
    return stage_order_columns(raw)


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Items with ``total_item_value = price + freight_value`` (exact decimal)."""
    return raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def stg_order_payments(raw: DataFrame) -> DataFrame:
    """Payments with a lower-cased (not trimmed) payment type."""
    return raw.select(
        "order_id",
        "payment_sequential",
        F.lower("payment_type").alias("payment_type"),
        "payment_installments",
        "payment_value",
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with space-trimmed comment text and typed stamps."""
    return raw.select(
        "review_id",
        "order_id",
        "review_score",
        trim_spaces("review_comment_title").alias("review_title"),
        trim_spaces("review_comment_message").alias("review_message"),
        to_ntz("review_creation_date").alias("review_created_at"),
        to_ntz("review_answer_timestamp").alias("review_answered_at"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers with trimmed, lower-cased city and state."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        norm_text("customer_city").alias("customer_city"),
        norm_text("customer_state").alias("customer_state"),
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    """Sellers with trimmed, lower-cased city and state."""
    return raw.select(
        "seller_id",
        "seller_zip_code_prefix",
        norm_text("seller_city").alias("seller_city"),
        norm_text("seller_state").alias("seller_state"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with the export's misspelt length columns renamed."""
    return raw.select(
        "product_id",
        "product_category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_category_translation(raw: DataFrame) -> DataFrame:
    """Category slugs with trimmed, lower-cased English names."""
    return raw.select(
        "product_category_name",
        norm_text("product_category_name_english").alias("product_category_name_english"),
    )


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Zip-prefix coordinates with trimmed, lower-cased city and state; repeats kept."""
    return raw.select(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        norm_text("geolocation_city").alias("geolocation_city"),
        norm_text("geolocation_state").alias("geolocation_state"),
    )


STAGERS = {
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_order_payments": ("order_payments", stg_order_payments),
    "stg_order_reviews": ("order_reviews", stg_order_reviews),
    "stg_customers": ("customers", stg_customers),
    "stg_sellers": ("sellers", stg_sellers),
    "stg_products": ("products", stg_products),
    "stg_category_translation": ("category_translation", stg_category_translation),
    "stg_geolocation": ("geolocation", stg_geolocation),
}
