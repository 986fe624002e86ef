"""The staging results as SQL over the stored raw tables.

A view in the catalog keeps its query as text, which a DataFrame cannot give.
Each query returns what the function of the same name in
``tidemark.operators.staging`` makes of its raw table.
"""

from __future__ import annotations

STAGING_QUERIES = {
    "stg_orders": """
        SELECT *, CASE WHEN order_purchase_at IS NOT NULL
                       THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
                  END AS updated_at
        FROM (SELECT order_id, customer_id, order_status,
                     CAST(order_purchase_timestamp AS TIMESTAMP_NTZ) AS order_purchase_at,
                     CAST(order_approved_at AS TIMESTAMP_NTZ) AS order_approved_at,
                     CAST(order_delivered_carrier_date AS TIMESTAMP_NTZ) AS delivered_carrier_at,
                     CAST(order_delivered_customer_date AS TIMESTAMP_NTZ) AS delivered_customer_at,
                     CAST(order_estimated_delivery_date AS TIMESTAMP_NTZ) AS estimated_delivery_at
              FROM raw.shop_orders)""",
    "stg_order_items": """
        SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
               price + freight_value AS total_item_value
        FROM raw.order_items""",
    "stg_order_payments": """
        SELECT order_id, payment_sequential, lower(payment_type) AS payment_type, payment_installments, payment_value
        FROM raw.order_payments""",
    "stg_order_reviews": """
        SELECT review_id, order_id, review_score,
               trim(review_comment_title) AS review_title, trim(review_comment_message) AS review_message,
               CAST(review_creation_date AS TIMESTAMP_NTZ) AS review_created_at,
               CAST(review_answer_timestamp AS TIMESTAMP_NTZ) AS review_answered_at
        FROM raw.order_reviews""",
    "stg_customers": """
        SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
               lower(trim(customer_city)) AS customer_city, lower(trim(customer_state)) AS customer_state
        FROM raw.customers""",
    "stg_sellers": """
        SELECT seller_id, seller_zip_code_prefix,
               lower(trim(seller_city)) AS seller_city, lower(trim(seller_state)) AS seller_state
        FROM raw.sellers""",
    "stg_products": """
        SELECT product_id, product_category_name, product_name_lenght AS product_name_length,
               product_description_lenght AS product_description_length, product_photos_qty, product_weight_g,
               product_length_cm, product_height_cm, product_width_cm
        FROM raw.products""",
    "stg_category_translation": """
        SELECT product_category_name, lower(trim(product_category_name_english)) AS product_category_name_english
        FROM raw.category_translation""",
    "stg_geolocation": """
        SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
               lower(trim(geolocation_city)) AS geolocation_city, lower(trim(geolocation_state)) AS geolocation_state
        FROM raw.geolocation""",
}
