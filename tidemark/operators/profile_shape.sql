SELECT 'shop_orders' AS table_name, count(*) AS row_count, 8 AS column_count, ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'] AS column_names, ['string', 'string', 'string', 'string', 'string', 'string', 'string', 'string'] AS column_types FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count, 7 AS column_count, ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value'] AS column_names, ['string', 'bigint', 'string', 'string', 'string', 'decimal(18,2)', 'decimal(18,2)'] AS column_types FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS row_count, 5 AS column_count, ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value'] AS column_names, ['string', 'bigint', 'string', 'bigint', 'decimal(18,2)'] AS column_types FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS row_count, 7 AS column_count, ['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message', 'review_creation_date', 'review_answer_timestamp'] AS column_names, ['string', 'string', 'bigint', 'string', 'string', 'string', 'string'] AS column_types FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count, 5 AS column_count, ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state'] AS column_names, ['string', 'string', 'bigint', 'string', 'string'] AS column_types FROM customers
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS row_count, 4 AS column_count, ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state'] AS column_names, ['string', 'bigint', 'string', 'string'] AS column_types FROM sellers
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, 9 AS column_count, ['product_id', 'product_category_name', 'product_name_lenght', 'product_description_lenght', 'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm'] AS column_names, ['string', 'string', 'double', 'double', 'double', 'double', 'double', 'double', 'double'] AS column_types FROM products
UNION ALL
SELECT 'category_translation' AS table_name, count(*) AS row_count, 2 AS column_count, ['product_category_name', 'product_category_name_english'] AS column_names, ['string', 'string'] AS column_types FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS row_count, 5 AS column_count, ['geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng', 'geolocation_city', 'geolocation_state'] AS column_names, ['bigint', 'double', 'double', 'string', 'string'] AS column_types FROM geolocation
