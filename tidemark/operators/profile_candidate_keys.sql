WITH stats AS (
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_status IS NULL) AS null_count, count(DISTINCT order_status) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count, count(DISTINCT order_purchase_timestamp) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_approved_at IS NULL) AS null_count, count(DISTINCT order_approved_at) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 6 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_count, count(DISTINCT order_delivered_carrier_date) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 7 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_count, count(DISTINCT order_delivered_customer_date) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 8 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_count, count(DISTINCT order_estimated_delivery_date) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 2 AS ordinal, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count, count(DISTINCT order_item_id) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE seller_id IS NULL) AS null_count, count(DISTINCT seller_id) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS null_count, count(DISTINCT shipping_limit_date) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 6 AS ordinal, 'decimal(18,2)' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE price IS NULL) AS null_count, count(DISTINCT price) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 7 AS ordinal, 'decimal(18,2)' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE freight_value IS NULL) AS null_count, count(DISTINCT freight_value) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 2 AS ordinal, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count, count(DISTINCT payment_sequential) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE payment_type IS NULL) AS null_count, count(DISTINCT payment_type) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 4 AS ordinal, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE payment_installments IS NULL) AS null_count, count(DISTINCT payment_installments) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 5 AS ordinal, 'decimal(18,2)' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE payment_value IS NULL) AS null_count, count(DISTINCT payment_value) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE review_id IS NULL) AS null_count, count(DISTINCT review_id) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE review_score IS NULL) AS null_count, count(DISTINCT review_score) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE review_comment_title IS NULL) AS null_count, count(DISTINCT review_comment_title) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE review_comment_message IS NULL) AS null_count, count(DISTINCT review_comment_message) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 6 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE review_creation_date IS NULL) AS null_count, count(DISTINCT review_creation_date) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 7 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS null_count, count(DISTINCT review_answer_timestamp) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_count, count(DISTINCT customer_unique_id) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 3 AS ordinal, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS null_count, count(DISTINCT customer_zip_code_prefix) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE customer_city IS NULL) AS null_count, count(DISTINCT customer_city) AS distinct_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE customer_state IS NULL) AS null_count, count(DISTINCT customer_state) AS distinct_count FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE seller_id IS NULL) AS null_count, count(DISTINCT seller_id) AS distinct_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 2 AS ordinal, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS null_count, count(DISTINCT seller_zip_code_prefix) AS distinct_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 3 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE seller_city IS NULL) AS null_count, count(DISTINCT seller_city) AS distinct_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE seller_state IS NULL) AS null_count, count(DISTINCT seller_state) AS distinct_count FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_category_name IS NULL) AS null_count, count(DISTINCT product_category_name) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 3 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_name_lenght IS NULL) AS null_count, count(DISTINCT product_name_lenght) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 4 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_description_lenght IS NULL) AS null_count, count(DISTINCT product_description_lenght) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 5 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_photos_qty IS NULL) AS null_count, count(DISTINCT product_photos_qty) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 6 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_weight_g IS NULL) AS null_count, count(DISTINCT product_weight_g) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 7 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_length_cm IS NULL) AS null_count, count(DISTINCT product_length_cm) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 8 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_height_cm IS NULL) AS null_count, count(DISTINCT product_height_cm) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 9 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_width_cm IS NULL) AS null_count, count(DISTINCT product_width_cm) AS distinct_count FROM products
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 1 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_category_name IS NULL) AS null_count, count(DISTINCT product_category_name) AS distinct_count FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, 2 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_category_name_english IS NULL) AS null_count, count(DISTINCT product_category_name_english) AS distinct_count FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 1 AS ordinal, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS null_count, count(DISTINCT geolocation_zip_code_prefix) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 2 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE geolocation_lat IS NULL) AS null_count, count(DISTINCT geolocation_lat) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 3 AS ordinal, 'double' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE geolocation_lng IS NULL) AS null_count, count(DISTINCT geolocation_lng) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 4 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE geolocation_city IS NULL) AS null_count, count(DISTINCT geolocation_city) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 5 AS ordinal, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE geolocation_state IS NULL) AS null_count, count(DISTINCT geolocation_state) AS distinct_count FROM geolocation
)
SELECT table_name, column_name FROM stats WHERE distinct_count = row_count
