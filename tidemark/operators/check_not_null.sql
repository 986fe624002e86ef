SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures, count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures, count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures, count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed FROM customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS failures, count(*) FILTER (WHERE order_item_id IS NULL) = 0 AS passed FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures, count(*) FILTER (WHERE product_id IS NULL) = 0 AS passed FROM products
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS failures, count(*) FILTER (WHERE review_id IS NULL) = 0 AS passed FROM order_reviews
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS failures, count(*) FILTER (WHERE seller_id IS NULL) = 0 AS passed FROM sellers
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures, count(*) FILTER (WHERE order_id IS NULL) = 0 AS passed FROM order_payments
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS failures, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) = 0 AS passed FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (WHERE product_category_name IS NULL) AS failures, count(*) FILTER (WHERE product_category_name IS NULL) = 0 AS passed FROM category_translation
