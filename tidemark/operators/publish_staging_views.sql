SELECT 'stg_orders' AS view_name, CAST(9 AS INTEGER) AS column_count, count(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'stg_order_items' AS view_name, CAST(7 AS INTEGER) AS column_count, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'stg_order_payments' AS view_name, CAST(5 AS INTEGER) AS column_count, count(*) AS row_count FROM order_payments
UNION ALL
SELECT 'stg_order_reviews' AS view_name, CAST(7 AS INTEGER) AS column_count, count(*) AS row_count FROM order_reviews
UNION ALL
SELECT 'stg_customers' AS view_name, CAST(5 AS INTEGER) AS column_count, count(*) AS row_count FROM customers
UNION ALL
SELECT 'stg_sellers' AS view_name, CAST(4 AS INTEGER) AS column_count, count(*) AS row_count FROM sellers
UNION ALL
SELECT 'stg_products' AS view_name, CAST(9 AS INTEGER) AS column_count, count(*) AS row_count FROM products
UNION ALL
SELECT 'stg_category_translation' AS view_name, CAST(2 AS INTEGER) AS column_count, count(*) AS row_count FROM category_translation
UNION ALL
SELECT 'stg_geolocation' AS view_name, CAST(5 AS INTEGER) AS column_count, count(*) AS row_count FROM geolocation
