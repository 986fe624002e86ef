WITH used AS (
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'shop_orders' AS referenced_table, order_id AS value FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', 'shop_orders', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', 'shop_orders', order_id FROM order_reviews
    UNION ALL SELECT 'shop_orders', 'customer_id', 'customers', customer_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', 'sellers', seller_id FROM order_items
    UNION ALL SELECT 'products', 'product_category_name', 'category_translation', product_category_name FROM products
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', 'geolocation', CAST(customer_zip_code_prefix AS VARCHAR) FROM customers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'geolocation', CAST(seller_zip_code_prefix AS VARCHAR) FROM sellers
),
held AS (
    SELECT 'shop_orders' AS referenced_table, order_id AS value FROM shop_orders
    UNION SELECT 'customers', customer_id FROM customers
    UNION SELECT 'products', product_id FROM products
    UNION SELECT 'sellers', seller_id FROM sellers
    UNION SELECT 'category_translation', product_category_name FROM category_translation
    UNION SELECT 'geolocation', CAST(geolocation_zip_code_prefix AS VARCHAR) FROM geolocation
)
SELECT u.table_name, u.column_name, u.referenced_table,
       count(*) FILTER (WHERE u.value IS NOT NULL AND h.value IS NULL) AS failures,
       count(DISTINCT u.value) FILTER (WHERE h.value IS NULL) AS missing_values,
       count(*) FILTER (WHERE u.value IS NOT NULL AND h.value IS NULL) = 0 AS passed
FROM used u LEFT JOIN held h ON h.referenced_table = u.referenced_table AND h.value = u.value
GROUP BY u.table_name, u.column_name, u.referenced_table
