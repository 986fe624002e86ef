SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS occurrences FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(order_item_id AS VARCHAR) AS value, count(*) AS occurrences FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(review_id AS VARCHAR) AS value, count(*) AS occurrences FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(seller_id AS VARCHAR) AS value, count(*) AS occurrences FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
