WITH stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
)
, by_slug AS (
    SELECT p.product_category_name AS slug, sum(i.total_item_value) AS revenue, count(DISTINCT i.order_id) AS order_count
    FROM stg_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1
),
t AS (SELECT product_category_name, lower(trim(product_category_name_english, ' ')) AS english FROM category_translation)
SELECT t.english AS category_name, CAST(g.revenue AS DECIMAL(38,2)) AS revenue, g.order_count,
       CAST(g.revenue AS DOUBLE) / g.order_count AS avg_order_value
FROM by_slug g LEFT JOIN t ON g.slug = t.product_category_name
