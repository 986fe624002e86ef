WITH order_values AS (
    SELECT order_id, sum(price + freight_value) AS order_value FROM order_items GROUP BY order_id
),
persons AS (
    SELECT c.customer_unique_id, max(CAST(o.order_purchase_timestamp AS TIMESTAMP)) AS last_order_at,
           count(*) AS total_orders, coalesce(sum(v.order_value), 0) AS total_revenue
    FROM shop_orders o
    JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN order_values v ON v.order_id = o.order_id
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'cancelled')
    GROUP BY c.customer_unique_id
)
SELECT *,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_order_at) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY total_orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY total_revenue) - 1)) // count(*) OVER () AS INTEGER) AS monetary_score
FROM persons
