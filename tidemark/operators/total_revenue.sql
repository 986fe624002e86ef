WITH valid_orders AS (
    SELECT order_id FROM shop_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
revenue AS (
    SELECT coalesce(sum(p.payment_value), 0) AS total FROM order_payments p JOIN valid_orders v ON v.order_id = p.order_id
)
SELECT CAST(total AS DECIMAL(38,2)) AS total_revenue,
       (SELECT count(*) FROM valid_orders) AS order_count,
       CAST(total AS DOUBLE) / nullif((SELECT count(*) FROM valid_orders), 0) AS average_order_value
FROM revenue
