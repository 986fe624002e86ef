WITH stg_orders AS (
    SELECT order_id, customer_id, order_status,
           CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
           CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
    FROM shop_orders
),
delivered AS (
    SELECT o.customer_id, CAST(date_trunc('month', o.order_purchase_at) AS TIMESTAMP) AS order_month,
           date_diff('day', CAST(o.estimated_delivery_at AS DATE), CAST(o.delivered_customer_at AS DATE)) AS late_days
    FROM stg_orders o
    WHERE o.order_status NOT IN ('canceled', 'cancelled') AND o.delivered_customer_at IS NOT NULL
)
SELECT c.customer_state, d.order_month,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE d.late_days > 0) AS late_orders,
       CAST(count(*) FILTER (WHERE d.late_days > 0) AS DOUBLE) / count(*) AS late_share,
       CAST(sum(d.late_days) FILTER (WHERE d.late_days > 0) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE d.late_days > 0), 0) AS avg_days_late
FROM delivered d
LEFT JOIN (SELECT customer_id, lower(trim(customer_state, ' ')) AS customer_state FROM customers) c
       ON d.customer_id = c.customer_id
GROUP BY 1, 2
