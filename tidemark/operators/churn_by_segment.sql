WITH stg_orders AS (
    SELECT *,
           CASE WHEN order_purchase_at IS NOT NULL
                THEN greatest(order_purchase_at, order_approved_at, delivered_carrier_at, delivered_customer_at)
           END AS updated_at
    FROM (
        SELECT order_id, customer_id, order_status,
               CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_at,
               CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
               CAST(order_delivered_carrier_date AS TIMESTAMP) AS delivered_carrier_at,
               CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_customer_at,
               CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_delivery_at
        FROM shop_orders
    )
),
valid_orders AS (
    SELECT * FROM stg_orders WHERE order_status NOT IN ('canceled', 'cancelled')
),
last_purchase AS (
    SELECT customer_id, max(order_purchase_at) AS last_order_at FROM valid_orders
    WHERE order_purchase_at <= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1
)
SELECT c.customer_state, count(*) AS customers, count(*) FILTER (WHERE date_diff('day', CAST(last_order_at AS DATE), DATE '2024-01-01') > 90) AS inactive_customers,
       CAST(count(*) FILTER (WHERE date_diff('day', CAST(last_order_at AS DATE), DATE '2024-01-01') > 90) AS DOUBLE) / count(*) AS churn_rate
FROM last_purchase l
LEFT JOIN (SELECT customer_id, lower(trim(customer_state, ' ')) AS customer_state FROM customers) c
       ON l.customer_id = c.customer_id
GROUP BY c.customer_state
