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
churn_ranked AS (
    SELECT customer_id, order_purchase_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_purchase_at DESC) AS rn
    FROM valid_orders
),
churn_pairs AS (
    SELECT customer_id,
           max(CASE WHEN rn = 1 THEN order_purchase_at END) AS last_order_at,
           max(CASE WHEN rn = 2 THEN order_purchase_at END) AS second_last_order_at
    FROM churn_ranked WHERE rn <= 2 GROUP BY customer_id
),
churn AS (
    SELECT customer_id, last_order_at, second_last_order_at,
           date_diff('day', CAST(second_last_order_at AS DATE), CAST(last_order_at AS DATE)) AS days_since_last_order,
           CAST(CASE WHEN date_diff('day', CAST(second_last_order_at AS DATE), CAST(last_order_at AS DATE)) > 90
                     THEN 1 ELSE 0 END AS INTEGER) AS churn_label
    FROM churn_pairs
)
SELECT * FROM churn
