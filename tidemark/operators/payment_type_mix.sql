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
)
, per_type AS (
    SELECT CAST(date_trunc('month', v.order_purchase_at) AS TIMESTAMP) AS order_month, lower(p.payment_type) AS payment_type,
           count(*) AS payments, sum(p.payment_value) AS payment_value
    FROM order_payments p JOIN valid_orders v ON p.order_id = v.order_id
    GROUP BY 1, 2
)
SELECT order_month, payment_type, payments, CAST(payment_value AS DECIMAL(38,2)) AS payment_value,
       CASE WHEN sum(payment_value) OVER (PARTITION BY order_month) <> 0
            THEN CAST(payment_value AS DOUBLE) / CAST(sum(payment_value) OVER (PARTITION BY order_month) AS DOUBLE) END
           AS value_share
FROM per_type
