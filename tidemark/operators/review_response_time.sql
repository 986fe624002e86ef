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
, r AS (
    SELECT review_score, CAST(review_creation_date AS TIMESTAMP) AS created, CAST(review_answer_timestamp AS TIMESTAMP) AS answered
    FROM order_reviews WHERE order_id IN (SELECT order_id FROM valid_orders)
)
SELECT CAST(date_trunc('month', created) AS TIMESTAMP) AS review_month, review_score,
       count(*) AS reviews, count(answered) AS answered,
       CAST(sum(date_diff('day', CAST(created AS DATE), CAST(answered AS DATE))) AS DOUBLE)
           / count(date_diff('day', CAST(created AS DATE), CAST(answered AS DATE))) AS avg_response_days
FROM r GROUP BY 1, 2
