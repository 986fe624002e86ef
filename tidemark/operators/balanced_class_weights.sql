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
stg_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
),
ltv_joined AS (
    SELECT v.order_id, v.customer_id, v.order_purchase_at, v.updated_at,
           i.total_item_value AS item_value, p.payment_value AS pay_value
    FROM valid_orders v
    LEFT JOIN stg_items i ON v.order_id = i.order_id
    LEFT JOIN order_payments p ON v.order_id = p.order_id
),
ltv_orders AS (
    SELECT order_id, customer_id, min(order_purchase_at) AS order_purchase_at, max(updated_at) AS updated_at,
           sum(item_value) AS order_value, sum(pay_value) AS payment_value
    FROM ltv_joined GROUP BY order_id, customer_id
),
customer_ltv AS (
    SELECT customer_id,
           min(order_purchase_at) AS first_order_at,
           max(order_purchase_at) AS last_order_at,
           count(DISTINCT order_id) AS total_orders,
           CAST(sum(order_value) AS DECIMAL(38,2)) AS total_revenue,
           CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_payment_value,
           avg(CAST(order_value AS DOUBLE)) AS avg_order_value,
           date_diff('day', CAST(min(order_purchase_at) AS DATE), CAST(max(order_purchase_at) AS DATE)) AS customer_age_days,
           count(DISTINCT order_id) > 1 AS is_repeat_customer,
           CASE WHEN sum(order_value) > 0 THEN CAST(sum(order_value) AS DOUBLE) / count(DISTINCT order_id) ELSE 0.0 END
               AS avg_revenue_per_order,
           max(updated_at) AS last_activity_at
    FROM ltv_orders GROUP BY customer_id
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
),
churn_features AS (
    SELECT c.customer_id, c.days_since_last_order, c.churn_label,
           coalesce(l.total_orders, 0) AS total_orders,
           coalesce(CAST(l.total_revenue AS DOUBLE), 0.0) AS total_revenue,
           coalesce(l.avg_order_value, 0.0) AS avg_order_value,
           coalesce(l.customer_age_days, 0) AS customer_age_days,
           coalesce(l.is_repeat_customer, false) AS is_repeat_customer,
           CASE WHEN coalesce(l.total_orders, 0) = 0 THEN 0.0
                ELSE coalesce(CAST(l.total_revenue AS DOUBLE), 0.0) / l.total_orders END AS revenue_per_order,
           CASE WHEN coalesce(l.customer_age_days, 0) = 0 THEN 0.0
                ELSE CAST(coalesce(l.total_orders, 0) AS DOUBLE) / l.customer_age_days END AS orders_per_day,
           CAST(c.days_since_last_order AS DOUBLE)
               / CASE WHEN coalesce(l.customer_age_days, 0) = 0 THEN 1 ELSE l.customer_age_days END AS recency_ratio,
           CAST(CASE WHEN c.days_since_last_order > 180 THEN 1 ELSE 0 END AS INTEGER) AS is_new_customer
    FROM churn c LEFT JOIN customer_ltv l ON c.customer_id = l.customer_id
)
, counts AS (SELECT churn_label, count(*) AS rows FROM churn_features GROUP BY 1)
SELECT churn_label, rows,
       CAST((SELECT sum(rows) FROM counts) AS DOUBLE) / ((SELECT count(*) FROM counts) * rows) AS weight
FROM counts
