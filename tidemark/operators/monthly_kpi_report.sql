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
, vm AS (
    SELECT order_id, customer_id, CAST(date_trunc('month', order_purchase_at) AS TIMESTAMP) AS order_month FROM valid_orders
),
pay AS (
    SELECT vm.order_month, CAST(coalesce(sum(p.payment_value), 0) AS DECIMAL(38,2)) AS payment_revenue,
           count(DISTINCT vm.order_id) AS order_count,
           CAST(coalesce(sum(p.payment_value), 0) AS DOUBLE) / count(DISTINCT vm.order_id) AS revenue_per_order,
           count(DISTINCT vm.customer_id) AS active_customers
    FROM vm LEFT JOIN order_payments p ON vm.order_id = p.order_id GROUP BY 1
),
itm AS (
    SELECT vm.order_month, count(*) AS units_sold, sum(i.price + i.freight_value) AS item_revenue
    FROM order_items i JOIN vm ON i.order_id = vm.order_id GROUP BY 1
),
rev AS (
    SELECT vm.order_month, avg(CAST(r.review_score AS DOUBLE)) AS avg_review_score
    FROM order_reviews r JOIN vm ON r.order_id = vm.order_id GROUP BY 1
)
SELECT pay.order_month, pay.payment_revenue, pay.order_count, pay.revenue_per_order, pay.active_customers,
       coalesce(itm.units_sold, 0) AS units_sold,
       CAST(coalesce(itm.item_revenue, 0) AS DECIMAL(38,2)) AS item_revenue,
       rev.avg_review_score
FROM pay LEFT JOIN itm ON pay.order_month = itm.order_month LEFT JOIN rev ON pay.order_month = rev.order_month
