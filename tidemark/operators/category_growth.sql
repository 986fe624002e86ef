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
cells AS (
    SELECT CAST(date_trunc('month', v.order_purchase_at) AS TIMESTAMP) AS order_month,
           coalesce(p.product_category_name, 'unknown') AS category,
           sum(i.price + i.freight_value) AS revenue
    FROM order_items i
    JOIN valid_orders v ON i.order_id = v.order_id
    LEFT JOIN products p ON i.product_id = p.product_id
    GROUP BY 1, 2
),
bounds AS (SELECT min(order_month) AS lo, max(order_month) AS hi FROM cells),
months AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS TIMESTAMP) AS order_month FROM bounds
),
categories AS (SELECT DISTINCT category FROM cells),
grid AS (
    SELECT m.order_month, c.category, coalesce(x.revenue, 0) AS revenue
    FROM months m CROSS JOIN categories c
    LEFT JOIN cells x ON x.order_month = m.order_month AND x.category = c.category
),
grid_prior AS (
    SELECT order_month, category, revenue,
           lag(revenue) OVER (PARTITION BY category ORDER BY order_month) AS prior_revenue
    FROM grid
)
, rated AS (
    SELECT order_month, category, revenue, prior_revenue,
           CASE WHEN prior_revenue <> 0 THEN CAST(revenue - prior_revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) END
               AS growth_rate
    FROM grid_prior WHERE order_month > (SELECT lo FROM bounds)
)
SELECT order_month, category, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(prior_revenue AS DECIMAL(38,2)) AS prior_revenue,
       growth_rate,
       CAST(row_number() OVER (PARTITION BY order_month ORDER BY round(growth_rate, 6) DESC NULLS LAST, category) AS INTEGER)
           AS rank
FROM rated
