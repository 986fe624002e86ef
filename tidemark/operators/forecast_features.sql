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
monthly AS (
    SELECT CAST(date_trunc('month', v.order_purchase_at) AS TIMESTAMP) AS order_month,
           sum(i.price + i.freight_value) AS revenue
    FROM order_items i JOIN valid_orders v ON i.order_id = v.order_id
    GROUP BY 1
),
monthly_forecast AS (
    SELECT order_month,
           CAST(revenue AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(lag(revenue) OVER w, 0) AS DECIMAL(38,2)) AS prior_month_revenue,
           CAST(coalesce(lead(revenue) OVER w, 0) AS DECIMAL(38,2)) AS next_month_revenue,
           CASE WHEN lag(revenue) OVER w IS NULL OR lag(revenue) OVER w = 0 THEN CAST(revenue AS DOUBLE)
                ELSE CAST(revenue AS DOUBLE) * 1.02 END AS forecast_revenue
    FROM monthly WINDOW w AS (ORDER BY order_month)
)
, indexed AS (
    SELECT order_month, CAST(revenue AS DOUBLE) AS revenue, CAST(prior_month_revenue AS DOUBLE) AS prior_month_revenue,
           CAST(next_month_revenue AS DOUBLE) AS next_month_revenue,
           row_number() OVER (ORDER BY order_month) - 1 AS month_index,
           CAST(month(order_month) AS INTEGER) AS month_of_year,
           coalesce(CAST(lag(revenue, 2) OVER (ORDER BY order_month) AS DOUBLE), 0.0) AS lag2_revenue
    FROM monthly_forecast WHERE order_month IS NOT NULL
)
SELECT order_month, revenue, prior_month_revenue, next_month_revenue, month_index, month_of_year,
       revenue - prior_month_revenue AS prior_diff, lag2_revenue
FROM indexed WHERE revenue IS NOT NULL
