WITH purchases AS (
    SELECT DISTINCT c.customer_unique_id AS person,
           date_trunc('month', CAST(o.order_purchase_timestamp AS TIMESTAMP)) AS month
    FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'cancelled')
),
cohorts AS (SELECT person, min(month) AS cohort_month FROM purchases GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM purchases),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM bounds),
grid AS (SELECT cohort_month, cohort_size, month FROM sizes JOIN months ON month >= cohort_month),
active AS (
    SELECT cohort_month, month, count(*) AS n FROM purchases JOIN cohorts USING (person) GROUP BY cohort_month, month
)
SELECT CAST(g.cohort_month AS TIMESTAMP) AS cohort_month,
       CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS month_number,
       g.cohort_size, coalesce(a.n, 0) AS active_customers,
       CAST(coalesce(a.n, 0) AS DOUBLE) / g.cohort_size AS retention_rate
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.month = g.month
