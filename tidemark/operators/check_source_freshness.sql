WITH m AS (SELECT max(received_at) AS max_loaded_at FROM order_updates),
a AS (
    SELECT max_loaded_at,
           CAST(epoch_us(TIMESTAMP '2024-03-01 00:00:00') - epoch_us(max_loaded_at) AS DOUBLE) / 3600000000.0 AS age_hours
    FROM m
)
SELECT 'order_updates' AS table_name, max_loaded_at, age_hours,
       CASE WHEN max_loaded_at IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
