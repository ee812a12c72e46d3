-- Hourly revenue and spend per city, published when the slower fact stream has passed the hour.
WITH s AS (
    SELECT date_trunc('hour', event_time) AS ws, region_id, CAST(SUM(amount) AS BIGINT) AS total_revenue
    FROM clean_sales WHERE event_time IS NOT NULL GROUP BY 1, 2
),
e AS (
    SELECT date_trunc('hour', event_time) AS ws, region_id, CAST(SUM(expense_amount) AS BIGINT) AS total_spent
    FROM clean_expenses WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, d.region_name AS city,
       COALESCE(total_revenue, 0) AS total_revenue, COALESCE(total_spent, 0) AS total_spent
FROM s FULL OUTER JOIN e USING (ws, region_id) JOIN region_dim d USING (region_id)
WHERE ws + INTERVAL 1 HOUR <= LEAST((SELECT MAX(event_time) FROM clean_sales), (SELECT MAX(event_time) FROM clean_expenses)) - INTERVAL 30 MINUTE
