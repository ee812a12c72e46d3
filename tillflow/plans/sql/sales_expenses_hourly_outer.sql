-- Published hourly sales and expense windows per city, full outer aligned, zero-filled.
WITH s AS (
    SELECT date_trunc('hour', event_time) AS ws, region_id, CAST(SUM(amount) AS BIGINT) AS total_revenue
    FROM clean_sales WHERE event_time IS NOT NULL GROUP BY 1, 2
),
e AS (
    SELECT date_trunc('hour', event_time) AS ws, region_id, CAST(SUM(expense_amount) AS BIGINT) AS total_spent
    FROM clean_expenses WHERE event_time IS NOT NULL GROUP BY 1, 2
),
sp AS (
    SELECT ws, d.region_name AS city, total_revenue FROM s JOIN region_dim d USING (region_id)
    WHERE ws + INTERVAL 1 HOUR <= (SELECT MAX(event_time) FROM clean_sales) - INTERVAL 30 MINUTE
),
ep AS (
    SELECT ws, d.region_name AS city, total_spent FROM e JOIN region_dim d USING (region_id)
    WHERE ws + INTERVAL 1 HOUR <= (SELECT MAX(event_time) FROM clean_expenses) - INTERVAL 30 MINUTE
)
SELECT COALESCE(sp.ws, ep.ws) AS window_start, COALESCE(sp.ws, ep.ws) + INTERVAL 1 HOUR AS window_end,
       COALESCE(sp.city, ep.city) AS city, COALESCE(sp.total_revenue, 0) AS total_revenue,
       COALESCE(ep.total_spent, 0) AS total_spent
FROM sp FULL OUTER JOIN ep ON sp.ws = ep.ws AND sp.city = ep.city
