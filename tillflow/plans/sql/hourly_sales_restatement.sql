-- Closed hourly windows whose totals, as a stream fed in daily runs publishes them, miss late sales.
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *, CAST(broker_time AS DATE) AS run_date
    FROM sales_parsed
),
run_max AS (SELECT run_date, MAX(event_time) AS mx FROM recs GROUP BY run_date),
wm AS (
    SELECT run_date, MAX(mx) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 10 MINUTE AS w
    FROM run_max
),
on_time AS (
    SELECT r.* FROM recs r JOIN wm USING (run_date)
    WHERE wm.w IS NULL OR r.event_time IS NULL OR r.event_time > wm.w
),
kept AS (SELECT DISTINCT ON (sales_id) * FROM on_time ORDER BY sales_id, run_date, "offset"),
clean AS (
    SELECT * FROM kept
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL
      AND quantity IS NOT NULL AND amount IS NOT NULL AND amount >= 0 AND event_time IS NOT NULL
),
clean_max AS (SELECT run_date, MAX(event_time) AS mx FROM clean GROUP BY run_date),
g AS (
    SELECT run_date, MAX(mx) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - INTERVAL 30 MINUTE AS g
    FROM clean_max
),
published AS (
    SELECT date_trunc('hour', event_time) AS ws, region_id, SUM(amount) AS revenue, SUM(quantity) AS units, COUNT(*) AS orders
    FROM clean JOIN g USING (run_date)
    WHERE g.g IS NULL OR date_trunc('hour', event_time) + INTERVAL 1 HOUR > g.g
    GROUP BY 1, 2
),
complete AS (
    SELECT date_trunc('hour', event_time) AS ws, region_id, SUM(amount) AS revenue, SUM(quantity) AS units, COUNT(*) AS orders
    FROM clean_sales WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT c.ws AS window_start, c.ws + INTERVAL 1 HOUR AS window_end, region_id, d.region_name AS city,
       COALESCE(p.revenue, 0) AS published_revenue, COALESCE(p.orders, 0) AS published_orders,
       c.revenue AS total_revenue, c.units AS total_units_sold, c.orders AS total_orders
FROM complete c LEFT JOIN published p USING (ws, region_id) JOIN region_dim d USING (region_id)
WHERE c.ws + INTERVAL 1 HOUR <= (SELECT MAX(event_time) FROM clean) - INTERVAL 30 MINUTE
  AND (p.revenue IS NULL OR p.revenue <> c.revenue OR p.units <> c.units OR p.orders <> c.orders)
