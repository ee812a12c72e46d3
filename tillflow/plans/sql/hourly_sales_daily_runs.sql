-- Hourly regional revenue published by a stream fed daily with the clean sales the dedup
-- stream kept: a row is dropped when its hour ended at or before G(k) = greatest event time of
-- earlier runs minus 30 minutes; hours closed after the last run are published.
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
first_run AS (SELECT sales_id, MIN(run_date) AS run_date FROM on_time GROUP BY sales_id),
kept AS (
    SELECT DISTINCT ON (o.sales_id) o.* FROM on_time o
    JOIN first_run f ON o.sales_id IS NOT DISTINCT FROM f.sales_id AND o.run_date = f.run_date
    ORDER BY o.sales_id, o."offset"
),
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
counted AS (
    SELECT c.* FROM clean c JOIN g USING (run_date)
    WHERE g.g IS NULL OR date_trunc('hour', c.event_time) + INTERVAL 1 HOUR > g.g
),
agg AS (
    SELECT date_trunc('hour', event_time) AS ws, region_id, CAST(SUM(amount) AS BIGINT) AS total_revenue,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(COUNT(sales_id) AS BIGINT) AS total_orders
    FROM counted GROUP BY 1, 2
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, d.region_name AS city,
       total_revenue, total_units_sold, total_orders
FROM agg JOIN region_dim d USING (region_id)
WHERE ws + INTERVAL 1 HOUR <= (SELECT MAX(event_time) FROM clean) - INTERVAL 30 MINUTE
