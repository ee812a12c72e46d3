-- Sales kept by a dedup stream run once per broker day: a row is late when its event time is at
-- or behind W(k) = greatest event time of earlier runs minus 10 minutes; otherwise the first
-- run holding its sales_id keeps one row of it.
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
first_run AS (SELECT sales_id, MIN(run_date) AS run_date FROM on_time GROUP BY sales_id)
SELECT DISTINCT ON (o.sales_id) o.sales_id, o.employee_id, o.region_id, o.product_id, o.quantity,
       o.amount, o.event_time, o.run_date
FROM on_time o JOIN first_run f ON o.sales_id IS NOT DISTINCT FROM f.sales_id AND o.run_date = f.run_date
ORDER BY o.sales_id, o."offset"
