-- Per daily run: valid expense rows read, and those whose hour the 30-minute watermark had closed.
WITH recs AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *, CAST(broker_time AS DATE) AS run_date
    FROM expenses_parsed
),
valid AS (
    SELECT * FROM recs
    WHERE employee_id IS NOT NULL AND region_id IS NOT NULL AND expense_type IS NOT NULL AND expense_amount >= 0
),
days AS (SELECT run_date, MAX(v.event_time) AS newest FROM (SELECT DISTINCT run_date FROM recs) LEFT JOIN valid v USING (run_date) GROUP BY run_date),
closed AS (
    SELECT run_date, MAX(newest) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTE AS until
    FROM days
)
SELECT run_date, CAST(COUNT(v.run_date) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE date_trunc('hour', v.event_time) + INTERVAL 1 HOUR <= until) AS BIGINT) AS rows_late
FROM closed LEFT JOIN valid v USING (run_date)
GROUP BY run_date
