-- Per daily run of the sales dedup stream: rows read, dropped as late, dropped as repeats, kept.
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
marked AS (
    SELECT r.*, COALESCE(r.event_time <= wm.w, FALSE) AS late FROM recs r JOIN wm USING (run_date)
),
first_run AS (SELECT sales_id, MIN(run_date) AS run_date FROM marked WHERE NOT late GROUP BY sales_id),
kept AS (SELECT run_date, CAST(COUNT(*) AS BIGINT) AS rows_kept FROM first_run GROUP BY run_date),
per_run AS (
    SELECT run_date, CAST(COUNT(*) AS BIGINT) AS rows_read,
           CAST(COUNT(*) FILTER (WHERE late) AS BIGINT) AS rows_late
    FROM marked GROUP BY run_date
)
SELECT p.run_date, p.rows_read, p.rows_late,
       p.rows_read - p.rows_late - COALESCE(k.rows_kept, 0) AS rows_repeated,
       COALESCE(k.rows_kept, 0) AS rows_kept
FROM per_run p LEFT JOIN kept k USING (run_date)
