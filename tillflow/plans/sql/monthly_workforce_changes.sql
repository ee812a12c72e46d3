-- The staff of every day compared with that of the day before, summed per month and region.
WITH changes AS (
    SELECT DISTINCT employee_id, operation, event_time, ingestion_time, payload, after_region_id, after_salary
    FROM employees_flat WHERE employee_id IS NOT NULL AND operation IN ('I', 'U', 'D')
),
ordered AS (
    SELECT *, CAST(event_time AS DATE) AS start_date,
           lead(CAST(event_time AS DATE)) OVER (PARTITION BY employee_id ORDER BY event_time NULLS FIRST, ingestion_time NULLS FIRST, payload) AS end_date
    FROM changes
),
versions AS (SELECT *, after_region_id AS region, after_salary AS salary FROM ordered WHERE operation <> 'D'),
days AS (
    SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(start_date)) - INTERVAL 1 DAY, last_day(GREATEST(MAX(start_date), MAX(end_date))), INTERVAL 1 DAY)) AS DATE) AS day
    FROM versions
),
staff AS (
    SELECT day, employee_id, region, salary FROM days JOIN versions ON start_date <= day AND (end_date IS NULL OR end_date > day)
),
compared AS (
    SELECT COALESCE(n.day, o.day + 1) AS day, n.employee_id AS new_id, o.employee_id AS old_id, n.region AS new_region, o.region AS old_region, n.salary
    FROM staff n FULL JOIN staff o ON n.employee_id = o.employee_id AND n.day = o.day + 1
),
parts AS (
    SELECT day, new_region AS region, 0 AS s, CAST(old_id IS NULL AS INT) AS j, 0 AS l, CAST(old_id IS NOT NULL AND new_region IS DISTINCT FROM old_region AS INT) AS i, 0 AS o,
           CAST(day = last_day(day) AS INT) AS e, CASE WHEN day = last_day(day) THEN COALESCE(salary, 0) ELSE 0 END AS pay
    FROM compared WHERE new_id IS NOT NULL
    UNION ALL
    SELECT day, old_region, CAST(day = date_trunc('month', day) AS INT), 0, CAST(new_id IS NULL AS INT), 0,
           CAST(new_id IS NOT NULL AND new_region IS DISTINCT FROM old_region AS INT), 0, 0
    FROM compared WHERE old_id IS NOT NULL
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, p.region AS region_id, d.region_name AS city, SUM(s) AS staff_start, SUM(j) AS joined,
       SUM(l) AS left_staff, SUM(i) AS moved_in, SUM(o) AS moved_out, SUM(e) AS staff_end, SUM(pay) AS annual_salaries
FROM parts p LEFT JOIN region_dim d ON p.region = d.region_id
WHERE day > (SELECT MIN(day) FROM days) AND day <= (SELECT MAX(day) FROM days)
GROUP BY ALL HAVING SUM(s) + SUM(j) + SUM(l) + SUM(i) + SUM(o) + SUM(e) > 0
