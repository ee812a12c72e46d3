-- Clean sales attributed to the employee version valid on the sale date (rebuilt from the whole
-- change log: each insert or update opens a version that ends at the employee's next change),
-- then revenue and orders per role and department.
WITH changes AS (
    SELECT DISTINCT employee_id, operation, event_time, ingestion_time, payload, after_role, after_department
    FROM employees_flat
    WHERE employee_id IS NOT NULL AND operation IN ('I', 'U', 'D')
),
ordered AS (
    SELECT *, CAST(event_time AS DATE) AS d,
           lead(CAST(event_time AS DATE)) OVER (PARTITION BY employee_id ORDER BY event_time NULLS FIRST,
                                                ingestion_time NULLS FIRST, payload) AS next_d,
           lead(operation) OVER (PARTITION BY employee_id ORDER BY event_time NULLS FIRST,
                                 ingestion_time NULLS FIRST, payload) AS next_op
    FROM changes
),
versions AS (
    SELECT employee_id, after_role AS role, after_department AS department, d AS start_date,
           CASE WHEN next_op IS NULL THEN NULL ELSE next_d END AS end_date
    FROM ordered WHERE operation <> 'D'
),
attributed AS (
    SELECT s.amount, v.role, v.department
    FROM clean_sales s LEFT JOIN versions v
      ON s.employee_id = v.employee_id AND v.start_date <= s.event_date
     AND (v.end_date IS NULL OR s.event_date < v.end_date)
)
SELECT role, department, CAST(COUNT(*) AS BIGINT) AS total_orders, CAST(SUM(amount) AS BIGINT) AS total_revenue
FROM attributed GROUP BY role, department
