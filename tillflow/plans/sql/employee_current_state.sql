-- Current attributes of every employee whose latest change is not a delete.
WITH latest AS (
    SELECT DISTINCT ON (employee_id) *
    FROM employees_flat
    WHERE employee_id IS NOT NULL AND operation IN ('I', 'U', 'D')
    ORDER BY employee_id, event_time DESC NULLS LAST, ingestion_time DESC NULLS LAST
)
SELECT employee_id, after_employee_name AS employee_name, after_role AS role,
       after_department AS department, after_region_id AS region_id,
       after_joining_date AS joining_date, after_salary AS salary,
       operation AS last_operation, event_time AS last_change_time
FROM latest WHERE operation <> 'D'
