-- Per pay day (the 30th, or the end of February): staff without a payment, payments to others, and repeated payments.
WITH changes AS (
    SELECT DISTINCT employee_id, operation, event_time, ingestion_time, payload
    FROM employees_flat
    WHERE employee_id IS NOT NULL AND operation IN ('I', 'U', 'D')
),
ordered AS (
    SELECT *, CAST(event_time AS DATE) AS start_date,
           lead(CAST(event_time AS DATE)) OVER (PARTITION BY employee_id ORDER BY event_time NULLS FIRST, ingestion_time NULLS FIRST, payload) AS end_date
    FROM changes
),
versions AS (SELECT * FROM ordered WHERE operation <> 'D'),
payments AS (
    SELECT CAST(LEAST(last_day(event_date), date_trunc('month', event_date) + INTERVAL 29 DAY) AS DATE) AS payroll_date, employee_id,
           COUNT(*) AS payments, COUNT(DISTINCT expense_id) AS expense_ids, SUM(expense_amount) AS total_paid
    FROM clean_expenses
    WHERE event_time IS NOT NULL AND regexp_full_match(lower(expense_type), '\s*salary\s*')
    GROUP BY 1, 2
),
staff AS (
    SELECT DISTINCT d.payroll_date, v.employee_id, TRUE AS employed
    FROM (SELECT DISTINCT payroll_date FROM payments) d
    JOIN versions v ON v.start_date <= d.payroll_date AND (v.end_date IS NULL OR v.end_date > d.payroll_date)
)
SELECT payroll_date, employee_id, COALESCE(employed, FALSE) AS on_staff, COALESCE(payments, 0) AS payments,
       COALESCE(expense_ids, 0) AS expense_ids, COALESCE(total_paid, 0) AS total_paid
FROM staff FULL JOIN payments USING (payroll_date, employee_id)
WHERE employed IS NULL OR payments IS NULL OR payments > 1
