-- Raw records per topic and outcome: clean, the first rule broken, or repeated for another record of the same sale.
WITH records AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM sales_parsed
),
sales_kept AS (
    SELECT DISTINCT ON (sales_id) * FROM records ORDER BY sales_id, topic, "partition", "offset"
),
sales_outcomes AS (
    SELECT CASE WHEN sales_id IS NULL THEN 'null sales_id' WHEN employee_id IS NULL THEN 'null employee_id'
                WHEN region_id IS NULL THEN 'null region_id' WHEN quantity IS NULL THEN 'null quantity'
                WHEN amount IS NULL THEN 'null amount' WHEN amount < 0 THEN 'negative amount' ELSE 'clean' END AS outcome
    FROM sales_kept
    UNION ALL
    SELECT 'repeated' FROM range((SELECT (SELECT COUNT(*) FROM records) - (SELECT COUNT(*) FROM sales_kept)))
),
expense_outcomes AS (
    SELECT CASE WHEN employee_id IS NULL THEN 'null employee_id' WHEN region_id IS NULL THEN 'null region_id'
                WHEN expense_type IS NULL THEN 'null expense_type' WHEN expense_amount IS NULL THEN 'null amount'
                WHEN expense_amount < 0 THEN 'negative amount' ELSE 'clean' END AS outcome
    FROM expenses_parsed
)
SELECT 'sales' AS topic, outcome, COUNT(*) AS record_count FROM sales_outcomes GROUP BY outcome
UNION ALL
SELECT 'expenses', outcome, COUNT(*) FROM expense_outcomes GROUP BY outcome
