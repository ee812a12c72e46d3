-- Expense totals per region and type, without case, padding or synonyms.
WITH typed AS (
    SELECT region_id, expense_amount,
           array_to_string(list_transform(string_split(regexp_replace(expense_type, '^\s+|\s+$', '', 'g'), ' '),
                                          lambda w: upper(w[1]) || lower(w[2:])), ' ') AS name
    FROM clean_expenses
)
SELECT t.region_id, d.region_name AS city,
       CASE name WHEN 'Ads' THEN 'Advertising' WHEN 'Hosting' THEN 'Cloud Hosting' WHEN 'Incentive' THEN 'Commission' ELSE name END AS expense_type,
       COUNT(*) AS expense_count, CAST(SUM(expense_amount) AS BIGINT) AS total_spent
FROM typed t JOIN region_dim d ON t.region_id = d.region_id
GROUP BY 1, 2, 3
