-- Daily regional profit over all history: every window with a clean sale or expense.
WITH ledger AS (
    SELECT region_id, event_time, amount AS sales, CAST(0 AS BIGINT) AS expenses FROM clean_sales
    UNION ALL
    SELECT region_id, event_time, CAST(0 AS BIGINT) AS sales, expense_amount AS expenses FROM clean_expenses
),
agg AS (
    SELECT date_trunc('day', event_time) AS ws, region_id, CAST(SUM(sales) AS BIGINT) AS total_sales,
           CAST(SUM(expenses) AS BIGINT) AS total_expenses
    FROM ledger WHERE event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT ws AS window_start, ws + INTERVAL 1 DAY AS window_end, CAST(ws AS DATE) AS date, 
       d.region_name AS city, total_sales, total_expenses, total_sales - total_expenses AS profit,
       CASE WHEN total_sales = 0 OR total_sales IS NULL THEN 0.0
            ELSE CAST(sign(total_sales - total_expenses) * sign(total_sales) * ((20000 * abs(total_sales - total_expenses) + abs(total_sales)) // (2 * abs(total_sales))) AS DOUBLE) / 100 END AS profit_margin
FROM agg JOIN region_dim d USING (region_id)
