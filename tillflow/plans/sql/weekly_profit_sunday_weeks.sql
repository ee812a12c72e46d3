-- Published daily regional profit rolled up to Sunday-starting weeks per city.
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
),
daily AS (
    SELECT CAST(ws AS DATE) AS d, d2.region_name AS city, total_sales, total_expenses,
           total_sales - total_expenses AS profit
    FROM agg JOIN region_dim d2 USING (region_id)
    WHERE ws + INTERVAL 1 DAY <= (SELECT MAX(event_time) FROM ledger) - INTERVAL 1 DAY
),
weekly AS (
    SELECT CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start, city,
           CAST(COUNT(*) AS BIGINT) AS days, CAST(SUM(total_sales) AS BIGINT) AS total_sales,
           CAST(SUM(total_expenses) AS BIGINT) AS total_expenses, CAST(SUM(profit) AS BIGINT) AS profit
    FROM daily GROUP BY 1, 2
)
SELECT week_start, city, days, total_sales, total_expenses, profit,
       CASE WHEN total_sales = 0 OR total_sales IS NULL THEN 0.0
            ELSE CAST(sign(profit) * sign(total_sales) * ((20000 * abs(profit) + abs(total_sales)) // (2 * abs(total_sales))) AS DOUBLE) / 100 END AS profit_margin
FROM weekly
