-- Per city: revenue, expenses and profit of the week of 2026-01-19 (the last full week before
-- as_of 2026-01-28) next to the week of 2026-01-12, with the changes between them.
WITH ledger AS (
    SELECT region_id, event_date, amount AS sales, CAST(0 AS BIGINT) AS expenses FROM clean_sales
    UNION ALL
    SELECT region_id, event_date, CAST(0 AS BIGINT), expense_amount FROM clean_expenses
),
side AS (
    SELECT region_id,
           CAST(COALESCE(SUM(sales) FILTER (WHERE event_date >= DATE '2026-01-19'), 0) AS BIGINT) AS this_revenue,
           CAST(COALESCE(SUM(expenses) FILTER (WHERE event_date >= DATE '2026-01-19'), 0) AS BIGINT) AS this_expenses,
           CAST(COALESCE(SUM(sales) FILTER (WHERE event_date < DATE '2026-01-19'), 0) AS BIGINT) AS prev_revenue,
           CAST(COALESCE(SUM(expenses) FILTER (WHERE event_date < DATE '2026-01-19'), 0) AS BIGINT) AS prev_expenses
    FROM ledger
    WHERE event_date >= DATE '2026-01-12' AND event_date < DATE '2026-01-26'
    GROUP BY region_id
)
SELECT DATE '2026-01-19' AS week_start, d.region_name AS city,
       this_revenue AS total_revenue, prev_revenue AS prev_total_revenue,
       this_revenue - prev_revenue AS revenue_change,
       this_expenses AS total_expenses, prev_expenses AS prev_total_expenses,
       this_revenue - this_expenses AS profit, prev_revenue - prev_expenses AS prev_profit,
       (this_revenue - this_expenses) - (prev_revenue - prev_expenses) AS profit_change
FROM side JOIN region_dim d USING (region_id)
