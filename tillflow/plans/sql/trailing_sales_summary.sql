-- Strict clean sales of a load of all records, event dates from 2026-01-21 (as_of 2026-01-28 minus 7 days) on.
WITH strict AS (
    SELECT *, CAST(event_time AS DATE) AS d FROM sales_one_per_id
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL
      AND product_id IS NOT NULL AND quantity > 0 AND amount > 0
),
grp AS (
    SELECT region_id,
           CAST((day(d) - 1 + isodow(CAST(date_trunc('month', d) AS DATE)) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
           dayname(d) AS day, CAST(COUNT(*) AS BIGINT) AS total_orders,
           CAST(COUNT(DISTINCT product_id) AS BIGINT) AS unique_prods_sold,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(amount) AS BIGINT) AS net_revenue
    FROM strict WHERE d >= DATE '2026-01-21'
    GROUP BY 1, 2, 3
)
SELECT *, CAST(sign(net_revenue) * ((200 * abs(net_revenue) + total_orders) // (2 * total_orders)) AS DOUBLE) / 100 AS AOV
FROM grp
