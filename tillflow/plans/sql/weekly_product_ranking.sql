-- Products by revenue per region and week, next to the rank of the week before.
WITH totals AS (
    SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, region_id, product_id, COUNT(*) AS total_orders,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold, CAST(SUM(amount) AS BIGINT) AS total_revenue
    FROM clean_sales WHERE product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT t.*, CAST(1 + (SELECT COUNT(*) FROM totals o WHERE o.week_start = t.week_start AND o.region_id = t.region_id
                          AND o.total_revenue > t.total_revenue) AS INTEGER) AS revenue_rank
    FROM totals t
)
SELECT r.week_start, r.region_id, d.region_name AS city, r.product_id, r.total_orders, r.total_units_sold, r.total_revenue,
       r.revenue_rank, p.revenue_rank AS previous_rank
FROM ranked r JOIN region_dim d ON r.region_id = d.region_id
LEFT JOIN ranked p ON p.week_start = r.week_start - INTERVAL 7 DAY AND p.region_id = r.region_id AND p.product_id = r.product_id
