-- Least squares with a level for each weekday and one slope, per region, over all days before 2026-01-28 from the first Monday on.
WITH daily AS (
    SELECT region_id, event_date, SUM(amount) AS revenue FROM clean_sales WHERE event_date IS NOT NULL GROUP BY ALL
),
span AS (SELECT MIN(event_date) + CAST((8 - isodow(MIN(event_date))) % 7 AS INT) AS first_day, DATE '2026-01-28' AS as_of FROM daily),
dates AS (SELECT CAST(UNNEST(generate_series(first_day, as_of + 6, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
rows_of_all_days AS (
    SELECT r.region_id, day, day - first_day AS t, isodow(day) AS weekday, COALESCE(revenue, 0) AS revenue, day < as_of AS training
    FROM (SELECT DISTINCT region_id FROM daily, span WHERE event_date >= first_day AND event_date < as_of) r
    CROSS JOIN dates CROSS JOIN span LEFT JOIN daily d ON d.region_id = r.region_id AND d.event_date = day
    WHERE as_of - first_day >= 8
),
means AS (SELECT region_id, weekday, AVG(t) AS mt, AVG(revenue) AS my FROM rows_of_all_days WHERE training GROUP BY ALL),
slopes AS (
    SELECT region_id, SUM((t - mt) * (revenue - my)) / SUM((t - mt) * (t - mt)) AS slope
    FROM rows_of_all_days JOIN means USING (region_id, weekday) WHERE training GROUP BY region_id
)
SELECT region_id, region_name AS city, day AS forecast_date, my + slope * (t - mt) AS forecast_revenue, CAST(revenue AS BIGINT) AS actual_revenue
FROM rows_of_all_days JOIN means USING (region_id, weekday) JOIN slopes USING (region_id) JOIN region_dim USING (region_id)
WHERE NOT training
