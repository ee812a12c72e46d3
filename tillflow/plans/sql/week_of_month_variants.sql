-- Week of month of each clean sale date: default rule and three ISO-week anchors.
WITH dates AS (SELECT DISTINCT event_date AS d FROM clean_sales WHERE event_date IS NOT NULL)
SELECT d AS event_date,
       CAST((day(d) - 1 + isodow(CAST(date_trunc('month', d) AS DATE)) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       CAST(weekofyear(d) - weekofyear(CAST(date_trunc('month', d) AS DATE)) + 1 AS INTEGER) AS wom_first_day,
       CAST(weekofyear(d) - weekofyear(CAST(d - CAST(day(d) + 1 AS INTEGER) AS DATE)) + 1 AS INTEGER) AS wom_prev_month,
       CAST(weekofyear(d) - weekofyear(CASE WHEN d = last_day(d) THEN CAST(d - 1 AS DATE)
                                            ELSE CAST(d - CAST(day(d) + 1 AS INTEGER) AS DATE) END) + 1 AS INTEGER) AS wom_month_end
FROM dates
