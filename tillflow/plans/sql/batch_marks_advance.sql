-- Control table after one incremental load of sales, expenses and employees.
WITH marks AS (
    SELECT topic_name, timezone('UTC', last_ingestion_time) AS mark, last_version FROM progress_marks
),
batch AS (
    SELECT 'sales' AS topic_name, MAX(ingestion_time) AS b FROM sales_parsed
    WHERE ingestion_time > COALESCE((SELECT mark FROM marks WHERE topic_name = 'sales'), TIMESTAMP '0001-01-01')
    UNION ALL
    SELECT 'expenses', MAX(ingestion_time) FROM expenses_parsed
    WHERE ingestion_time > COALESCE((SELECT mark FROM marks WHERE topic_name = 'expenses'), TIMESTAMP '0001-01-01')
    UNION ALL
    SELECT 'employees', MAX(ingestion_time) FROM employees_parsed
    WHERE ingestion_time > COALESCE((SELECT mark FROM marks WHERE topic_name = 'employees'), TIMESTAMP '0001-01-01')
)
SELECT COALESCE(m.topic_name, b.topic_name) AS topic_name,
       CASE WHEN b.b IS NOT NULL AND (m.mark IS NULL OR b.b > m.mark) THEN b.b ELSE m.mark END AS last_ingestion_time,
       m.last_version
FROM marks m FULL OUTER JOIN batch b ON m.topic_name = b.topic_name
WHERE m.topic_name IS NOT NULL OR b.b IS NOT NULL
