-- Unbroken runs of landed offsets per topic and partition, with the offsets missing before each.
WITH landed AS (
    SELECT DISTINCT topic, "partition", "offset", broker_time FROM (
        SELECT topic, "partition", "offset", broker_time FROM sales_src
        UNION ALL SELECT topic, "partition", "offset", broker_time FROM expenses_src
        UNION ALL SELECT topic, "partition", "offset", broker_time FROM employees_src
        UNION ALL SELECT topic, "partition", "offset", broker_time FROM regions_src)
),
islands AS (
    SELECT *, "offset" - ROW_NUMBER() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS island FROM landed
),
ranges AS (
    SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset, COUNT(*) AS record_count,
           MIN(broker_time) AS first_broker_time, MAX(broker_time) AS last_broker_time
    FROM islands GROUP BY topic, "partition", island
)
SELECT topic, "partition", first_offset, last_offset, record_count,
       COALESCE(first_offset - LAG(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1, 0) AS missing_before,
       first_broker_time, last_broker_time
FROM ranges
