-- Per topic: distinct records, newest broker and payload times, records without a key.
WITH recs AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time, "key" IS NULL AS null_key,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' AND json_type(decode(value), '$.ingestion_time') = 'VARCHAR'
                THEN try_strptime(json_extract_string(decode(value), '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS ingestion_time
    FROM sales_messages
    UNION ALL
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp"), "key" IS NULL,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' AND json_type(decode(value), '$.ingestion_time') = 'VARCHAR'
                THEN try_strptime(json_extract_string(decode(value), '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END
    FROM expense_messages
    UNION ALL
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp"), "key" IS NULL,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' AND json_type(decode(value), '$.ingestion_time') = 'VARCHAR'
                THEN try_strptime(json_extract_string(decode(value), '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END
    FROM employee_messages
    UNION ALL
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp"), "key" IS NULL,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' AND json_type(decode(value), '$.ingestion_time') = 'VARCHAR'
                THEN try_strptime(json_extract_string(decode(value), '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END
    FROM region_messages
),
distinct_recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM recs)
SELECT topic, CAST(COUNT(*) AS BIGINT) AS record_count, MAX(broker_time) AS last_broker_time,
       MAX(ingestion_time) AS last_ingestion_time, CAST(COUNT(*) FILTER (WHERE null_key) AS BIGINT) AS null_keys
FROM distinct_recs GROUP BY topic
