-- Row changes of one ledger merge: inserts, and pre- and post-images of changed keys.
WITH mark AS (SELECT timezone('UTC', last_ingestion_time) AS t FROM progress_marks WHERE topic_name = 'sale_ledger'),
src AS (
    SELECT DISTINCT ON (sale_id, sale_date) sale_id, product_id, amount, sale_date,
           timezone('UTC', ingestion_time) AS ingestion_time
    FROM sale_updates
    WHERE (SELECT t FROM mark) IS NULL OR timezone('UTC', ingestion_time) > (SELECT t FROM mark)
    ORDER BY sale_id, sale_date, ingestion_time DESC
),
led AS (SELECT sale_id, product_id, amount, sale_date, timezone('UTC', ingestion_time) AS ingestion_time FROM sale_ledger),
j AS (
    SELECT s.*, l.sale_id AS old_id, l.product_id AS old_product_id, l.amount AS old_amount,
           l.ingestion_time AS old_ingestion_time
    FROM src s LEFT JOIN led l ON l.sale_id = s.sale_id AND l.sale_date = s.sale_date
)
SELECT sale_id, product_id, amount, sale_date, ingestion_time, 'insert' AS _change_type FROM j WHERE old_id IS NULL
UNION ALL
SELECT sale_id, old_product_id, old_amount, sale_date, old_ingestion_time, 'update_preimage' FROM j
WHERE old_id IS NOT NULL AND (product_id IS DISTINCT FROM old_product_id OR amount IS DISTINCT FROM old_amount
                              OR ingestion_time IS DISTINCT FROM old_ingestion_time)
UNION ALL
SELECT sale_id, product_id, amount, sale_date, ingestion_time, 'update_postimage' FROM j
WHERE old_id IS NOT NULL AND (product_id IS DISTINCT FROM old_product_id OR amount IS DISTINCT FROM old_amount
                              OR ingestion_time IS DISTINCT FROM old_ingestion_time)
