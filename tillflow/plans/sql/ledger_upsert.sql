-- The sale ledger after merging incoming rows newer than its mark, latest per key.
WITH mark AS (SELECT timezone('UTC', last_ingestion_time) AS t FROM progress_marks WHERE topic_name = 'sale_ledger'),
src AS (
    SELECT DISTINCT ON (sale_id, sale_date) sale_id, product_id, amount, sale_date,
           timezone('UTC', ingestion_time) AS ingestion_time
    FROM sale_updates
    WHERE (SELECT t FROM mark) IS NULL OR timezone('UTC', ingestion_time) > (SELECT t FROM mark)
    ORDER BY sale_id, sale_date, ingestion_time DESC
),
led AS (SELECT sale_id, product_id, amount, sale_date, timezone('UTC', ingestion_time) AS ingestion_time FROM sale_ledger)
SELECT COALESCE(s.sale_id, l.sale_id) AS sale_id,
       CASE WHEN s.sale_id IS NOT NULL THEN s.product_id ELSE l.product_id END AS product_id,
       CASE WHEN s.sale_id IS NOT NULL THEN s.amount ELSE l.amount END AS amount,
       COALESCE(s.sale_date, l.sale_date) AS sale_date,
       CASE WHEN s.sale_id IS NOT NULL THEN s.ingestion_time ELSE l.ingestion_time END AS ingestion_time
FROM led l FULL OUTER JOIN src s ON l.sale_id = s.sale_id AND l.sale_date = s.sale_date
