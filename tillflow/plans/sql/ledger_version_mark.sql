-- Control table with the ledger's feed mark moved to the newest consumed version and time.
WITH marks AS (
    SELECT topic_name, timezone('UTC', last_ingestion_time) AS t, last_version AS v FROM progress_marks
),
feed AS (
    SELECT MAX(_commit_version) AS nv, MAX(timezone('UTC', ingestion_time)) AS nt FROM ledger_feed
    WHERE (SELECT v FROM marks WHERE topic_name = 'sale_ledger') IS NULL
       OR _commit_version > (SELECT v FROM marks WHERE topic_name = 'sale_ledger')
),
batch AS (SELECT 'sale_ledger' AS topic_name, nt, nv FROM feed)
SELECT COALESCE(m.topic_name, b.topic_name) AS topic_name,
       CASE WHEN b.nt IS NOT NULL AND (m.t IS NULL OR b.nt > m.t) THEN b.nt ELSE m.t END AS last_ingestion_time,
       CASE WHEN b.nv IS NOT NULL AND (m.v IS NULL OR b.nv > m.v) THEN b.nv ELSE m.v END AS last_version
FROM marks m FULL OUTER JOIN batch b ON m.topic_name = b.topic_name
WHERE m.topic_name IS NOT NULL OR b.nt IS NOT NULL OR b.nv IS NOT NULL
