-- Each key's newest feed row up to the version consumed last, deleted keys left out.
WITH seen AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_id, sale_date ORDER BY _commit_version DESC) AS n
    FROM ledger_feed
    WHERE _change_type IN ('insert', 'update_postimage', 'delete')
      AND _commit_version <= (SELECT last_version FROM progress_marks WHERE topic_name = 'sale_ledger')
)
SELECT sale_id, product_id, amount, sale_date, ingestion_time, _commit_version AS last_changed_version
FROM seen WHERE n = 1 AND _change_type <> 'delete'
