-- Net change of ledger amount per sale date over feed versions after the consumed one.
WITH v AS (SELECT last_version AS v FROM progress_marks WHERE topic_name = 'sale_ledger')
SELECT sale_date,
       CAST(SUM(CASE WHEN _change_type IN ('insert', 'update_postimage') THEN amount
                     WHEN _change_type IN ('update_preimage', 'delete') THEN -amount END) AS BIGINT) AS total_sale
FROM ledger_feed
WHERE (SELECT v FROM v) IS NULL OR _commit_version > (SELECT v FROM v)
GROUP BY sale_date
