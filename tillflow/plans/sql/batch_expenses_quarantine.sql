-- Expenses newer than the 'expenses' mark without a positive amount, with a reason.
WITH mark AS (SELECT timezone('UTC', last_ingestion_time) AS t FROM progress_marks WHERE topic_name = 'expenses')
SELECT expense_id, employee_id, region_id, expense_type, expense_amount, event_time, ingestion_time,
       CASE WHEN expense_amount IS NULL THEN 'null amount' WHEN expense_amount = 0 THEN 'zero amount'
            ELSE 'negative amount' END AS reject_reason
FROM expenses_parsed
WHERE ((SELECT t FROM mark) IS NULL OR ingestion_time > (SELECT t FROM mark))
  AND (expense_amount IS NULL OR expense_amount <= 0)
