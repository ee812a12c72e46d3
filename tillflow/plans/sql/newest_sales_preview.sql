-- The twenty strict clean sales with the greatest ids from a load of all records.
SELECT sales_id, employee_id, region_id, product_id, quantity, amount, event_time
FROM sales_one_per_id
WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL
  AND product_id IS NOT NULL AND quantity > 0 AND amount > 0
ORDER BY sales_id DESC
LIMIT 20
