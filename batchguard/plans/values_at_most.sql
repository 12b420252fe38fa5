-- No present order_total above 1,000,000.
WITH {{single}}
SELECT batch_id, coalesce(mx <= 1000000, true) AS passed, mx AS actual_value FROM s
