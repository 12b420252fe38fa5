-- No present order_total below 0.
WITH {{single}}
SELECT batch_id, coalesce(mn >= 0, true) AS passed, mn AS actual_value FROM s
