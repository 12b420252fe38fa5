-- No row of the batch lacks an order_id.
WITH {{single}}
SELECT batch_id, ids = n AS passed, CASE WHEN n > 0 THEN ids / n END AS actual_value FROM s
