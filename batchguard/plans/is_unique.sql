-- No present order_id occurs twice in the batch.
WITH {{single}}
SELECT s.batch_id, coalesce(keys = singles, true) AS passed,
       CASE WHEN keys > 0 THEN singles / keys END AS actual_value
FROM s LEFT JOIN u1 USING (batch_id)
