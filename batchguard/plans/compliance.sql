-- More than 95% of rows carry a present order_total within [0, 1,000,000].
WITH {{single}}
SELECT batch_id, coalesce(n > 0 AND comply / n > 0.95, false) AS passed,
       CASE WHEN n > 0 THEN comply / n END AS actual_value FROM s
