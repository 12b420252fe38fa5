-- Row count against the mean of up to 10 earlier checked batches of the same feed.
WITH {{single}},
h AS (SELECT batch_id, n, count(n) OVER w AS hn, avg(n) OVER w AS hm FROM s
      WINDOW w AS (PARTITION BY source ORDER BY period_start, batch_id
                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT batch_id,
       CASE WHEN hn < 3 OR hm = 0 OR n / hm > 0.9 THEN 'Passed' ELSE 'Anomaly' END AS outcome,
       CASE WHEN hn >= 3 AND hm <> 0 THEN n / hm END AS actual_value
FROM h
