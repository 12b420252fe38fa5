-- Metric values against the mean and sample deviation of up to 10 earlier batches of the feed.
WITH {{metrics}},
l AS (SELECT batch_id, source, period_start, metric, value FROM (
        SELECT batch_id, source, period_start, 'row_count' AS metric, CAST(row_count AS DOUBLE) AS value FROM m
        UNION ALL SELECT batch_id, source, period_start, 'completeness', completeness FROM m
        UNION ALL SELECT batch_id, source, period_start, 'mean_total', mean_total FROM m
        UNION ALL SELECT batch_id, source, period_start, 'stddev_total', stddev_total FROM m
        UNION ALL SELECT batch_id, source, period_start, 'distinct_customers',
                         CAST(distinct_customers AS DOUBLE) FROM m)),
h AS (SELECT *, count(value) OVER w AS hn, avg(value) OVER w AS hm, stddev_samp(value) OVER w AS hs
      FROM l WINDOW w AS (PARTITION BY source, metric ORDER BY period_start, batch_id
                          ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT batch_id, metric, value,
       CASE WHEN hn >= 3 THEN hm END AS baseline_mean,
       CASE WHEN hn >= 3 THEN hs END AS baseline_sd,
       coalesce(hn >= 3 AND value IS NOT NULL AND
                CASE WHEN hs = 0 THEN abs(value - hm) > 0 ELSE abs(value - hm) > 3 * hs END, false)
         AS flagged
FROM h
