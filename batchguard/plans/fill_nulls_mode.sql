-- Missing order totals of each batch filled with the most frequent present total, the smallest on ties.
WITH {{present}},
f AS (SELECT batch_id, min(v) FILTER (WHERE top) AS fill
      FROM (SELECT batch_id, v, c, c = max(c) OVER (PARTITION BY batch_id) AS top
            FROM (SELECT batch_id, v, count(*) AS c FROM p GROUP BY ALL)) GROUP BY batch_id)
SELECT batch_id, ingest_seq, order_id, customer_id,
       CASE WHEN (order_total IS NULL OR isnan(order_total)) AND f.fill IS NOT NULL THEN f.fill
            ELSE order_total END AS order_total,
       order_date, units, currency, source_file
FROM raw_orders LEFT JOIN f USING (batch_id)
