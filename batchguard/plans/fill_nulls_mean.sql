-- Missing order totals of each batch filled with the batch mean.
WITH {{present}}, f AS (SELECT batch_id, mean AS fill FROM q)
SELECT batch_id, ingest_seq, order_id, customer_id,
       CASE WHEN (order_total IS NULL OR isnan(order_total)) AND f.fill IS NOT NULL THEN f.fill
            ELSE order_total END AS order_total,
       order_date, units, currency, source_file
FROM raw_orders LEFT JOIN f USING (batch_id)
