-- Missing order totals set to 0.
SELECT batch_id, ingest_seq, order_id, customer_id,
       CASE WHEN order_total IS NULL OR isnan(order_total) THEN 0.0 ELSE order_total END AS order_total,
       order_date, units, currency, source_file
FROM raw_orders
