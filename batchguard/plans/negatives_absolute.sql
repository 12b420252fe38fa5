-- Negative totals replaced by their magnitude.
SELECT batch_id, ingest_seq, order_id, customer_id,
       CASE WHEN order_total < 0 THEN -order_total ELSE order_total END AS order_total,
       order_date, units, currency, source_file
FROM raw_orders
