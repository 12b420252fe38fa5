-- Rows with a present, non-negative total.
SELECT batch_id, ingest_seq, order_id, customer_id, order_total, order_date, units, currency, source_file FROM raw_orders WHERE order_total >= 0 AND NOT isnan(order_total)
