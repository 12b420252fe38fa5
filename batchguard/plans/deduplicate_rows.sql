-- One copy of each distinct row.
SELECT DISTINCT batch_id, ingest_seq, order_id, customer_id, order_total, order_date, units, currency, source_file FROM raw_orders
