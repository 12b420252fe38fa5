-- Rows whose present total lies within the batch's exact interquartile fences, k = 1.5.
WITH {{present}}
SELECT batch_id, ingest_seq, order_id, customer_id, order_total, order_date, units, currency, source_file FROM raw_orders JOIN q USING (batch_id)
WHERE order_total BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AND NOT isnan(order_total)
