-- Rows whose present total lies within 3 sample deviations of the batch mean.
WITH {{present}}
SELECT batch_id, ingest_seq, order_id, customer_id, order_total, order_date, units, currency, source_file FROM raw_orders JOIN q USING (batch_id)
WHERE order_total IS NOT NULL AND NOT isnan(order_total)
  AND (sd IS NULL OR sd = 0 OR abs(order_total - mean) <= 3 * sd)
