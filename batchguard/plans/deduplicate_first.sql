-- Per batch and order_id (NULLs one group), the first arriving row by ingest sequence.
SELECT batch_id, order_id, ingest_seq, customer_id, order_total, order_date, units, currency,
       source_file
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, order_id ORDER BY ingest_seq ASC) AS rn
      FROM raw_orders)
WHERE rn = 1
