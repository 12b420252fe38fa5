-- The distinct_customers of every checked batch.
WITH {{metrics}}
SELECT batch_id, distinct_customers FROM m
