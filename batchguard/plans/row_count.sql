-- The row_count of every checked batch.
WITH {{metrics}}
SELECT batch_id, row_count FROM m
