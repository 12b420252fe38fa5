-- The mean_total of every checked batch.
WITH {{metrics}}
SELECT batch_id, mean_total FROM m
