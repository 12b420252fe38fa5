-- The stddev_total of every checked batch.
WITH {{metrics}}
SELECT batch_id, stddev_total FROM m
