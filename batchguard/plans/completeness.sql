-- The completeness of every checked batch.
WITH {{metrics}}
SELECT batch_id, completeness FROM m
