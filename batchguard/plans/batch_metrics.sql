-- Rows, completeness, mean and population deviation of totals, distinct customers.
WITH {{metrics}}
SELECT batch_id, row_count, completeness, mean_total, stddev_total, distinct_customers FROM m
