-- Newest order at most 24 hours before the check time.
WITH {{single}}
SELECT batch_id, coalesce(newest >= checked_at - INTERVAL 24 HOUR, false) AS passed,
       (epoch_us(checked_at) - epoch_us(newest)) / 3600000000.0 AS actual_value FROM s
