-- Oldest order at most 900 hours before the check time.
WITH {{single}}
SELECT batch_id, coalesce(oldest >= checked_at - INTERVAL 900 HOUR, false) AS passed,
       (epoch_us(checked_at) - epoch_us(oldest)) / 3600000000.0 AS actual_value FROM s
