-- Rule outcome counts by kind per checked batch.
WITH {{outcomes}}
SELECT batch_id, total_rules, passed_rules, failed_rules, anomalies_detected FROM summary
