-- Whether each checked batch needs a diagnosis and whether it may be published.
WITH {{outcomes}}
SELECT batch_id, failed_rules > 0 OR anomalies_detected > 0 AS needs_diagnosis,
       failed_rules = 0 AS publishable
FROM summary
