-- Per context, feed and rule: batches checked, failed, anomalous, issue rate, latest issue period.
WITH {{outcomes}}
SELECT b.context, b.source, oc.rule_name, CAST(count(*) AS BIGINT) AS batches_checked,
       CAST(count(*) FILTER (WHERE oc.outcome = 'Failed') AS BIGINT) AS failed_batches,
       CAST(count(*) FILTER (WHERE oc.outcome = 'Anomaly') AS BIGINT) AS anomaly_batches,
       max(b.period_start) FILTER (WHERE oc.outcome IN ('Failed', 'Anomaly')) AS last_issue_period,
       count(*) FILTER (WHERE oc.outcome IN ('Failed', 'Anomaly')) / count(*) AS issue_rate
FROM outcomes oc JOIN b USING (batch_id)
GROUP BY ALL
