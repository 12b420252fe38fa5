-- Current decision per batch in the incident log.
SELECT batch_id, incident_id, logged_at, context, source, outcome, upper(trim(outcome)) AS status,
       route, root_cause, severity, fix_type, rows_before, rows_after, log_rows
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY logged_at DESC, incident_id DESC) AS rn,
             CAST(count(*) OVER (PARTITION BY batch_id) AS BIGINT) AS log_rows
      FROM past_incidents)
WHERE rn = 1
