-- Recurring causes per context from the deduplicated incident log.
WITH i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY logged_at DESC) AS rn
                          FROM past_incidents) WHERE rn = 1)
SELECT context, lower(trim(root_cause)) AS cause, CAST(count(*) AS BIGINT) AS incidents,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen,
       CAST(count(*) FILTER (WHERE route = 'fix') AS BIGINT) AS fix_attempts,
       CAST(count(*) FILTER (WHERE route = 'fix' AND upper(outcome) = 'SUCCESS') AS BIGINT) AS fix_successes,
       CASE WHEN count(*) FILTER (WHERE route = 'fix') > 0 THEN
         count(*) FILTER (WHERE route = 'fix' AND upper(outcome) = 'SUCCESS')
         / count(*) FILTER (WHERE route = 'fix') END AS fix_success_rate
FROM i GROUP BY ALL
