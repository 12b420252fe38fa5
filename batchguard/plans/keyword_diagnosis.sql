-- Keyword fallback diagnosis of every distinct reply.
SELECT reply_id,
       CASE WHEN contains(lower(t), 'null') OR contains(lower(t), 'missing') THEN 'Missing or null values detected'
            WHEN contains(lower(t), 'negative') THEN 'Negative values in non-negative field'
            WHEN contains(lower(t), 'duplicate') THEN 'Duplicate records detected'
            WHEN contains(lower(t), 'schema') OR contains(lower(t), 'type') THEN 'Schema or data type mismatch'
            ELSE 'Unable to parse' END AS root_cause,
       'medium' AS severity, 'ALERT_ONLY' AS recommended_action, 0.3 AS confidence_score,
       CAST(NULL AS VARCHAR) AS fix_type
FROM (SELECT DISTINCT reply_id, reply_text AS t FROM diagnosis_replies)
