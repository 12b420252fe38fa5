-- Fragment: outcome of every enabled check rule for every checked batch.
b AS (SELECT * FROM load_batches WHERE checked_at IS NOT NULL),
r AS (SELECT * FROM quality_rules WHERE enabled AND rule_kind NOT LIKE 'metric%'),
o AS (SELECT raw_orders.*,
             CASE WHEN isnan(order_total) THEN NULL ELSE order_total END AS tot,
             coalesce(regexp_full_match(trim(units, ' ' || chr(9)), '[+-]?[0-9]+')
                      AND TRY_CAST(trim(units, ' ' || chr(9)) AS INTEGER) IS NOT NULL, false) AS units_ok
      FROM raw_orders),
br AS (SELECT b.batch_id, b.source, b.period_start, b.checked_at, r.rule_id, r.rule_name,
              r.rule_kind, r.columns, r.lower_bound, r.upper_bound, r.threshold,
              r.max_age_hours, r.freshness_mode
       FROM b JOIN r ON r.context = b.context),
cnt AS (SELECT b.batch_id, b.source, b.period_start, count(o.batch_id) AS n
        FROM b LEFT JOIN o USING (batch_id) GROUP BY ALL),
hist AS (SELECT batch_id, n, count(n) OVER w AS hn, avg(n) OVER w AS hm FROM cnt
         WINDOW w AS (PARTITION BY source ORDER BY period_start, batch_id
                      ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)),
agg AS (SELECT br.batch_id, br.rule_id, count(o.batch_id) AS n,
               count(o.batch_id) FILTER (WHERE CASE br.columns[1]
                   WHEN 'order_id' THEN o.order_id IS NOT NULL
                   WHEN 'customer_id' THEN o.customer_id IS NOT NULL
                   WHEN 'order_total' THEN o.tot IS NOT NULL
                   ELSE true END) AS complete_n,
               min(o.tot) AS mn, max(o.tot) AS mx,
               count(o.batch_id) FILTER (WHERE CASE WHEN br.columns[1] = 'units' THEN o.units_ok
                   ELSE o.tot IS NOT NULL
                        AND (br.lower_bound IS NULL OR isnan(br.lower_bound) OR o.tot >= br.lower_bound)
                        AND (br.upper_bound IS NULL OR isnan(br.upper_bound) OR o.tot <= br.upper_bound)
                   END) AS comply_n,
               max(o.order_date) AS newest, min(o.order_date) AS oldest
        FROM br LEFT JOIN o ON o.batch_id = br.batch_id GROUP BY ALL),
uq AS (SELECT batch_id, rule_id, count(*) AS keys, count(*) FILTER (WHERE c = 1) AS singles
       FROM (SELECT br.batch_id, br.rule_id, o.order_id,
                    CASE WHEN len(br.columns) = 2 THEN o.customer_id END AS cid, count(*) AS c
             FROM br JOIN o ON o.batch_id = br.batch_id
             WHERE br.rule_kind = 'is_unique' AND o.order_id IS NOT NULL
               AND (len(br.columns) = 1 OR o.customer_id IS NOT NULL)
             GROUP BY ALL)
       GROUP BY ALL),
outcomes AS (
  SELECT br.batch_id, br.rule_id, br.rule_name, br.rule_kind,
    CASE br.rule_kind
      WHEN 'is_complete' THEN CASE WHEN a.complete_n = a.n THEN 'Passed' ELSE 'Failed' END
      WHEN 'is_unique' THEN CASE WHEN coalesce(uq.keys, 0) = coalesce(uq.singles, 0)
                                 THEN 'Passed' ELSE 'Failed' END
      WHEN 'values_at_least' THEN CASE WHEN a.mn IS NULL OR a.mn >= br.lower_bound
                                       THEN 'Passed' ELSE 'Failed' END
      WHEN 'values_at_most' THEN CASE WHEN a.mx IS NULL OR a.mx <= br.upper_bound
                                      THEN 'Passed' ELSE 'Failed' END
      WHEN 'compliance' THEN CASE WHEN a.n > 0 AND a.comply_n / a.n > br.threshold
                                  THEN 'Passed' ELSE 'Failed' END
      WHEN 'row_count_ratio' THEN CASE WHEN h.hn < 3 OR h.hm = 0 OR h.n / h.hm > br.threshold
                                       THEN 'Passed' ELSE 'Anomaly' END
      WHEN 'freshness' THEN CASE WHEN (CASE WHEN br.freshness_mode = 'all' THEN a.oldest ELSE a.newest END)
                                      >= br.checked_at - to_microseconds(CAST(round(br.max_age_hours * 3600000000) AS BIGINT))
                                 THEN 'Passed' ELSE 'Failed' END
    END AS outcome,
    CAST(CASE br.rule_kind
      WHEN 'is_complete' THEN CASE WHEN a.n > 0 THEN a.complete_n / a.n END
      WHEN 'is_unique' THEN CASE WHEN uq.keys > 0 THEN uq.singles / uq.keys END
      WHEN 'values_at_least' THEN a.mn
      WHEN 'values_at_most' THEN a.mx
      WHEN 'compliance' THEN CASE WHEN a.n > 0 THEN a.comply_n / a.n END
      WHEN 'row_count_ratio' THEN CASE WHEN h.hn >= 3 AND h.hm <> 0 THEN h.n / h.hm END
      WHEN 'freshness' THEN (epoch_us(br.checked_at)
          - epoch_us(CASE WHEN br.freshness_mode = 'all' THEN a.oldest ELSE a.newest END)) / 3600000000.0
    END AS DOUBLE) AS actual_value
  FROM br JOIN agg a USING (batch_id, rule_id) JOIN hist h USING (batch_id)
  LEFT JOIN uq USING (batch_id, rule_id)),
summary AS (
  SELECT b.batch_id, b.context,
         CAST(count(oc.rule_id) AS BIGINT) AS total_rules,
         CAST(count(oc.rule_id) FILTER (WHERE oc.outcome = 'Passed') AS BIGINT) AS passed_rules,
         CAST(count(oc.rule_id) FILTER (WHERE oc.outcome = 'Failed') AS BIGINT) AS failed_rules,
         CAST(count(oc.rule_id) FILTER (WHERE oc.outcome = 'Anomaly') AS BIGINT) AS anomalies_detected
  FROM b LEFT JOIN outcomes oc USING (batch_id) GROUP BY ALL)
