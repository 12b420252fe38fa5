-- Fragment: present totals per batch with their rank, and per-batch counts.
p AS (SELECT batch_id, order_total AS v,
             row_number() OVER (PARTITION BY batch_id ORDER BY order_total) AS rk,
             count(*) OVER (PARTITION BY batch_id) AS np
      FROM raw_orders WHERE order_total IS NOT NULL AND NOT isnan(order_total)),
q AS (SELECT batch_id,
             max(v) FILTER (WHERE rk = greatest(1, CAST(ceil(0.25 * np) AS BIGINT))) AS q1,
             max(v) FILTER (WHERE rk = greatest(1, CAST(ceil(0.5 * np) AS BIGINT))) AS med,
             max(v) FILTER (WHERE rk = greatest(1, CAST(ceil(0.75 * np) AS BIGINT))) AS q3,
             avg(v) AS mean, stddev_samp(v) AS sd
      FROM p GROUP BY batch_id)
