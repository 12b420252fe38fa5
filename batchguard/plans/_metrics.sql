-- Fragment: profile of every checked batch.
b AS (SELECT * FROM load_batches WHERE checked_at IS NOT NULL),
m AS (SELECT b.batch_id, b.source, b.period_start,
             CAST(count(o.batch_id) AS BIGINT) AS row_count,
             CASE WHEN count(o.batch_id) > 0 THEN
               count(o.batch_id) FILTER (WHERE o.order_total IS NOT NULL AND NOT isnan(o.order_total))
               / count(o.batch_id) END AS completeness,
             avg(CASE WHEN NOT isnan(o.order_total) THEN o.order_total END) AS mean_total,
             stddev_pop(CASE WHEN NOT isnan(o.order_total) THEN o.order_total END) AS stddev_total,
             CAST(count(DISTINCT o.customer_id) AS BIGINT) AS distinct_customers
      FROM b LEFT JOIN raw_orders o USING (batch_id) GROUP BY ALL)
