-- Fragment: per checked batch aggregates for the single-rule checks.
b AS (SELECT * FROM load_batches WHERE checked_at IS NOT NULL),
o AS (SELECT raw_orders.*, CASE WHEN isnan(order_total) THEN NULL ELSE order_total END AS tot,
             coalesce(regexp_full_match(trim(units, ' ' || chr(9)), '[+-]?[0-9]+')
                      AND TRY_CAST(trim(units, ' ' || chr(9)) AS INTEGER) IS NOT NULL, false) AS units_ok
      FROM raw_orders),
s AS (SELECT b.batch_id, b.source, b.period_start, b.checked_at, count(o.batch_id) AS n,
             count(o.order_id) AS ids, min(o.tot) AS mn, max(o.tot) AS mx,
             count(o.batch_id) FILTER (WHERE o.tot BETWEEN 0 AND 1000000) AS comply,
             count(o.batch_id) FILTER (WHERE o.units_ok) AS units_ok,
             max(o.order_date) AS newest, min(o.order_date) AS oldest
      FROM b LEFT JOIN o USING (batch_id) GROUP BY ALL),
u1 AS (SELECT batch_id, count(*) AS keys, count(*) FILTER (WHERE c = 1) AS singles
       FROM (SELECT batch_id, order_id, count(*) AS c FROM o WHERE order_id IS NOT NULL GROUP BY ALL)
       GROUP BY ALL),
u2 AS (SELECT batch_id, count(*) AS keys, count(*) FILTER (WHERE c = 1) AS singles
       FROM (SELECT batch_id, customer_id, order_id, count(*) AS c FROM o
             WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL)
       GROUP BY ALL)
