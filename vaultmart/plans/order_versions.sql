-- uses: star_schema
-- The order satellite after loading every extract in time order: each
-- extract's dim_order tuple, hashed; a version starts whenever an order's hash
-- differs from its previous present tuple and lasts until the last extract
-- confirming it.
, order_tuples AS (
  SELECT o.extracted_at, o.order_id, o.order_date, o.order_priority, coalesce(r.status, 'Delivered') AS status
  FROM (SELECT extracted_at, order_id, order_date, order_priority
        FROM (SELECT extracted_at, order_id, order_date, order_priority, min(row_id) AS f FROM kept GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY extracted_at, order_id ORDER BY f DESC) = 1) o
  LEFT JOIN (SELECT extracted_at, order_id, min(status) AS status FROM order_returns
             WHERE order_id IS NOT NULL GROUP BY extracted_at, order_id) r
    ON r.extracted_at = o.extracted_at AND r.order_id = o.order_id),
order_hashed AS (
  SELECT *, md5(concat(
      CASE WHEN order_date IS NULL THEN 'N' ELSE length(strftime(order_date, '%Y-%m-%d %H:%M:%S')) || ':' || strftime(order_date, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN order_id IS NULL THEN 'N' ELSE length(order_id::VARCHAR) || ':' || order_id::VARCHAR END,
      CASE WHEN order_priority IS NULL THEN 'N' ELSE length(order_priority) || ':' || order_priority END,
      CASE WHEN status IS NULL THEN 'N' ELSE length(status) || ':' || status END)) AS record_hash
  FROM order_tuples),
order_runs AS (
  SELECT *, sum(CASE WHEN prev_hash IS NOT DISTINCT FROM record_hash THEN 0 ELSE 1 END)
              OVER (PARTITION BY order_id ORDER BY extracted_at) AS run
  FROM (SELECT *, lag(record_hash) OVER (PARTITION BY order_id ORDER BY extracted_at) AS prev_hash
        FROM order_hashed))
SELECT r.order_id, r.order_date, r.order_priority, r.status, r.record_hash, r.extracted_at AS load_dts,
       m.last_seen_dts
FROM order_runs r
JOIN (SELECT order_id, run, max(extracted_at) AS last_seen_dts FROM order_runs GROUP BY ALL) m
  ON m.order_id = r.order_id AND m.run = r.run
WHERE r.prev_hash IS DISTINCT FROM r.record_hash
