-- uses: star_schema
-- Orders whose return status in one extract's dim_order differs from the
-- previous extract's; orders missing from either extract are not listed.
, extracts AS (
  SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS prev
  FROM (SELECT DISTINCT extracted_at FROM order_lines WHERE extracted_at IS NOT NULL)),
per_extract AS (
  SELECT o.extracted_at, o.order_id, coalesce(r.status, 'Delivered') AS status
  FROM (SELECT DISTINCT extracted_at, order_id FROM kept) o
  LEFT JOIN (SELECT extracted_at, order_id, min(status) AS status FROM order_returns
             WHERE order_id IS NOT NULL GROUP BY extracted_at, order_id) r
    ON r.extracted_at = o.extracted_at AND r.order_id = o.order_id)
SELECT n.extracted_at, n.order_id, o.status AS old_status, n.status AS new_status
FROM per_extract n
JOIN extracts e ON e.extracted_at = n.extracted_at
JOIN per_extract o ON o.extracted_at = e.prev AND o.order_id = n.order_id
WHERE o.status <> n.status
