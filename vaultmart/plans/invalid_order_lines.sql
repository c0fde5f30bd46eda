-- Order line pairs (extract, row id) that staging rejects: a missing key in
-- any row of the pair, else rows of the pair that differ in some column.
WITH pairs AS (
  SELECT extracted_at, row_id, count(*) AS copies,
         bool_or(row_id IS NULL OR order_id IS NULL OR order_date IS NULL OR customer_id IS NULL) AS missing
  FROM order_lines GROUP BY extracted_at, row_id),
versions AS (
  SELECT extracted_at, row_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_lines)
  GROUP BY extracted_at, row_id)
SELECT p.extracted_at, p.row_id,
       CASE WHEN p.missing THEN 'missing_key' ELSE 'conflict' END AS reason,
       p.copies
FROM pairs p JOIN versions v
  ON v.extracted_at IS NOT DISTINCT FROM p.extracted_at AND v.row_id IS NOT DISTINCT FROM p.row_id
WHERE p.missing OR v.n > 1
