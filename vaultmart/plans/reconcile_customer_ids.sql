-- Parties of customer ids in the latest extract: ids sharing a trimmed,
-- lower-cased name and an exact postal code are linked, transitively; the
-- party id is the smallest id of the connected component.
WITH RECURSIVE latest AS (
  SELECT * FROM order_lines WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines)),
ids AS (SELECT DISTINCT customer_id FROM latest WHERE customer_id IS NOT NULL),
keyed AS (
  SELECT DISTINCT customer_id,
         lower(regexp_replace(customer_name, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g')) AS n,
         postal_code AS p
  FROM latest
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND postal_code IS NOT NULL),
edges AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM keyed a JOIN keyed b USING (n, p)),
reach(x, y) AS (
  SELECT x, y FROM edges
  UNION
  SELECT r.x, e.y FROM reach r JOIN edges e ON e.x = r.y),
parties AS (SELECT x AS customer_id, min(y) AS party_id FROM reach GROUP BY x)
SELECT i.customer_id, coalesce(p.party_id, i.customer_id) AS party_id,
       count(*) OVER (PARTITION BY coalesce(p.party_id, i.customer_id)) AS party_size
FROM ids i LEFT JOIN parties p USING (customer_id)
