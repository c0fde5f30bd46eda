-- Returns of orders missing from their extract, and line regions without a manager.
SELECT 'returns.order_id' AS relation, extracted_at, CAST(order_id AS VARCHAR) AS key_value, count(*) AS child_rows
FROM order_returns r
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.extracted_at = r.extracted_at AND l.order_id = r.order_id)
GROUP BY extracted_at, order_id
UNION ALL
SELECT 'lines.region', extracted_at, region, count(*)
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM region_managers m WHERE m.extracted_at = l.extracted_at AND m.region = l.region)
GROUP BY extracted_at, region
