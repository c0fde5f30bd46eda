-- Keys held by more than one row of a sheet within an extract, or NULL keys.
SELECT 'order_lines' AS sheet, extracted_at, CAST(row_id AS VARCHAR) AS key_value, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines d
         WHERE d.extracted_at IS NOT DISTINCT FROM o.extracted_at AND d.row_id IS NOT DISTINCT FROM o.row_id)) AS versions
FROM order_lines o GROUP BY extracted_at, row_id HAVING count(*) > 1 OR row_id IS NULL
UNION ALL
SELECT 'order_returns', extracted_at, CAST(order_id AS VARCHAR), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_returns d
         WHERE d.extracted_at IS NOT DISTINCT FROM o.extracted_at AND d.order_id IS NOT DISTINCT FROM o.order_id))
FROM order_returns o GROUP BY extracted_at, order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'region_managers', extracted_at, region, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM region_managers d
         WHERE d.extracted_at IS NOT DISTINCT FROM o.extracted_at AND d.region IS NOT DISTINCT FROM o.region))
FROM region_managers o GROUP BY extracted_at, region HAVING count(*) > 1 OR region IS NULL
