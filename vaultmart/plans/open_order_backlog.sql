-- Orders of the latest extract with unshipped lines.
WITH cur AS (SELECT DISTINCT * FROM order_lines WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines))
SELECT order_id, (array_agg(order_date ORDER BY row_id))[1] AS order_date, count(*) AS open_lines,
       CAST(date_sub('day', (array_agg(order_date ORDER BY row_id))[1], any_value(extracted_at)) AS INTEGER) AS days_open
FROM cur WHERE ship_date IS NULL GROUP BY order_id
