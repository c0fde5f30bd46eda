-- Lines of the latest extract shipping before their order or over 30 days after.
WITH cur AS (SELECT DISTINCT * FROM order_lines WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines)),
d AS (SELECT row_id, order_id, CAST(date_sub('day', order_date, ship_date) AS INTEGER) AS days FROM cur)
SELECT row_id, order_id, days, CASE WHEN days < 0 THEN 'ships_before_order' ELSE 'ships_late' END AS anomaly
FROM d WHERE days < 0 OR days > 30
