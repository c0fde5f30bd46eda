-- Customers with several addresses in the latest extract.
WITH cur AS (SELECT DISTINCT * FROM order_lines WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines)),
addr AS (SELECT customer_id, region, state_or_province, city, postal_code, min(row_id) AS f FROM cur GROUP BY ALL)
SELECT customer_id, count(*) AS addresses,
       (array_agg(city ORDER BY f))[1] AS first_city,
       (array_agg(state_or_province ORDER BY f DESC))[1] AS current_state,
       (array_agg(city ORDER BY f DESC))[1] AS current_city
FROM addr GROUP BY customer_id HAVING count(*) >= 2
