-- Lines of the latest extract against the lowest and highest list price of their product on the price sheet in force.
WITH one AS (
  SELECT row_id, order_id, product_name, unit_price, order_date FROM order_lines
  WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines)
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY order_id NULLS FIRST, product_name NULLS FIRST, unit_price NULLS FIRST) = 1),
dated AS (
  SELECT *, coalesce((SELECT max(extracted_at) FROM product_prices p WHERE p.extracted_at <= one.order_date),
                     (SELECT min(extracted_at) FROM product_prices)) AS price_sheet
  FROM one),
ranges AS (
  SELECT extracted_at, lower(trim(product_name)) AS name, min(unit_price) AS lowest_price, max(unit_price) AS highest_price
  FROM product_prices WHERE unit_price IS NOT NULL GROUP BY ALL)
SELECT row_id, order_id, product_name, unit_price, price_sheet, lowest_price, highest_price,
       CASE WHEN unit_price IS NULL OR lowest_price IS NULL THEN 'unknown' WHEN unit_price < lowest_price THEN 'below' ELSE 'above' END AS finding
FROM dated LEFT JOIN ranges r ON r.extracted_at = price_sheet AND r.name = lower(trim(product_name))
WHERE unit_price IS NULL OR lowest_price IS NULL OR unit_price < lowest_price OR unit_price > highest_price
