-- uses: star_schema
-- Dashboard filter choices in text order.
, options AS (
  SELECT DISTINCT 'month' AS filter, order_month AS value FROM wide WHERE order_month IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category FROM wide WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'segment', customer_segment FROM wide WHERE customer_segment IS NOT NULL)
SELECT filter, value, CAST(row_number() OVER (PARTITION BY filter ORDER BY value) AS INTEGER) AS position
FROM options
