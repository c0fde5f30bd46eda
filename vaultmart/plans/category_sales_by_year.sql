-- uses: star_schema
-- Yearly sales and profit per category with growth over the previous year.
, yearly AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, l.product_category,
         coalesce(sum(CAST(l.sales AS DECIMAL(18,2))), 0) AS s,
         coalesce(sum(CAST(l.profit AS DECIMAL(18,2))), 0) AS p
  FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id
  GROUP BY ALL)
SELECT y.year, y.product_category, CAST(y.s AS DECIMAL(18,2)) AS sales, CAST(y.p AS DECIMAL(18,2)) AS profit,
       CAST((y.s - b.s) / nullif(b.s, 0) AS DOUBLE) AS sales_growth
FROM yearly y LEFT JOIN yearly b ON b.year = y.year - 1 AND b.product_category = y.product_category
