-- uses: star_schema
-- Daily sales and profit with running totals.
, daily AS (
  SELECT order_date, coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS s,
         coalesce(sum(CAST(profit AS DECIMAL(18,2))), 0) AS p
  FROM wide WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, CAST(s AS DECIMAL(18,2)) AS sales, CAST(p AS DECIMAL(18,2)) AS profit,
       CAST(sum(s) OVER (ORDER BY order_date) AS DECIMAL(20,2)) AS running_sales,
       CAST(sum(p) OVER (ORDER BY order_date) AS DECIMAL(20,2)) AS running_profit
FROM daily
