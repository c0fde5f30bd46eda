-- uses: star_schema
-- Line chart over the whole wide table.
SELECT order_date, CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DOUBLE) AS sales,
       CAST(coalesce(sum(CAST(profit AS DECIMAL(18,2))), 0) AS DOUBLE) AS profit
FROM wide WHERE order_date IS NOT NULL
GROUP BY order_date
