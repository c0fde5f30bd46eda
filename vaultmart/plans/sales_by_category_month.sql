-- uses: star_schema
-- Category bar chart over the whole wide table.
SELECT category, order_month, CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DOUBLE) AS sales
FROM wide WHERE category IS NOT NULL AND order_month IS NOT NULL
GROUP BY category, order_month
