-- uses: star_schema
-- Sales and profit by region and category with subtotals and a total.
SELECT CASE grouping(region, product_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, product_category, count(*) AS lines,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS sales,
       CAST(coalesce(sum(CAST(profit AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS profit
FROM fact_lines
GROUP BY GROUPING SETS ((region, product_category), (region), ())
