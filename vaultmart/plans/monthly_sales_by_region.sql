-- uses: star_schema
-- Sales, profit, lines and orders per calendar month, region and manager.
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       l.region, l.manager, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       CAST(coalesce(sum(CAST(l.sales AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS sales,
       CAST(coalesce(sum(CAST(l.profit AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS profit
FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id
GROUP BY ALL
