-- uses: star_schema
-- Sales, profit, orders and returned orders per region manager and month.
SELECT l.manager, CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(coalesce(sum(CAST(l.sales AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS sales,
       CAST(coalesce(sum(CAST(l.profit AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS profit,
       count(DISTINCT l.order_id) AS orders,
       count(DISTINCT l.order_id) FILTER (WHERE o.status <> 'Delivered') AS returned_orders
FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id
GROUP BY ALL
