-- uses: star_schema
-- Returned orders, return rate and returned sales per region manager.
SELECT l.region, l.manager, count(DISTINCT l.order_id) AS orders,
       count(DISTINCT l.order_id) FILTER (WHERE o.status <> 'Delivered') AS returned_orders,
       count(DISTINCT l.order_id) FILTER (WHERE o.status <> 'Delivered') / count(DISTINCT l.order_id) AS return_rate,
       CAST(coalesce(sum(CAST(l.sales AS DECIMAL(18,2))) FILTER (WHERE o.status <> 'Delivered'), 0) AS DOUBLE)
         AS returned_sales
FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id
GROUP BY l.region, l.manager
