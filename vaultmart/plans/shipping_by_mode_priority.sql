-- uses: star_schema
-- Lines, shipping cost and mean days to ship per ship mode and priority.
SELECT l.ship_mode, o.order_priority, count(*) AS lines,
       CAST(coalesce(sum(CAST(l.shipping_cost AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS shipping_cost,
       CAST(coalesce(sum(CAST(l.shipping_cost AS DECIMAL(18,2))), 0) AS DOUBLE) / nullif(count(l.shipping_cost), 0)
         AS avg_shipping_cost,
       CAST(avg(date_sub('day', o.order_date, l.ship_date)) AS DOUBLE) AS avg_days_to_ship
FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id
GROUP BY ALL
