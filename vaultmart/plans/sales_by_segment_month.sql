-- uses: star_schema
-- Segment bar chart over the whole wide table.
SELECT customer_segment, order_month, CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DOUBLE) AS sales
FROM wide WHERE customer_segment IS NOT NULL AND order_month IS NOT NULL
GROUP BY customer_segment, order_month
