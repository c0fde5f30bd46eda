-- uses: star_schema
-- Daily sales with the trailing seven-calendar-day mean.
, daily AS (
  SELECT order_date, coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS s
  FROM wide WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT d.order_date, CAST(d.s AS DECIMAL(18,2)) AS sales,
       (SELECT CAST(sum(e.s) AS DOUBLE) FROM daily e
        WHERE e.order_date > d.order_date - INTERVAL 7 DAY AND e.order_date <= d.order_date) / 7 AS avg_7d
FROM daily d
