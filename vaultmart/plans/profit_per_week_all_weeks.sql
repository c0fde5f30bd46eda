-- uses: star_schema
-- Weekly profit overview of every ISO week.
, base AS (
  SELECT weekofyear(o.order_date) AS week, l.product_category, l.product_sub_category,
         sum(CAST(l.sales AS DECIMAL(18,2))) AS s, sum(CAST(l.profit AS DECIMAL(18,2))) AS p
  FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id
  GROUP BY ALL),
running AS (
  SELECT *, round_even(sum(s) OVER w, 0) AS rs, round_even(sum(p) OVER w, 0) AS rp
  FROM base
  WINDOW w AS (ORDER BY week NULLS LAST, product_category NULLS LAST, product_sub_category NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
denominators AS (
  SELECT *, CASE WHEN product_category IS NOT NULL AND product_sub_category IS NOT NULL THEN rs END AS ds,
            CASE WHEN product_category IS NOT NULL AND product_sub_category IS NOT NULL THEN rp END AS dp
  FROM running)
SELECT CAST(week AS INTEGER) AS week, product_category, product_sub_category,
       CAST(round_even(sum(s), 0) AS BIGINT) AS sales,
       CAST(round(CAST(sum(s) * 100 / nullif(sum(ds), 0) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS percentage_of_total_sales,
       CAST(round_even(sum(p), 0) AS BIGINT) AS profit,
       CAST(round(CAST(sum(p) * 100 / nullif(sum(dp), 0) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS percentage_of_total_profit
FROM denominators
WHERE week IS NOT NULL
GROUP BY GROUPING SETS ((week, product_category, product_sub_category), (week, product_category), (week))
