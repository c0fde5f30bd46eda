-- uses: star_schema
-- Products whose lines lose money in total.
SELECT product_id, product_name, product_category, product_sub_category,
       CAST(sum(CAST(sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
       CAST(sum(CAST(profit AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM fact_lines GROUP BY ALL
HAVING sum(CAST(profit AS DECIMAL(18,2))) < 0
