-- uses: star_schema
-- Lines, sales, profit and losing lines per discount value.
SELECT discount, count(*) AS lines,
       CAST(coalesce(sum(CAST(sales AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS sales,
       CAST(coalesce(sum(CAST(profit AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines,
       count(*) FILTER (WHERE profit < 0) / count(*) AS loss_share
FROM fact_lines GROUP BY discount
