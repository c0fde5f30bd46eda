-- uses: star_schema
-- Line count, quantity, sales and profit of the current lines against the sales fact.
, measured AS (
  SELECT 'source' AS side, count(*) AS lines, sum(quantity_ordered_new) AS quantity,
         sum(CAST(sales AS DECIMAL(18,2))) AS sales, sum(CAST(profit AS DECIMAL(18,2))) AS profit
  FROM cur
  UNION ALL
  SELECT 'mart', count(*), sum(quantity_ordered_new), sum(CAST(sales AS DECIMAL(18,2))),
         sum(CAST(profit AS DECIMAL(18,2)))
  FROM fact_sales),
long AS (
  UNPIVOT (SELECT side, CAST(lines AS DECIMAL(20,2)) AS lines, CAST(quantity AS DECIMAL(20,2)) AS quantity,
                  CAST(sales AS DECIMAL(20,2)) AS sales, CAST(profit AS DECIMAL(20,2)) AS profit FROM measured)
  ON lines, quantity, sales, profit INTO NAME measure VALUE v)
SELECT s.measure, s.v AS source_value, m.v AS mart_value,
       CAST(coalesce(m.v, 0) - coalesce(s.v, 0) AS DECIMAL(20,2)) AS difference
FROM long s JOIN long m ON m.measure = s.measure AND s.side = 'source' AND m.side = 'mart'
