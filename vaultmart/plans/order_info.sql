-- uses: star_schema
-- The lowest order id on file as label and value rows.
, chosen AS (SELECT min(order_id) AS id FROM dim_order),
o AS (SELECT * FROM dim_order WHERE order_id = (SELECT id FROM chosen)),
g AS (
  SELECT l.order_id, c.customer_name, c.customer_segment, max(l.ship_date) AS ship,
         sum(CAST(l.sales AS DECIMAL(18,2))) AS s, sum(CAST(l.profit AS DECIMAL(18,2))) AS p
  FROM fact_lines l LEFT JOIN dim_customer c ON c.customer_id = l.customer_id
  WHERE l.order_id = (SELECT id FROM chosen)
  GROUP BY ALL),
w AS (
  SELECT CAST(o.order_id AS VARCHAR) AS v1, strftime(o.order_date, '%Y-%m-%d') AS v2, o.order_priority AS v3,
         g.customer_name AS v4, g.customer_segment AS v5, strftime(g.ship, '%Y-%m-%d') AS v6,
         CAST(CAST(round_even(g.s, 0) AS BIGINT) AS VARCHAR) AS v7,
         CAST(CAST(round_even(g.p, 0) AS BIGINT) AS VARCHAR) AS v8
  FROM o LEFT JOIN g ON g.order_id = o.order_id)
SELECT DISTINCT element, status, position FROM (
  SELECT 'Order ID' AS element, v1 AS status, 1 AS position FROM w UNION ALL
  SELECT 'Order Date', v2, 2 FROM w UNION ALL
  SELECT 'Order Priority', v3, 3 FROM w UNION ALL
  SELECT 'Customer Name', v4, 4 FROM w UNION ALL
  SELECT 'Customer Segment', v5, 5 FROM w UNION ALL
  SELECT 'Ship Date', v6, 6 FROM w UNION ALL
  SELECT 'Sales', v7, 7 FROM w UNION ALL
  SELECT 'Profit', v8, 8 FROM w)
