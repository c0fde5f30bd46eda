-- Control totals of each extract.
WITH collapsed AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY extracted_at, row_id
                             ORDER BY order_id, order_date, customer_id, sales, profit) = 1),
totals AS (
  SELECT extracted_at, count(DISTINCT row_id) AS lines, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS customers,
         CAST(sum(CAST(sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sales,
         CAST(sum(CAST(profit AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS profit
  FROM collapsed GROUP BY extracted_at),
rows AS (SELECT extracted_at, count(*) AS row_count FROM order_lines GROUP BY extracted_at),
r AS (
  SELECT r.extracted_at,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM order_lines l
                                       WHERE l.extracted_at = r.extracted_at AND l.order_id = r.order_id))
           AS returned_orders,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_lines l
                                           WHERE l.extracted_at = r.extracted_at AND l.order_id = r.order_id))
           AS orphan_returns
  FROM (SELECT DISTINCT extracted_at, order_id FROM order_returns WHERE order_id IS NOT NULL) r
  GROUP BY r.extracted_at)
SELECT rows.extracted_at, row_count, lines, orders, customers, sales, profit,
       coalesce(returned_orders, 0) AS returned_orders, coalesce(orphan_returns, 0) AS orphan_returns
FROM rows JOIN totals USING (extracted_at) LEFT JOIN r USING (extracted_at)
