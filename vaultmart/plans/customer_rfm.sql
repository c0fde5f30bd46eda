-- uses: star_schema
-- Recency, frequency and monetary value per customer.
, per_customer AS (
  SELECT l.customer_id, max(o.order_date) AS last_order_date, count(DISTINCT l.order_id) AS frequency,
         CAST(sum(CAST(l.sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS monetary
  FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id GROUP BY l.customer_id)
SELECT c.customer_id, c.customer_name, c.customer_segment, p.last_order_date,
       CAST(date_sub('day', p.last_order_date, (SELECT x FROM latest)) AS INTEGER) AS recency_days,
       coalesce(p.frequency, 0) AS frequency, p.monetary
FROM dim_customer c LEFT JOIN per_customer p ON p.customer_id = c.customer_id
