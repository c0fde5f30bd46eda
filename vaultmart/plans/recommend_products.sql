-- uses: star_schema
-- Five products per customer that are new to them and share most orders with what they bought.
, named AS (
  SELECT DISTINCT f.order_id, f.customer_id, p.product_name FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
  WHERE p.product_name IS NOT NULL),
baskets AS (SELECT DISTINCT order_id, product_name FROM named),
pairs AS (
  SELECT x.product_name AS has, y.product_name AS candidate, count(*) AS n
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_name <> y.product_name GROUP BY ALL),
bought AS (SELECT DISTINCT customer_id, product_name FROM named),
scores AS (
  SELECT customer_id, candidate, sum(n)::BIGINT AS score FROM bought b JOIN pairs p ON p.has = b.product_name
  WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.product_name = p.candidate) GROUP BY ALL)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, candidate)::INTEGER AS rank,
       candidate AS product_name, score
FROM scores QUALIFY rank <= 5
