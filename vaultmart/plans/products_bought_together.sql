-- uses: star_schema
-- Every pair of products with a common order, with its lift.
, baskets AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
each_product AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
SELECT p.a AS product_id_a, p.b AS product_id_b, da.product_name AS product_name_a, db.product_name AS product_name_b,
       p.n AS orders_together, ea.orders AS orders_a, eb.orders AS orders_b,
       p.n * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (ea.orders * eb.orders) AS lift
FROM (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
      FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL) p
JOIN each_product ea ON ea.product_id = p.a JOIN each_product eb ON eb.product_id = p.b
JOIN dim_product da ON da.product_id = p.a JOIN dim_product db ON db.product_id = p.b
