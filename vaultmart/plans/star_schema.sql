-- DuckDB statement prefix defining the star schema of the latest extract.
-- Views order_lines, order_returns and region_managers must exist. Queries
-- append their own CTEs (starting with a comma) or a final SELECT.
WITH
staged AS (
  SELECT * EXCLUDE (_versions, _missing) FROM (
    SELECT *,
           count(*) OVER pair AS _versions,
           bool_or(order_id IS NULL OR order_date IS NULL OR customer_id IS NULL) OVER pair AS _missing
    FROM (SELECT DISTINCT * FROM order_lines)
    WINDOW pair AS (PARTITION BY extracted_at, row_id))
  WHERE _versions = 1 AND NOT _missing AND row_id IS NOT NULL),
latest AS (SELECT max(extracted_at) AS x FROM order_lines),
kept AS (
  SELECT s.* FROM staged s
  WHERE EXISTS (SELECT 1 FROM region_managers m
                WHERE m.extracted_at = s.extracted_at AND m.region = s.region)),
cur AS (SELECT * FROM kept WHERE extracted_at = (SELECT x FROM latest)),
manager_map AS (
  SELECT region, manager, fe, row_number() OVER (ORDER BY fe, ff, region, manager) AS manager_id
  FROM (SELECT region, manager, extracted_at AS fe, min(sheet_row) AS ff,
               row_number() OVER (PARTITION BY region, manager ORDER BY extracted_at) AS rk
        FROM region_managers GROUP BY region, manager, extracted_at)
  WHERE rk = 1),
dim_manager AS (
  SELECT mm.manager_id, m.region, m.manager
  FROM (SELECT DISTINCT region, manager FROM region_managers
        WHERE extracted_at = (SELECT x FROM latest)) m
  JOIN manager_map mm ON mm.region = m.region AND mm.manager = m.manager),
product_map AS (
  SELECT product_name, product_sub_category, product_category, product_container, product_base_margin,
         fe AS first_extracted_at, row_number() OVER (ORDER BY fe, ff) AS product_id
  FROM (SELECT *, row_number() OVER (PARTITION BY product_name, product_sub_category, product_category,
                                     product_container, product_base_margin ORDER BY fe) AS rk
        FROM (SELECT product_name, product_sub_category, product_category, product_container,
                     product_base_margin, extracted_at AS fe, min(row_id) AS ff
              FROM kept GROUP BY ALL))
  WHERE rk = 1),
shipment_map AS (
  SELECT ship_mode, shipping_cost, ship_date, fe, row_number() OVER (ORDER BY fe, ff) AS shipping_id
  FROM (SELECT *, row_number() OVER (PARTITION BY ship_mode, shipping_cost, ship_date ORDER BY fe) AS rk
        FROM (SELECT ship_mode, shipping_cost, ship_date, extracted_at AS fe, min(row_id) AS ff
              FROM kept GROUP BY ALL))
  WHERE rk = 1),
sales_map AS (
  SELECT row_id, row_number() OVER (ORDER BY fe, row_id) AS sales_id
  FROM (SELECT row_id, min(extracted_at) AS fe FROM kept GROUP BY row_id)),
dim_order AS (
  SELECT o.order_id, o.order_date, o.order_priority, coalesce(r.status, 'Delivered') AS status
  FROM (SELECT order_id, order_date, order_priority FROM (
          SELECT order_id, order_date, order_priority, min(row_id) AS f FROM cur GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY f DESC) = 1) o
  LEFT JOIN (SELECT order_id, min(status) AS status FROM order_returns
             WHERE extracted_at = (SELECT x FROM latest) AND order_id IS NOT NULL GROUP BY order_id) r
    ON r.order_id = o.order_id),
dim_customer AS (
  SELECT customer_id, customer_name, customer_segment, country, region, state_or_province, city, postal_code
  FROM (SELECT customer_id, customer_name, customer_segment, country, region, state_or_province, city,
               postal_code, min(row_id) AS f FROM cur GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY f DESC) = 1),
dim_product AS (
  SELECT p.product_id, p.product_name, p.product_sub_category, p.product_category, p.product_container,
         p.product_base_margin
  FROM (SELECT DISTINCT product_name, product_sub_category, product_category, product_container,
                        product_base_margin FROM cur) c
  JOIN product_map p
    ON p.product_name IS NOT DISTINCT FROM c.product_name
   AND p.product_sub_category IS NOT DISTINCT FROM c.product_sub_category
   AND p.product_category IS NOT DISTINCT FROM c.product_category
   AND p.product_container IS NOT DISTINCT FROM c.product_container
   AND p.product_base_margin IS NOT DISTINCT FROM c.product_base_margin),
dim_shipment AS (
  SELECT s.shipping_id, s.ship_mode, s.shipping_cost, s.ship_date
  FROM (SELECT DISTINCT ship_mode, shipping_cost, ship_date FROM cur) c
  JOIN shipment_map s
    ON s.ship_mode IS NOT DISTINCT FROM c.ship_mode
   AND s.shipping_cost IS NOT DISTINCT FROM c.shipping_cost
   AND s.ship_date IS NOT DISTINCT FROM c.ship_date),
fact_lines AS (
  SELECT c.*, sm.sales_id, mm.manager_id, m.manager, p.product_id, s.shipping_id
  FROM cur c
  JOIN sales_map sm ON sm.row_id = c.row_id
  JOIN (SELECT DISTINCT region, manager FROM region_managers
        WHERE extracted_at = (SELECT x FROM latest)) m ON m.region = c.region
  JOIN manager_map mm ON mm.region = m.region AND mm.manager = m.manager
  JOIN product_map p
    ON p.product_name IS NOT DISTINCT FROM c.product_name
   AND p.product_sub_category IS NOT DISTINCT FROM c.product_sub_category
   AND p.product_category IS NOT DISTINCT FROM c.product_category
   AND p.product_container IS NOT DISTINCT FROM c.product_container
   AND p.product_base_margin IS NOT DISTINCT FROM c.product_base_margin
  JOIN shipment_map s
    ON s.ship_mode IS NOT DISTINCT FROM c.ship_mode
   AND s.shipping_cost IS NOT DISTINCT FROM c.shipping_cost
   AND s.ship_date IS NOT DISTINCT FROM c.ship_date),
fact_sales AS (
  SELECT sales_id, order_id, customer_id, manager_id, product_id, shipping_id,
         unit_price, quantity_ordered_new, sales, discount, profit
  FROM fact_lines),
wide AS (
  SELECT o.order_date, o.order_priority, o.status, l.manager, l.region, c.customer_name,
         c.customer_segment, c.country, c.state_or_province AS state, c.city, l.ship_mode, l.ship_date,
         l.shipping_cost, l.product_category AS category, l.product_sub_category AS sub_category,
         l.product_name, l.product_base_margin, l.unit_price, l.quantity_ordered_new, l.sales,
         l.discount, l.profit, CAST(month(o.order_date) AS VARCHAR) AS order_month
  FROM fact_lines l
  LEFT JOIN dim_order o ON o.order_id = l.order_id
  LEFT JOIN dim_customer c ON c.customer_id = l.customer_id)
