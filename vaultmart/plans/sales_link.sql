-- uses: star_schema
-- The insert-only sales link: every sales id ever loaded with the ids and hub
-- keys of the extract that first loaded it (the smallest manager id when the
-- line's region has two managers).
, all_facts AS (
  SELECT k.extracted_at, sm.sales_id, k.order_id, k.customer_id, mm.manager_id, p.product_id, s.shipping_id
  FROM kept k
  JOIN sales_map sm ON sm.row_id = k.row_id
  JOIN (SELECT DISTINCT extracted_at, region, manager FROM region_managers) m
    ON m.extracted_at = k.extracted_at AND m.region = k.region
  JOIN manager_map mm ON mm.region = m.region AND mm.manager = m.manager
  JOIN product_map p
    ON p.product_name IS NOT DISTINCT FROM k.product_name
   AND p.product_sub_category IS NOT DISTINCT FROM k.product_sub_category
   AND p.product_category IS NOT DISTINCT FROM k.product_category
   AND p.product_container IS NOT DISTINCT FROM k.product_container
   AND p.product_base_margin IS NOT DISTINCT FROM k.product_base_margin
  JOIN shipment_map s
    ON s.ship_mode IS NOT DISTINCT FROM k.ship_mode
   AND s.shipping_cost IS NOT DISTINCT FROM k.shipping_cost
   AND s.ship_date IS NOT DISTINCT FROM k.ship_date),
firsts AS (
  SELECT * FROM all_facts
  QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY extracted_at, manager_id) = 1)
SELECT sales_id, md5(sales_id::VARCHAR) AS sales_bk, order_id, customer_id, manager_id, product_id, shipping_id,
       md5(order_id::VARCHAR) AS order_bk, md5(customer_id::VARCHAR) AS customer_bk,
       md5(manager_id::VARCHAR) AS manager_bk, md5(product_id::VARCHAR) AS product_bk,
       md5(shipping_id::VARCHAR) AS shipment_bk, extracted_at AS load_dts
FROM firsts
