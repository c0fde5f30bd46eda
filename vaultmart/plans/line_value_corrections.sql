-- Lines whose sales, discount, profit or ship date changed from the previous extract.
WITH rows AS (
  -- One row per (extract, row id): the smallest, comparing columns in sheet order, NULL first.
  SELECT * FROM order_lines WHERE row_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extracted_at, row_id
                             ORDER BY order_id NULLS FIRST, order_date NULLS FIRST, order_priority NULLS FIRST, customer_id NULLS FIRST,
                                      customer_name NULLS FIRST, customer_segment NULLS FIRST, country NULLS FIRST, region NULLS FIRST,
                                      state_or_province NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, product_name NULLS FIRST,
                                      product_sub_category NULLS FIRST, product_category NULLS FIRST, product_container NULLS FIRST, product_base_margin NULLS FIRST,
                                      ship_mode NULLS FIRST, shipping_cost NULLS FIRST, ship_date NULLS FIRST, unit_price NULLS FIRST,
                                      quantity_ordered_new NULLS FIRST, sales NULLS FIRST, discount NULLS FIRST, profit NULLS FIRST) = 1),
ex AS (SELECT extracted_at, dense_rank() OVER (ORDER BY extracted_at) AS n FROM (SELECT DISTINCT extracted_at FROM order_lines)),
numbered AS (SELECT r.*, ex.n FROM rows r JOIN ex USING (extracted_at))
SELECT c.extracted_at, c.row_id, p.sales AS old_sales, c.sales AS new_sales, p.discount AS old_discount,
       c.discount AS new_discount, p.profit AS old_profit, c.profit AS new_profit,
       p.ship_date AS old_ship_date, c.ship_date AS new_ship_date
FROM numbered c JOIN numbered p ON p.row_id = c.row_id AND p.n = c.n - 1
WHERE c.sales IS DISTINCT FROM p.sales OR c.discount IS DISTINCT FROM p.discount
   OR c.profit IS DISTINCT FROM p.profit OR c.ship_date IS DISTINCT FROM p.ship_date
