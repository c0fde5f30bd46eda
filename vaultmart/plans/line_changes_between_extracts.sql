-- Every line of every extract as new, changed, unchanged or removed.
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
numbered AS (SELECT r.*, ex.n FROM rows r JOIN ex USING (extracted_at)),
pairs AS (
  SELECT coalesce(c.n, p.n + 1) AS n, coalesce(c.row_id, p.row_id) AS row_id,
         CASE WHEN p.row_id IS NULL THEN 'new' WHEN c.row_id IS NULL THEN 'removed'
              WHEN c.order_id IS NOT DISTINCT FROM p.order_id
               AND c.order_date IS NOT DISTINCT FROM p.order_date
               AND c.order_priority IS NOT DISTINCT FROM p.order_priority
               AND c.customer_id IS NOT DISTINCT FROM p.customer_id
               AND c.customer_name IS NOT DISTINCT FROM p.customer_name
               AND c.customer_segment IS NOT DISTINCT FROM p.customer_segment
               AND c.country IS NOT DISTINCT FROM p.country
               AND c.region IS NOT DISTINCT FROM p.region
               AND c.state_or_province IS NOT DISTINCT FROM p.state_or_province
               AND c.city IS NOT DISTINCT FROM p.city
               AND c.postal_code IS NOT DISTINCT FROM p.postal_code
               AND c.product_name IS NOT DISTINCT FROM p.product_name
               AND c.product_sub_category IS NOT DISTINCT FROM p.product_sub_category
               AND c.product_category IS NOT DISTINCT FROM p.product_category
               AND c.product_container IS NOT DISTINCT FROM p.product_container
               AND c.product_base_margin IS NOT DISTINCT FROM p.product_base_margin
               AND c.ship_mode IS NOT DISTINCT FROM p.ship_mode
               AND c.shipping_cost IS NOT DISTINCT FROM p.shipping_cost
               AND c.ship_date IS NOT DISTINCT FROM p.ship_date
               AND c.unit_price IS NOT DISTINCT FROM p.unit_price
               AND c.quantity_ordered_new IS NOT DISTINCT FROM p.quantity_ordered_new
               AND c.sales IS NOT DISTINCT FROM p.sales
               AND c.discount IS NOT DISTINCT FROM p.discount
               AND c.profit IS NOT DISTINCT FROM p.profit
              THEN 'unchanged'
              ELSE 'changed' END AS change
  FROM numbered c FULL JOIN numbered p ON p.row_id = c.row_id AND p.n = c.n - 1)
SELECT ex.extracted_at, row_id, change FROM pairs JOIN ex USING (n)
