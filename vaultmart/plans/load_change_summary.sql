-- uses: star_schema, customer_history
-- Per load and entity: keys new, changed, unchanged against their latest
-- loaded tuple, and keys of the previous extract missing from this one.
, order_snap AS (
  SELECT o.extracted_at, o.order_id AS k,
         concat(coalesce(length(CAST(o.order_date AS VARCHAR)) || ':' || CAST(o.order_date AS VARCHAR), 'N'), coalesce(length(CAST(o.order_priority AS VARCHAR)) || ':' || CAST(o.order_priority AS VARCHAR), 'N'), coalesce(length(CAST(coalesce(r.status, 'Delivered') AS VARCHAR)) || ':' || CAST(coalesce(r.status, 'Delivered') AS VARCHAR), 'N')) AS h
  FROM (SELECT extracted_at, order_id, order_date, order_priority
        FROM (SELECT extracted_at, order_id, order_date, order_priority, min(row_id) AS f FROM kept GROUP BY ALL)
        QUALIFY row_number() OVER (PARTITION BY extracted_at, order_id ORDER BY f DESC) = 1) o
  LEFT JOIN (SELECT extracted_at, order_id, min(status) AS status FROM order_returns
             WHERE order_id IS NOT NULL GROUP BY extracted_at, order_id) r
    ON r.extracted_at = o.extracted_at AND r.order_id = o.order_id),
sales_snap AS (
  SELECT k.extracted_at, sm.sales_id AS k,
         concat(coalesce(length(CAST(k.order_id AS VARCHAR)) || ':' || CAST(k.order_id AS VARCHAR), 'N'), coalesce(length(CAST(k.customer_id AS VARCHAR)) || ':' || CAST(k.customer_id AS VARCHAR), 'N'), coalesce(length(CAST(mm.manager_id AS VARCHAR)) || ':' || CAST(mm.manager_id AS VARCHAR), 'N'), coalesce(length(CAST(p.product_id AS VARCHAR)) || ':' || CAST(p.product_id AS VARCHAR), 'N'), coalesce(length(CAST(s.shipping_id AS VARCHAR)) || ':' || CAST(s.shipping_id AS VARCHAR), 'N'), coalesce(length(CAST(CAST(k.unit_price AS DECIMAL(18,2)) AS VARCHAR)) || ':' || CAST(CAST(k.unit_price AS DECIMAL(18,2)) AS VARCHAR), 'N'), coalesce(length(CAST(k.quantity_ordered_new AS VARCHAR)) || ':' || CAST(k.quantity_ordered_new AS VARCHAR), 'N'), coalesce(length(CAST(CAST(k.sales AS DECIMAL(18,2)) AS VARCHAR)) || ':' || CAST(CAST(k.sales AS DECIMAL(18,2)) AS VARCHAR), 'N'), coalesce(length(CAST(CAST(k.discount AS DECIMAL(18,2)) AS VARCHAR)) || ':' || CAST(CAST(k.discount AS DECIMAL(18,2)) AS VARCHAR), 'N'), coalesce(length(CAST(CAST(k.profit AS DECIMAL(18,2)) AS VARCHAR)) || ':' || CAST(CAST(k.profit AS DECIMAL(18,2)) AS VARCHAR), 'N')) AS h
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
   AND s.ship_date IS NOT DISTINCT FROM k.ship_date
  QUALIFY row_number() OVER (PARTITION BY k.extracted_at, sm.sales_id ORDER BY mm.manager_id) = 1),
snap AS (
  SELECT extracted_at, 'order' AS entity, k, h FROM order_snap
  UNION ALL
  SELECT extracted_at, 'customer', customer_id,
         concat(coalesce(length(CAST(customer_name AS VARCHAR)) || ':' || CAST(customer_name AS VARCHAR), 'N'), coalesce(length(CAST(customer_segment AS VARCHAR)) || ':' || CAST(customer_segment AS VARCHAR), 'N'), coalesce(length(CAST(country AS VARCHAR)) || ':' || CAST(country AS VARCHAR), 'N'), coalesce(length(CAST(region AS VARCHAR)) || ':' || CAST(region AS VARCHAR), 'N'), coalesce(length(CAST(state_or_province AS VARCHAR)) || ':' || CAST(state_or_province AS VARCHAR), 'N'), coalesce(length(CAST(city AS VARCHAR)) || ':' || CAST(city AS VARCHAR), 'N'), coalesce(length(CAST(postal_code AS VARCHAR)) || ':' || CAST(postal_code AS VARCHAR), 'N'))
  FROM customer_tuples
  UNION ALL
  SELECT DISTINCT k.extracted_at, 'product', p.product_id, ''
  FROM kept k JOIN product_map p
    ON p.product_name IS NOT DISTINCT FROM k.product_name
   AND p.product_sub_category IS NOT DISTINCT FROM k.product_sub_category
   AND p.product_category IS NOT DISTINCT FROM k.product_category
   AND p.product_container IS NOT DISTINCT FROM k.product_container
   AND p.product_base_margin IS NOT DISTINCT FROM k.product_base_margin
  UNION ALL
  SELECT DISTINCT k.extracted_at, 'shipment', s.shipping_id, ''
  FROM kept k JOIN shipment_map s
    ON s.ship_mode IS NOT DISTINCT FROM k.ship_mode
   AND s.shipping_cost IS NOT DISTINCT FROM k.shipping_cost
   AND s.ship_date IS NOT DISTINCT FROM k.ship_date
  UNION ALL
  SELECT extracted_at, 'sales', k, h FROM sales_snap),
ex AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n
  FROM (SELECT DISTINCT extracted_at FROM order_lines WHERE extracted_at IS NOT NULL)),
marked AS (
  SELECT s.entity, s.k, s.h, ex.n,
         lag(s.h) OVER w AS prev_h, lag(ex.n) OVER w AS prev_n, lead(ex.n) OVER w AS next_n
  FROM snap s JOIN ex ON ex.extracted_at = s.extracted_at
  WINDOW w AS (PARTITION BY s.entity, s.k ORDER BY ex.n)),
counts AS (
  SELECT n, entity,
         count(*) FILTER (WHERE prev_n IS NULL) AS new_keys,
         count(*) FILTER (WHERE prev_n IS NOT NULL AND prev_h IS DISTINCT FROM h) AS changed_keys,
         count(*) FILTER (WHERE prev_n IS NOT NULL AND prev_h IS NOT DISTINCT FROM h) AS unchanged_keys
  FROM marked GROUP BY n, entity),
removed AS (
  SELECT n + 1 AS n, entity, count(*) AS removed_keys FROM marked
  WHERE next_n IS NULL OR next_n > n + 1 GROUP BY n, entity)
SELECT ex.extracted_at, e.entity, coalesce(c.new_keys, 0) AS new_keys, coalesce(c.changed_keys, 0) AS changed_keys,
       coalesce(c.unchanged_keys, 0) AS unchanged_keys, coalesce(r.removed_keys, 0) AS removed_keys
FROM ex
CROSS JOIN (VALUES ('order'), ('customer'), ('product'), ('shipment'), ('sales')) e(entity)
LEFT JOIN counts c ON c.n = ex.n AND c.entity = e.entity
LEFT JOIN removed r ON r.n = ex.n AND r.entity = e.entity
