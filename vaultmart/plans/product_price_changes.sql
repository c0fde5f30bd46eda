WITH listed AS (SELECT DISTINCT * FROM product_prices)
SELECT n.extracted_at, n.article_id, n.product_name, n.product_sub_category, n.product_category,
       n.product_container, o.extracted_at AS previous_extracted_at,
       o.unit_price AS old_unit_price, n.unit_price AS new_unit_price,
       o.product_base_margin AS old_base_margin, n.product_base_margin AS new_base_margin
FROM listed n
JOIN listed o ON o.article_id = n.article_id
 AND o.extracted_at = (SELECT max(p.extracted_at) FROM listed p
                       WHERE p.article_id = n.article_id AND p.extracted_at < n.extracted_at)
WHERE n.unit_price IS DISTINCT FROM o.unit_price
   OR n.product_base_margin IS DISTINCT FROM o.product_base_margin
