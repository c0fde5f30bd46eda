-- uses: star_schema
-- Every business key ever loaded, with its MD5 hash key and the first extract holding it.
SELECT 'manager' AS entity, manager_id AS key_value, md5(manager_id::VARCHAR) AS bk, fe AS load_dts
FROM manager_map
UNION ALL
SELECT 'order', order_id, md5(order_id::VARCHAR), min(extracted_at) FROM kept GROUP BY order_id
UNION ALL
SELECT 'customer', customer_id, md5(customer_id::VARCHAR), min(extracted_at) FROM kept GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, md5(product_id::VARCHAR), first_extracted_at FROM product_map
UNION ALL
SELECT 'shipment', shipping_id, md5(shipping_id::VARCHAR), fe FROM shipment_map
