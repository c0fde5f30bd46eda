-- uses: star_schema, customer_history
-- The customer dimension as it stood at the end of 2015: the tuples of the
-- newest extract taken no later than that moment.
SELECT customer_id, customer_name, customer_segment, country, region, state_or_province, city, postal_code
FROM customer_tuples
WHERE extracted_at = (SELECT max(extracted_at) FROM order_lines
                      WHERE extracted_at <= TIMESTAMP '2015-12-31 00:00:00')
