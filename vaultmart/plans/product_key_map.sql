-- uses: star_schema
-- Every product tuple ever kept, with its id and the extract that gave it.
SELECT product_id, product_name, product_sub_category, product_category, product_container,
       product_base_margin, first_extracted_at
FROM product_map
