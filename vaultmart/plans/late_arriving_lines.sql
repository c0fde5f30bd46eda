-- Lines first seen after the extract their order date belongs to.
WITH rows AS (SELECT DISTINCT * FROM order_lines),
ex AS (SELECT extracted_at, dense_rank() OVER (ORDER BY extracted_at) AS n FROM (SELECT DISTINCT extracted_at FROM order_lines)),
first AS (SELECT row_id, order_id, order_date, extracted_at AS first_extracted_at FROM rows
          QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY extracted_at) = 1),
exp AS (SELECT f.*, (SELECT min(extracted_at) FROM ex WHERE ex.extracted_at > f.order_date) AS expected_extracted_at FROM first f)
SELECT row_id, order_id, order_date, expected_extracted_at, first_extracted_at,
       CAST((SELECT n FROM ex WHERE ex.extracted_at = first_extracted_at)
            - (SELECT n FROM ex WHERE ex.extracted_at = expected_extracted_at) AS INTEGER) AS extracts_late
FROM exp WHERE first_extracted_at > expected_extracted_at
