-- uses: star_schema
-- The fact_sales table of the latest extract.
SELECT * FROM fact_sales
