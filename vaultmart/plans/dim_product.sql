-- uses: star_schema
-- The dim_product table of the latest extract.
SELECT * FROM dim_product
