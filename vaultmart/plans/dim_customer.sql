-- uses: star_schema
-- The dim_customer table of the latest extract.
SELECT * FROM dim_customer
