-- uses: star_schema
-- The dim_order table of the latest extract.
SELECT * FROM dim_order
