-- uses: star_schema
-- The dim_manager table of the latest extract.
SELECT * FROM dim_manager
