-- uses: star_schema
-- The dim_shipment table of the latest extract.
SELECT * FROM dim_shipment
