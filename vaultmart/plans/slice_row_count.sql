-- uses: star_schema
-- Row count of the unfiltered slice.
SELECT count(*) AS row_count, count(*) = 0 AS is_empty FROM wide
