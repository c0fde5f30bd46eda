-- uses: star_schema
-- The slice_lines table of the latest extract.
SELECT * FROM wide
