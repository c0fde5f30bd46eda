-- uses: star_schema
-- Valid order lines of every extract, one per (extract, row id).
SELECT * FROM staged
