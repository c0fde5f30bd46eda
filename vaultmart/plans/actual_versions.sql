-- uses: star_schema, customer_history
-- Customer versions confirmed by the latest load.
SELECT * FROM actual_versions
