-- uses: star_schema, customer_history
-- The newest confirmed version of each customer.
SELECT * FROM current_versions
