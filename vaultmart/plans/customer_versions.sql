-- uses: star_schema, customer_history
-- Every version of every customer, with its first load and last confirmation.
SELECT * FROM customer_versions
