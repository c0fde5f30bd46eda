-- DuckDB statement fragment (appended after star_schema.sql) defining the
-- customer satellite: every extract's dim_customer tuple, hashed, loaded in
-- time order; a version starts whenever a customer's hash differs from its
-- previous present tuple and lasts until the last extract confirming it.
, customer_tuples AS (
  SELECT extracted_at, customer_id, customer_name, customer_segment, country, region, state_or_province,
         city, postal_code
  FROM (SELECT extracted_at, customer_id, customer_name, customer_segment, country, region,
               state_or_province, city, postal_code, min(row_id) AS f FROM kept GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY extracted_at, customer_id ORDER BY f DESC) = 1),
customer_hashed AS (
  SELECT *, md5(concat(
      CASE WHEN city IS NULL THEN 'N' ELSE length(city::VARCHAR) || ':' || city::VARCHAR END,
      CASE WHEN country IS NULL THEN 'N' ELSE length(country::VARCHAR) || ':' || country::VARCHAR END,
      CASE WHEN customer_id IS NULL THEN 'N' ELSE length(customer_id::VARCHAR) || ':' || customer_id::VARCHAR END,
      CASE WHEN customer_name IS NULL THEN 'N' ELSE length(customer_name::VARCHAR) || ':' || customer_name::VARCHAR END,
      CASE WHEN customer_segment IS NULL THEN 'N' ELSE length(customer_segment::VARCHAR) || ':' || customer_segment::VARCHAR END,
      CASE WHEN postal_code IS NULL THEN 'N' ELSE length(postal_code::VARCHAR) || ':' || postal_code::VARCHAR END,
      CASE WHEN region IS NULL THEN 'N' ELSE length(region::VARCHAR) || ':' || region::VARCHAR END,
      CASE WHEN state_or_province IS NULL THEN 'N' ELSE length(state_or_province::VARCHAR) || ':' || state_or_province::VARCHAR END)) AS record_hash
  FROM customer_tuples),
customer_runs AS (
  SELECT *, sum(CASE WHEN prev_hash IS NOT DISTINCT FROM record_hash THEN 0 ELSE 1 END)
              OVER (PARTITION BY customer_id ORDER BY extracted_at) AS run
  FROM (SELECT *, lag(record_hash) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS prev_hash
        FROM customer_hashed)),
customer_versions AS (
  SELECT r.customer_id, r.customer_name, r.customer_segment, r.country, r.region, r.state_or_province,
         r.city, r.postal_code, r.record_hash, r.extracted_at AS load_dts, m.last_seen_dts
  FROM customer_runs r
  JOIN (SELECT customer_id, run, max(extracted_at) AS last_seen_dts FROM customer_runs GROUP BY ALL) m
    ON m.customer_id = r.customer_id AND m.run = r.run
  WHERE r.prev_hash IS DISTINCT FROM r.record_hash),
actual_versions AS (
  SELECT * FROM customer_versions
  WHERE last_seen_dts = (SELECT max(last_seen_dts) FROM customer_versions)),
current_versions AS (
  SELECT * FROM actual_versions
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_dts DESC) = 1)
