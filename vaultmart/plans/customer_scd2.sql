-- uses: star_schema, customer_history
-- Customer versions as validity intervals, flagged when they are current.
SELECT v.customer_id, v.customer_name, v.customer_segment, v.country, v.region, v.state_or_province, v.city,
       v.postal_code, v.load_dts AS valid_from,
       lead(v.load_dts) OVER (PARTITION BY v.customer_id ORDER BY v.load_dts) AS valid_to,
       c.customer_id IS NOT NULL AS is_current
FROM customer_versions v
LEFT JOIN current_versions c ON c.customer_id = v.customer_id AND c.load_dts = v.load_dts
