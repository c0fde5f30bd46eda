-- uses: star_schema
-- Customers per first-order-month cohort ordering again n months later.
, months AS (
  SELECT DISTINCT l.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS m
  FROM fact_lines l LEFT JOIN dim_order o ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(mo.m) * 12 + month(mo.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
         AS months_since,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM months mo JOIN cohorts c ON c.customer_id = mo.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
