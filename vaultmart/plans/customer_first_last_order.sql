SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders,
       CAST(trunc(epoch((SELECT max(extracted_at) FROM order_lines) - max(order_date)) / 86400) AS INTEGER)
         AS days_since_last_order
FROM order_lines
GROUP BY customer_id
