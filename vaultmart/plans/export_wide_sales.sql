-- uses: star_schema
-- Rows of the wide line table per (year, month) of order date; NULL dates form one group.
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS row_count
FROM wide GROUP BY ALL
