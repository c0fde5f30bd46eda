-- Monthly sales of each extract against the extract before, line by line.
WITH one AS (
  SELECT extracted_at, row_id, order_date, sales FROM order_lines WHERE extracted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extracted_at, row_id ORDER BY order_date NULLS FIRST, sales NULLS FIRST) = 1),
numbered AS (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS k FROM (SELECT DISTINCT extracted_at FROM one)),
month_lines AS (
  SELECT k, row_id, date_trunc('month', order_date)::DATE AS month, coalesce(sales, 0)::DECIMAL(18,2) AS sales
  FROM one JOIN numbered USING (extracted_at)),
pairs AS (
  SELECT coalesce(n.k, b.k + 1) AS k, coalesce(n.month, b.month) AS month, n.sales AS now, b.sales AS before
  FROM month_lines n FULL JOIN (SELECT *, k + 1 AS next_k FROM month_lines) b
    ON n.k = b.next_k AND n.row_id IS NOT DISTINCT FROM b.row_id AND n.month IS NOT DISTINCT FROM b.month)
SELECT extracted_at, month,
       coalesce(sum(before), 0)::DECIMAL(18,2) AS opening_sales,
       coalesce(sum(now) FILTER (before IS NULL), 0)::DECIMAL(18,2) AS added_sales,
       coalesce(sum(before) FILTER (now IS NULL), 0)::DECIMAL(18,2) AS removed_sales,
       coalesce(sum(now - before), 0)::DECIMAL(18,2) AS corrected_sales,
       coalesce(sum(now), 0)::DECIMAL(18,2) AS closing_sales
FROM pairs JOIN numbered USING (k) GROUP BY extracted_at, month
