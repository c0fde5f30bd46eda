"""The reports as SQL objects: three views and two table functions.

``register_reports`` publishes the shipping, top-product and top-customer
reports as temporary views and the order lookup and weekly profit as SQL
table functions, so analysts can write ``SELECT * FROM order_info(101)`` or
``SELECT * FROM profit_per_week(10)``. The functions read the star schema
through temporary views; Spark inlines their bodies into the calling query,
so the order-id and week filters are optimised like any other predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.plans import reports
from vaultmart.plans.mart import PublishedMart
from vaultmart.plans.star import Star

ORDER_INFO_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION order_info(wanted BIGINT)
RETURNS TABLE (element STRING, status STRING, position INT)
RETURN
WITH o AS (SELECT * FROM vm_dim_order WHERE order_id = wanted),
g AS (
  SELECT l.order_id, c.customer_name, c.customer_segment, max(l.ship_date) AS ship,
         sum(CAST(l.sales AS DECIMAL(18,2))) AS s, sum(CAST(l.profit AS DECIMAL(18,2))) AS p
  FROM vm_shipped_lines l LEFT JOIN vm_dim_customer c ON c.customer_id = l.customer_id
  WHERE l.order_id = wanted
  GROUP BY l.order_id, c.customer_name, c.customer_segment),
w AS (
  SELECT CAST(o.order_id AS STRING) AS v1, date_format(o.order_date, 'yyyy-MM-dd') AS v2,
         o.order_priority AS v3, g.customer_name AS v4, g.customer_segment AS v5,
         date_format(g.ship, 'yyyy-MM-dd') AS v6,
         CAST(CAST(bround(g.s, 0) AS BIGINT) AS STRING) AS v7,
         CAST(CAST(bround(g.p, 0) AS BIGINT) AS STRING) AS v8
  FROM o LEFT JOIN g ON g.order_id = o.order_id)
SELECT DISTINCT element, status, position FROM (
  SELECT stack(8, 'Order ID', v1, 1, 'Order Date', v2, 2, 'Order Priority', v3, 3,
               'Customer Name', v4, 4, 'Customer Segment', v5, 5, 'Ship Date', v6, 6,
               'Sales', v7, 7, 'Profit', v8, 8) AS (element, status, position)
  FROM w)
"""

PROFIT_PER_WEEK_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION profit_per_week(wanted_week INT)
RETURNS TABLE (product_category STRING, product_sub_category STRING, sales BIGINT,
               percentage_of_total_sales DECIMAL(10,2), profit BIGINT,
               percentage_of_total_profit DECIMAL(10,2))
RETURN
WITH base AS (
  SELECT weekofyear(o.order_date) AS week, l.product_category, l.product_sub_category,
         sum(CAST(l.sales AS DECIMAL(18,2))) AS s, sum(CAST(l.profit AS DECIMAL(18,2))) AS p
  FROM vm_product_lines l LEFT JOIN vm_dim_order o ON o.order_id = l.order_id
  GROUP BY 1, 2, 3),
running AS (
  SELECT *, bround(sum(s) OVER w, 0) AS rs, bround(sum(p) OVER w, 0) AS rp FROM base
  WINDOW w AS (ORDER BY week ASC NULLS LAST, product_category ASC NULLS LAST,
               product_sub_category ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
chosen AS (
  SELECT *,
         CASE WHEN product_category IS NOT NULL AND product_sub_category IS NOT NULL THEN rs END AS ds,
         CASE WHEN product_category IS NOT NULL AND product_sub_category IS NOT NULL THEN rp END AS dp
  FROM running WHERE week = wanted_week)
SELECT product_category, product_sub_category,
       CAST(bround(sum(s), 0) AS BIGINT) AS sales,
       CAST(round(CAST(CAST(sum(s) AS DECIMAL(24,2)) / CAST(nullif(sum(ds), 0) AS DECIMAL(24,2)) * 100
                       AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS percentage_of_total_sales,
       CAST(bround(sum(p), 0) AS BIGINT) AS profit,
       CAST(round(CAST(CAST(sum(p) AS DECIMAL(24,2)) / CAST(nullif(sum(dp), 0) AS DECIMAL(24,2)) * 100
                       AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS percentage_of_total_profit
FROM chosen
GROUP BY GROUPING SETS ((product_category, product_sub_category), (product_category), ())
ORDER BY product_category ASC NULLS LAST, grouping(product_sub_category), product_sub_category ASC NULLS LAST
"""

VIEWS = ["days_to_ship", "top_products", "top_customers"]
FUNCTIONS = ["order_info", "profit_per_week"]


def register_reports(spark: SparkSession, star: Star | PublishedMart) -> None:
    """Install the three report views and the two table functions in this session."""
    star.lines(columns=["order_id", "customer_id", "ship_date", "sales", "profit"]
               ).createOrReplaceTempView("vm_shipped_lines")
    star.lines(columns=["order_id", "product_category", "product_sub_category", "sales", "profit"]
               ).createOrReplaceTempView("vm_product_lines")
    star.dim_order.createOrReplaceTempView("vm_dim_order")
    star.dim_customer.createOrReplaceTempView("vm_dim_customer")
    reports.days_to_ship(star).createOrReplaceTempView("days_to_ship")
    reports.top_products(star).createOrReplaceTempView("top_products")
    reports.top_customers(star).createOrReplaceTempView("top_customers")
    spark.sql(ORDER_INFO_FUNCTION)
    spark.sql(PROFIT_PER_WEEK_FUNCTION)


def registered_reports(spark: SparkSession, order_id: int, week: int) -> DataFrame:
    """Row counts of each installed object, called through SQL."""
    calls = {"days_to_ship": "SELECT * FROM days_to_ship", "top_products": "SELECT * FROM top_products",
             "top_customers": "SELECT * FROM top_customers",
             "order_info": f"SELECT * FROM order_info({int(order_id)})",
             "profit_per_week": f"SELECT * FROM profit_per_week({int(week)})"}
    out = None
    for name, sql in calls.items():
        kind = "view" if name in VIEWS else "table function"
        part = spark.sql(sql).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
