"""Dashboard datasets: the wide line table, its slices and the chart series.

The dashboard loads the wide table once, filters it by the chosen categories,
months and segments, and draws three charts from small aggregates of the
slice. Here the wide table is a DataFrame (persist it when serving many
selections) and every chart series is a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.expressions import money_total, month_label
from vaultmart.plans.star import Star

WIDE_COLUMNS = ["order_date", "order_priority", "status", "manager", "region", "customer_name",
                "customer_segment", "country", "state", "city", "ship_mode", "ship_date",
                "shipping_cost", "category", "sub_category", "product_name", "product_base_margin",
                "unit_price", "quantity_ordered_new", "sales", "discount", "profit", "order_month"]


def wide_sales(star: Star) -> DataFrame:
    """One row per fact row with its order, manager, customer, product and shipment attributes.

    Product and shipment attributes are the line's own tuple, which is what
    its product and shipping ids stand for, so only the order and customer
    dimensions are joined.
    """
    customers = star.dim_customer.select(
        "customer_id", "customer_name", "customer_segment", "country",
        F.col("state_or_province").alias("state"), "city")
    facts = star.lines_with_order().drop("customer_name", "customer_segment", "country", "city")
    return (facts.join(customers, "customer_id", "left")
            .select("order_date", "order_priority", "status", "manager", "region", "customer_name",
                    "customer_segment", "country", "state", "city", "ship_mode", "ship_date",
                    "shipping_cost", F.col("product_category").alias("category"),
                    F.col("product_sub_category").alias("sub_category"), "product_name",
                    "product_base_margin", "unit_price", "quantity_ordered_new", "sales", "discount",
                    "profit", month_label("order_date").alias("order_month")))


def slice_lines(wide: DataFrame, categories: Sequence[str] | None = None,
                months: Sequence[str] | None = None,
                segments: Sequence[str] | None = None) -> DataFrame:
    """Rows whose category, order month and segment are in the chosen lists.

    ``None`` tests nothing; an empty list selects no rows; NULL never matches a list.
    """
    out = wide
    for column, chosen in (("category", categories), ("order_month", months),
                           ("customer_segment", segments)):
        if chosen is not None:
            out = out.where(F.col(column).isin(list(chosen)))
    return out


def slice_row_count(slice_df: DataFrame) -> DataFrame:
    """Row count of a slice and whether it is empty."""
    return slice_df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") == 0).alias("is_empty"))


def sales_by_category_month(slice_df: DataFrame) -> DataFrame:
    """Sales per (category, order month) of a slice: the category bar chart."""
    return (slice_df.where(F.col("category").isNotNull() & F.col("order_month").isNotNull())
            .groupBy("category", "order_month").agg(money_total("sales").cast("double").alias("sales"))
            .orderBy("category", "order_month"))


def sales_by_segment_month(slice_df: DataFrame) -> DataFrame:
    """Sales per (customer segment, order month) of a slice: the segment bar chart."""
    return (slice_df.where(F.col("customer_segment").isNotNull() & F.col("order_month").isNotNull())
            .groupBy("customer_segment", "order_month")
            .agg(money_total("sales").cast("double").alias("sales"))
            .orderBy("customer_segment", "order_month"))


def daily_sales_profit(slice_df: DataFrame) -> DataFrame:
    """Sales and profit per order date of a slice: the line chart. Missing days stay missing."""
    return (slice_df.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(money_total("sales").cast("double").alias("sales"),
                 money_total("profit").cast("double").alias("profit"))
            .orderBy("order_date"))


FILTERS = {"month": "order_month", "category": "category", "segment": "customer_segment"}


def filter_options(wide: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each filter column with their 1-based rank in text order.

    Months are text, so they run '1', '10', '11', '12', '2', ... as the
    dashboard lists them. One pass finds the few combinations in use, and
    these give the values of all filters.
    """
    used = wide.select(*FILTERS.values()).distinct()
    options = (used.select(F.explode(F.array(*[F.struct(F.lit(name).alias("filter"), F.col(column).alias("value"))
                                               for name, column in FILTERS.items()])).alias("_o"))
               .select("_o.*").where(F.col("value").isNotNull()).distinct())
    rank = Window.partitionBy("filter").orderBy("value")
    return (options.withColumn("position", F.row_number().over(rank).cast("int"))
            .orderBy("filter", "position"))
