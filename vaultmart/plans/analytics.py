"""Sales analytics over the current-state star schema.

All measures are exact decimal sums of the two-place money values; groups
with only NULL values sum to 0 where the report says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.expressions import (MONEY, days_between, money_sum, money_total,
                                             ts_literal)
from vaultmart.plans.star import Star


def _money(c):
    return c.cast(MONEY)


def monthly_sales_by_region(star: Star) -> DataFrame:
    """Sales, profit, lines and orders per calendar month, region and manager, years apart."""
    lines = star.lines_with_order()
    return (lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                          "region", "manager")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
                 _money(money_total("sales")).alias("sales"), _money(money_total("profit")).alias("profit"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"), "region", "manager",
                    "lines", "orders", "sales", "profit"))


def category_sales_by_year(star: Star) -> DataFrame:
    """Yearly sales and profit per category with growth over the category's previous year."""
    yearly = (star.lines_with_order()
              .groupBy(F.year("order_date").cast("int").alias("year"), "product_category")
              .agg(money_total("sales").alias("_sales"), money_total("profit").alias("_profit")))
    before = yearly.select((F.col("year") + 1).alias("year"), "product_category",
                           F.col("_sales").alias("_previous"))
    growth = ((F.col("_sales") - F.col("_previous")).cast("decimal(24,2)")
              / F.nullif(F.col("_previous"), F.lit(0)).cast("decimal(24,2)")).cast("double")
    return (yearly.join(before, ["year", "product_category"], "left")
            .select("year", "product_category", _money(F.col("_sales")).alias("sales"),
                    _money(F.col("_profit")).alias("profit"), growth.alias("sales_growth")))


def shipping_by_mode_priority(star: Star) -> DataFrame:
    """Lines, shipping cost and mean days to ship per ship mode and order priority."""
    lines = star.lines_with_order()
    days = days_between("order_date", "ship_date")
    grouped = lines.groupBy("ship_mode", "order_priority").agg(
        F.count(F.lit(1)).alias("lines"),
        money_total("shipping_cost").alias("_cost"),
        F.count("shipping_cost").alias("_costed"),
        F.avg(days).alias("avg_days_to_ship"))
    return grouped.select(
        "ship_mode", "order_priority", "lines", _money(F.col("_cost")).alias("shipping_cost"),
        (F.col("_cost").cast("double") / F.nullif(F.col("_costed"), F.lit(0))).alias("avg_shipping_cost"),
        F.col("avg_days_to_ship").cast("double"))


def discount_profit_bands(star: Star) -> DataFrame:
    """Lines, sales, profit and loss-making lines per discount value."""
    return (star.lines().groupBy("discount")
            .agg(F.count(F.lit(1)).alias("lines"), _money(money_total("sales")).alias("sales"),
                 _money(money_total("profit")).alias("profit"),
                 F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines"))
            .withColumn("loss_share", F.col("loss_lines") / F.col("lines")))


def loss_making_products(star: Star) -> DataFrame:
    """Products whose lines lose money in total."""
    return (star.lines(products=True)
            .groupBy("product_id", "product_name", "product_category", "product_sub_category")
            .agg(_money(money_sum("sales")).alias("sales"), _money(money_sum("profit")).alias("profit"),
                 F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines"))
            .where(F.col("profit") < 0))


def customer_rfm(star: Star) -> DataFrame:
    """Recency, frequency and monetary value of every customer."""
    per_customer = (star.lines_with_order().groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order_date"),
                         F.countDistinct("order_id").alias("frequency"),
                         _money(money_sum("sales")).alias("monetary")))
    return (star.dim_customer.select("customer_id", "customer_name", "customer_segment")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_name", "customer_segment", "last_order_date",
                    days_between("last_order_date", ts_literal(star.extract)).alias("recency_days"),
                    F.coalesce("frequency", F.lit(0)).alias("frequency"), "monetary"))


def sales_rollup_region_category(star: Star) -> DataFrame:
    """Sales and profit by region and category with region subtotals and a grand total."""
    rolled = (star.lines()
              .groupingSets([["region", "product_category"], ["region"], []], "region", "product_category")
              .agg(F.count(F.lit(1)).alias("lines"), _money(money_total("sales")).alias("sales"),
                   _money(money_total("profit")).alias("profit"), F.grouping_id().alias("_level")))
    level = (F.when(F.col("_level") == 0, "detail").when(F.col("_level") == 1, "region")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "region", "product_category", "lines", "sales", "profit")


def _daily(wide: DataFrame) -> DataFrame:
    return (wide.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(money_total("sales").alias("_sales"), money_total("profit").alias("_profit")))


def cumulative_daily_sales(wide: DataFrame) -> DataFrame:
    """Daily sales and profit with running totals from the first order date.

    The running window spans the daily series, one row per calendar day with
    orders, so its size follows the calendar rather than the data volume.
    """
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return _daily(wide).select(
        "order_date", _money(F.col("_sales")).alias("sales"), _money(F.col("_profit")).alias("profit"),
        F.sum("_sales").over(upto).cast("decimal(20,2)").alias("running_sales"),
        F.sum("_profit").over(upto).cast("decimal(20,2)").alias("running_profit"))


def daily_sales_moving_average(wide: DataFrame) -> DataFrame:
    """Daily sales with the mean over the seven calendar days ending on each date.

    Days without orders count as zero; the range frame runs on the day number.
    """
    day_no = F.unix_date(F.to_date("order_date"))
    week = Window.orderBy("_day").rangeBetween(-6, 0)
    return (_daily(wide).withColumn("_day", day_no)
            .select("order_date", _money(F.col("_sales")).alias("sales"),
                    (F.sum("_sales").over(week).cast("double") / 7).alias("avg_7d")))


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers per first-order month cohort still ordering n months later."""
    months = (star.lines_with_order().where(F.col("order_date").isNotNull())
              .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("_month"))
              .distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.year("_month") * 12 + F.month("_month")
             - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    return (months.join(cohorts, "customer_id")
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .join(sizes, "cohort_month"))


def returned_orders_by_manager(star: Star) -> DataFrame:
    """Returned orders, return rate and returned sales per region manager."""
    lines = star.lines_with_order().withColumn("_returned", F.col("status") != F.lit("Delivered"))
    grouped = lines.groupBy("region", "manager").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("_returned"), F.col("order_id"))).alias("returned_orders"),
        money_total(F.when(F.col("_returned"), F.col("sales"))).alias("_returned_sales"))
    return grouped.select("region", "manager", "orders", "returned_orders",
                          (F.col("returned_orders") / F.col("orders")).alias("return_rate"),
                          F.col("_returned_sales").cast("double").alias("returned_sales"))


def manager_sales_by_month(star: Star) -> DataFrame:
    """Sales, profit, orders and returned orders per region manager and month of the order date."""
    lines = star.lines_with_order(columns=["order_id", "manager", "sales", "profit"])
    # Sums per order come first, so that orders are counted without a distinct over all lines.
    orders = lines.groupBy("manager", F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                           "order_id", "status").agg(money_total("sales").alias("_sales"), money_total("profit").alias("_profit"))
    return orders.groupBy("manager", "year", "month").agg(
        F.sum("_sales").cast("decimal(18,2)").alias("sales"),
        F.sum("_profit").cast("decimal(18,2)").alias("profit"),
        F.count("order_id").alias("orders"),
        F.count_if(F.col("order_id").isNotNull() & (F.col("status") != "Delivered")).alias("returned_orders"))
