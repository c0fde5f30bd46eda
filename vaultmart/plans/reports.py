"""Management reports over the current-state star schema.

Each function takes a :class:`~vaultmart.plans.star.Star`, or the
:class:`~vaultmart.plans.mart.PublishedMart`, and returns a lazy DataFrame
with the report's columns. Money sums are exact decimals; the two
rounding rules of the reports are kept apart: whole numbers round ties to
even, two-decimal figures round halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.expressions import (days_between, exact_mean, money_sum, month_abbrev,
                                             percent_of, round_2dp, round_whole_even)
from vaultmart.operators.relational import growing
from vaultmart.operators.windows import trailing_sum_count
from vaultmart.plans.star import Star
from vaultmart.session import stored

DEC2 = "decimal(10,2)"


def days_to_ship(star: Star) -> DataFrame:
    """Min, mean and max whole days from order to shipment per category and priority."""
    lines = star.lines_with_order(columns=["order_id", "product_category", "ship_date"])
    days = days_between("order_date", "ship_date")
    grouped = lines.groupBy("product_category", "order_priority").agg(
        F.min(days).alias("_min"), F.sum(days).alias("_sum"), F.count(days).alias("_n"),
        F.max(days).alias("_max"))
    return (grouped.select(
        "product_category", "order_priority",
        round_2dp("_min").cast(DEC2).alias("min_days_to_ship"),
        round_2dp(exact_mean("_sum", "_n")).cast(DEC2).alias("avg_days_to_ship"),
        round_2dp("_max").cast(DEC2).alias("max_days_to_ship"))
        .orderBy(F.col("product_category").asc_nulls_last(), F.col("order_priority").desc_nulls_first()))


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The n best-selling products per category and their share of the category.

    The category total covers every product; the reported total sums only the
    kept products. Ranking uses a per-category row limit that Spark applies
    before the shuffle, and the totals come from a separate partial aggregate.
    """
    columns = ["product_id", "product_name", "product_category", "sales"]
    products = (star.lines(products=True, columns=columns).where(F.col("product_category").isNotNull())
                .groupBy("product_id", "product_name", "product_category")
                .agg(money_sum("sales").alias("_sales")))
    totals = products.groupBy("product_category").agg(F.sum("_sales").alias("_category_sales"))
    rank = Window.partitionBy("product_category").orderBy(F.col("_sales").desc_nulls_first(),
                                                          F.col("product_id").asc())
    kept = (products.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n)
            .where(F.col("_sales").isNotNull()))
    kept_total = Window.partitionBy("product_category")
    return (kept.join(totals, "product_category")
            .select("product_category",
                    round_whole_even(F.sum("_sales").over(kept_total)).cast("bigint")
                    .alias("total_sales_per_category"),
                    "product_name",
                    round_2dp(percent_of("_sales", "_category_sales"))
                    .cast(DEC2).alias("percentage_of_category"))
            .orderBy(F.col("total_sales_per_category").desc_nulls_first(),
                     F.col("percentage_of_category").desc_nulls_first()))


def top_customers(star: Star, n: int = 3) -> DataFrame:
    """The n most profitable customers per calendar month and segment.

    Months pool across years. Group totals cover all customers and are
    rounded before the percentages divide by them.
    """
    lines = (star.lines_with_order(columns=["order_id", "customer_id", "sales", "profit"])
             .join(growing(star.dim_customer.select("customer_id", "customer_name", "customer_segment")),
                   "customer_id", "left"))
    base = (lines.withColumn("_month", F.month("order_date"))
            .withColumn("_abbrev", month_abbrev("order_date"))
            .groupBy("customer_id", "customer_name", "customer_segment", "_month", "_abbrev")
            .agg(money_sum("profit").alias("_profit"), money_sum("sales").alias("_sales"))
            .where(F.col("_month").isNotNull() & F.col("customer_segment").isNotNull()))
    totals = base.groupBy("_month", "customer_segment").agg(
        round_whole_even(F.sum("_profit")).alias("_total_profit"),
        round_whole_even(F.sum("_sales")).alias("_total_sales"))
    rank = Window.partitionBy("_month", "customer_segment").orderBy(
        F.col("_profit").desc_nulls_first(), F.col("customer_id").asc())
    best = (base.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n)
            .where(F.col("_profit").isNotNull() & F.col("_sales").isNotNull()))

    def share(part: str, total: str):
        return round_whole_even(percent_of(part, total)).cast("bigint")

    return (best.join(totals, ["_month", "customer_segment"])
            .select(F.col("_month").cast("int").alias("month_order"),
                    F.col("_abbrev").alias("month"),
                    F.col("customer_segment").alias("segment"),
                    F.col("_total_profit").cast("bigint").alias("total_profit"),
                    F.col("_total_sales").cast("bigint").alias("total_sales"),
                    "customer_name",
                    round_whole_even("_profit").cast("bigint").alias("profit_per_customer"),
                    share("_profit", "_total_profit").alias("percentage_of_total_profit"),
                    round_whole_even("_sales").cast("bigint").alias("sales_per_customer"),
                    share("_sales", "_total_sales").alias("percentage_of_total_sales"))
            .distinct()
            .orderBy("month_order", "segment", F.col("profit_per_customer").desc(),
                     F.col("sales_per_customer").desc()))


ORDER_INFO_ELEMENTS = ["Order ID", "Order Date", "Order Priority", "Customer Name",
                       "Customer Segment", "Ship Date", "Sales", "Profit"]


def order_info(star: Star, order_id: int) -> DataFrame:
    """One order as (element, status, position) rows, one set per customer name and segment.

    On the published mart the order id filter reaches the Parquet scans, so a
    lookup reads only the row groups that can hold the order. Raw sheets have
    to be validated first, as a whole.
    """
    order = star.dim_order.where(F.col("order_id") == F.lit(order_id))
    lines = (star.lines(columns=["order_id", "customer_id", "ship_date", "sales", "profit"])
             .where(F.col("order_id") == F.lit(order_id))
             .join(growing(star.dim_customer.select("customer_id", "customer_name", "customer_segment")),
                   "customer_id", "left")
             .groupBy("order_id", "customer_name", "customer_segment")
             .agg(F.max("ship_date").alias("_ship"), money_sum("sales").alias("_sales"),
                  money_sum("profit").alias("_profit")))
    wide = order.join(lines, "order_id", "left").select(
        F.col("order_id").cast("string").alias("Order ID"),
        F.date_format("order_date", "yyyy-MM-dd").alias("Order Date"),
        F.col("order_priority").alias("Order Priority"),
        F.col("customer_name").alias("Customer Name"),
        F.col("customer_segment").alias("Customer Segment"),
        F.date_format("_ship", "yyyy-MM-dd").alias("Ship Date"),
        round_whole_even("_sales").cast("bigint").cast("string").alias("Sales"),
        round_whole_even("_profit").cast("bigint").cast("string").alias("Profit"))
    labelled = F.array(*[F.struct(F.lit(name).alias("element"), F.col(f"`{name}`").alias("status"),
                                  F.lit(i + 1).alias("position"))
                         for i, name in enumerate(ORDER_INFO_ELEMENTS)])
    return (wide.select(F.explode(labelled).alias("_e")).select("_e.*")
            .distinct().orderBy("position", "status"))


def _weekly_base(star: Star) -> DataFrame:
    """Exact sales and profit per (ISO week, category, sub-category) with rounded running totals.

    The running window has no partition key, which is safe because its input
    is an aggregate bounded by 53 weeks times the category tree.
    """
    columns = ["order_id", "product_category", "product_sub_category", "sales", "profit"]
    base = (star.lines_with_order(columns=columns)
            .withColumn("week", F.weekofyear("order_date"))
            .groupBy("week", "product_category", "product_sub_category")
            .agg(money_sum("sales").alias("_sales"), money_sum("profit").alias("_profit")))
    running = Window.orderBy(F.col("week").asc_nulls_last(), F.col("product_category").asc_nulls_last(),
                             F.col("product_sub_category").asc_nulls_last()
                             ).rowsBetween(Window.unboundedPreceding, 0)
    named = F.col("product_category").isNotNull() & F.col("product_sub_category").isNotNull()
    return (base
            .withColumn("_run_sales", round_whole_even(F.sum("_sales").over(running)))
            .withColumn("_run_profit", round_whole_even(F.sum("_profit").over(running)))
            .withColumn("_den_sales", F.when(named, F.col("_run_sales")))
            .withColumn("_den_profit", F.when(named, F.col("_run_profit"))))


def _weekly_overview(base: DataFrame) -> DataFrame:
    rolled = base.groupingSets(
        [["week", "product_category", "product_sub_category"], ["week", "product_category"], ["week"]],
        "week", "product_category", "product_sub_category",
    ).agg(F.sum("_sales").alias("_sales"), F.sum("_profit").alias("_profit"),
          F.sum("_den_sales").alias("_den_sales"), F.sum("_den_profit").alias("_den_profit"),
          F.grouping_id().alias("_level"))

    def pct(part: str, den: str):
        return round_2dp(percent_of(part, den)).cast(DEC2)

    return rolled.select(
        F.col("week").cast("int").alias("week"),
        "product_category", "product_sub_category",
        round_whole_even("_sales").cast("bigint").alias("sales"),
        pct("_sales", "_den_sales").alias("percentage_of_total_sales"),
        round_whole_even("_profit").cast("bigint").alias("profit"),
        pct("_profit", "_den_profit").alias("percentage_of_total_profit"),
        "_level")


def profit_per_week(star: Star, week: int) -> DataFrame:
    """One ISO week by category and sub-category, with category subtotals and a week total.

    Percentages divide by running totals taken over all weeks, so the week is
    selected only after the running window.
    """
    base = _weekly_base(star).where(F.col("week") == F.lit(week))
    return (_weekly_overview(base)
            .orderBy(F.col("product_category").asc_nulls_last(), F.col("_level"),
                     F.col("product_sub_category").asc_nulls_last())
            .drop("week", "_level"))


def profit_per_week_all_weeks(star: Star) -> DataFrame:
    """The weekly overview of every ISO week present, with the week as a column."""
    base = _weekly_base(star).where(F.col("week").isNotNull())
    return (_weekly_overview(base)
            .orderBy("week", F.col("product_category").asc_nulls_last(), F.col("_level"),
                     F.col("product_sub_category").asc_nulls_last())
            .drop("_level"))


def processing_time(star: Star) -> DataFrame:
    """Per order: the largest whole-day gap from order date to ship date over its lines."""
    days = (star.lines_with_order(columns=["order_id", "ship_date"])
            .groupBy("order_id").agg(F.max(days_between("order_date", "ship_date")).alias("processing_time")))
    return (star.dim_order.select("order_id").join(days, "order_id", "left")
            .select("order_id", F.col("processing_time").cast("int")))


def expected_processing_time(star: Star) -> DataFrame:
    """Per order: the rounded mean days to ship of its last line and the four lines before it.

    Lines are grouped by the customer's state, the order priority and the ship
    mode and ordered by (order date, row id). Groups are split by order day so
    that a hot state or account does not end up in one task.
    """
    states = star.dim_customer.select("customer_id", F.col("state_or_province").alias("_state"))
    lines = (star.lines_with_order().join(growing(states), "customer_id", "left")
             .withColumn("_days", days_between("order_date", "ship_date"))
             .withColumn("_day", F.to_date("order_date"))
             .select("order_id", "row_id", "manager_id", "order_date", "order_priority", "ship_mode",
                     "_state", "_day", "_days"))
    # The windows below read these few columns several times, so they are stored once.
    smoothed = trailing_sum_count(stored(lines, "shipping-days"), ["_state", "order_priority", "ship_mode"],
                                  ["order_date", "row_id", "manager_id"], "_day", "_days", 4)
    value = round_whole_even(exact_mean("_sum", "_count")).cast("int")
    last = (smoothed.groupBy("order_id")
            .agg(F.max_by(value, F.struct("row_id", "manager_id")).alias("expected_processing_time")))
    return star.dim_order.select("order_id").join(last, "order_id", "left")
