"""What changed over all extracts: customers' first and latest orders, articles' prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.expressions import days_between


def customer_first_last_order(lines: DataFrame) -> DataFrame:
    """Each customer's first and latest order date, orders, and days since the latest one, for churn reporting.

    Lines that later extracts no longer hold still count. Days run up to the
    latest extract.
    """
    latest = lines.agg(F.max("extracted_at").alias("_latest"))
    customers = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"),
    )
    return customers.join(F.broadcast(latest)).select(
        "customer_id", "first_order_date", "last_order_date", "orders",
        days_between("last_order_date", "_latest").cast("int").alias("days_since_last_order"),
    )


def product_price_changes(prices: DataFrame) -> DataFrame:
    """Articles whose unit price or base margin differs from the latest earlier extract that lists them.

    A change to or from NULL counts; an article's first appearance does not.
    """
    values = ["extracted_at", "unit_price", "product_base_margin"]
    product = ["product_name", "product_sub_category", "product_category", "product_container"]
    before = Window.partitionBy("article_id").orderBy("extracted_at")
    rows = prices.select("article_id", *values, *product).dropDuplicates(["extracted_at", "article_id"])
    rows = rows.select("*", *[F.lag(c).over(before).alias(f"_{c}") for c in values])
    same = (F.col("unit_price").eqNullSafe(F.col("_unit_price"))
            & F.col("product_base_margin").eqNullSafe(F.col("_product_base_margin")))
    return rows.where(F.col("_extracted_at").isNotNull() & ~same).select(
        "extracted_at", "article_id", *product,
        F.col("_extracted_at").alias("previous_extracted_at"),
        F.col("_unit_price").alias("old_unit_price"), F.col("unit_price").alias("new_unit_price"),
        F.col("_product_base_margin").alias("old_base_margin"), F.col("product_base_margin").alias("new_base_margin"),
    )
