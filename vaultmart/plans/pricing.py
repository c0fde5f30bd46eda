"""Compare the prices agreed on order lines with the list prices of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import ts_literal
from vaultmart.plans.staging import extract_times, latest_extract


def check_agreed_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Lines of the latest extract priced under or over every list price of their product, and lines that can't be compared.

    The price sheet in force at the order date counts: the latest one not
    after it, or the first of all. Names are compared without case and outer
    blanks. ``finding`` is 'below', 'above', or 'unknown' where the line or the
    sheet lacks a price.
    """
    name = lambda c: F.lower(F.trim(c)).alias("_name")
    columns = ["order_id", "product_name", "unit_price", "order_date"]
    current = lines.where(F.col("extracted_at") == ts_literal(latest_extract(lines)))
    current = current.groupBy("row_id").agg(F.min(F.struct(*columns)).alias("_line")).select("row_id", "_line.*")
    # One value per price sheet.
    sheets = F.array(*map(ts_literal, extract_times(prices)))
    in_force = F.coalesce(F.array_max(F.filter(sheets, lambda at: at <= F.col("order_date"))), F.array_min(sheets))
    ranges = prices.where(F.col("unit_price").isNotNull()).groupBy(F.col("extracted_at").alias("price_sheet"), name("product_name")).agg(
        F.min("unit_price").alias("lowest_price"), F.max("unit_price").alias("highest_price")
    )
    compared = current.withColumn("price_sheet", in_force).withColumn("_name", name("product_name")).join(
        ranges, ["price_sheet", "_name"], "left"
    )
    finding = (F.when(F.col("unit_price").isNull() | F.col("lowest_price").isNull(), "unknown")
               .when(F.col("unit_price") < F.col("lowest_price"), "below")
               .when(F.col("unit_price") > F.col("highest_price"), "above"))
    return compared.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        "row_id", "order_id", "product_name", "unit_price", "price_sheet", "lowest_price", "highest_price", "finding"
    )
