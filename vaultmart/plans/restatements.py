"""Explain how reported monthly sales changed from one extract to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import MONEY
from vaultmart.plans.staging import PAIR, extract_ordinals


def sales_restatements(lines: DataFrame) -> DataFrame:
    """Per extract and order month: opening sales, what lines added, removed and corrected changed, and closing sales.

    A line whose order date moves to another month is removed from the one and
    added to the other. Each line meets itself in the extract before by one
    grouping: every row counts once for its own extract and once for the next.
    """
    extracts = extract_ordinals(lines)
    rows = lines.groupBy(*PAIR).agg(F.min(F.struct("order_date", "sales")).alias("_line")).join(extracts, "extracted_at")
    sales = F.coalesce(F.col("_line.sales").cast(MONEY), F.lit(0).cast(MONEY))
    rows = rows.select("extract_no", "row_id", F.trunc("_line.order_date", "month").alias("month"), sales.alias("sales"))
    here = F.array(F.struct(F.col("extract_no"), F.col("sales").alias("now"), F.lit(None).cast(MONEY).alias("before")),
                   F.struct((F.col("extract_no") + 1).alias("extract_no"), F.lit(None).cast(MONEY).alias("now"), F.col("sales").alias("before")))
    lived = rows.select("row_id", "month", F.inline(here)).groupBy("extract_no", "row_id", "month").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name)
    months = lived.groupBy("extract_no", "month").agg(
        total(F.col("before"), "opening_sales"), total(F.when(F.col("before").isNull(), F.col("now")), "added_sales"),
        total(F.when(F.col("now").isNull(), F.col("before")), "removed_sales"), total(F.col("now") - F.col("before"), "corrected_sales"),
        total(F.col("now"), "closing_sales"),
    )
    return months.join(extracts, "extract_no").select(
        "extracted_at", "month", "opening_sales", "added_sales", "removed_sales", "corrected_sales", "closing_sales"
    )
