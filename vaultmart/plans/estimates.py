"""Fast estimates and samples for dashboards and audits.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch of ``percentile_approx``; both merge partial
sketches, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import days_between
from vaultmart.plans.star import FACT_COLUMNS, Star


def approx_distinct_customers_by_month(star: Star, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per calendar month (relative error ~1%)."""
    return (star.lines_with_order().where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").cast("int").alias("year"),
                     F.month("order_date").cast("int").alias("month"))
            .agg(F.approx_count_distinct("customer_id", relative_error).cast("double").alias("customers")))


def approx_days_to_ship_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of days to ship per category (rank error 1/accuracy)."""
    days = days_between("order_date", "ship_date")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (star.lines_with_order().where(days.isNotNull())
            .groupBy("product_category").agg(q.alias("_q"))
            .select("product_category", *[F.col("_q")[i].cast("int").alias(name)
                                          for i, name in enumerate(["p50", "p90", "p99"])]))


def frequent_products(star: Star, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all sales lines, with their line counts.

    Counting per product is a partial aggregation, so its cost stays linear
    and the product catalogue, not the line count, bounds the shuffled data.
    """
    lines = star.lines(products=True)
    counts = lines.groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("_lines"))
    total = lines.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.join(F.broadcast(total), F.col("_lines") >= F.col("_n") * F.lit(min_share))
            .select("product_id", "product_name", F.col("_lines").cast("double").alias("lines")))


def sample_fraction_key(key, seed: int):
    """A uniform number in [0, 1) that depends only on the key and the seed."""
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53))


def stratified_line_sample(star: Star, fraction: float, seed: int) -> DataFrame:
    """Each fact row kept independently with probability ``fraction``.

    The draw hashes the sales id with the seed instead of using ``rand()``, so
    the sample does not depend on partitioning and a rerun returns the same
    rows. Every region gets the same fraction because every row does.
    """
    facts = star.fact_sales
    if fraction >= 1:
        return facts
    return facts.where(sample_fraction_key(F.col("sales_id"), seed) < F.lit(fraction)).select(*FACT_COLUMNS)
