"""Export of the wide line table as a folder partitioned by order year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.sources.store import TableStore


def export_wide_sales(wide: DataFrame, store: TableStore, table: str = "wide_sales") -> DataFrame:
    """Write ``wide`` as a new committed version partitioned by (year, month); count it back.

    The file ``CURRENT`` in the table's folder then names the new version's
    folder. Readers that follow it see either the old export or the new one,
    never a mix. Earlier versions stay for readers that still use them. Rows are clustered by partition
    before writing, so each task writes few files; a large month is split
    among several tasks.
    """
    shaped = (wide.withColumn("year", F.year("order_date")).withColumn("month", F.month("order_date"))
              .hint("rebalance", F.col("year"), F.col("month")))
    store.write(shaped, table, store.next_version(table), partition_by=["year", "month"])
    store.point_to_current(table)
    return (store.read(table).groupBy(F.col("year").cast("int").alias("year"),
                                      F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count")))
