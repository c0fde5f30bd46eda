"""The published mart as a source of reports.

:class:`PublishedMart` offers what the reports ask of a
:class:`~vaultmart.plans.star.Star`, but reads the stored mart tables, so a
report neither stages nor numbers anything and its filters reach the Parquet
scans. Row ids are not part of the mart: the expected processing time needs
them and is added to the order table by ``enrich_orders``.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.operators.relational import growing
from vaultmart.plans import reports
from vaultmart.plans.star import CUSTOMER_ATTRS, FACT_COLUMNS, ORDER_ATTRS, PRODUCT_ATTRS, SHIPMENT_ATTRS
from vaultmart.sources.store import TableStore

REPORTS = {
    "days_to_ship": reports.days_to_ship,
    "top_products": reports.top_products,
    "top_customers": reports.top_customers,
    "profit_per_week": reports.profit_per_week_all_weeks,
}


class PublishedMart:
    """The mart as load ``load_no`` published it (by default the latest)."""

    def __init__(self, store: TableStore, load_no: int | None = None):
        self.store = store
        self.before = None if load_no is None else load_no + 1

    def _table(self, entity: str, columns: list[str]) -> DataFrame:
        return self.store.read(f"mart_{entity}", self.before).select(*columns)

    @cached_property
    def extract(self):
        """The time of the extract that this mart shows."""
        return self.store.read("load_log", self.before).agg(F.max("extracted_at")).first()[0]

    @cached_property
    def dim_manager(self) -> DataFrame:
        return self._table("manager", ["manager_id", "region", "manager"])

    @cached_property
    def dim_order(self) -> DataFrame:
        return self._table("order", ["order_id", *ORDER_ATTRS, "status"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._table("customer", ["customer_id", *CUSTOMER_ATTRS])

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._table("product", ["product_id", *PRODUCT_ATTRS])

    @cached_property
    def dim_shipment(self) -> DataFrame:
        return self._table("shipment", ["shipping_id", *SHIPMENT_ATTRS])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._table("sales", FACT_COLUMNS)

    def lines(self, products: bool = False, shipments: bool = False, sales: bool = False,
              columns: list[str] | None = None) -> DataFrame:
        """Fact rows with manager, product and shipment attributes.

        With ``columns``, only the dimensions that hold one of them are
        joined. The fact carries all ids, so the other arguments change nothing.
        """
        df = self.fact_sales
        for key, dimension in (("manager_id", self.dim_manager), ("product_id", growing(self.dim_product)),
                               ("shipping_id", growing(self.dim_shipment))):
            if columns is None or any(c in columns for c in dimension.columns if c != key):
                df = df.join(dimension, key)
        return df if columns is None else df.select(*columns)

    def lines_with_order(self, products: bool = False, shipments: bool = False, sales: bool = False,
                         columns: list[str] | None = None) -> DataFrame:
        """Fact rows with the order's date, priority and status."""
        return self.lines(products, shipments, sales, columns).join(growing(self.dim_order), "order_id", "left")


def report_rows(mart: PublishedMart) -> DataFrame:
    """The rows that each report returns on ``mart``, as (report, row), a row being its columns in JSON."""
    parts = []
    for name, report in REPORTS.items():
        now = report(mart)
        parts.append(now.select(F.lit(name).alias("report"), F.to_json(F.struct(*now.columns), {"ignoreNullFields": "false"}).alias("row")))
    return reduce(DataFrame.unionByName, parts)


def count_changes(now: DataFrame, before: DataFrame | None) -> DataFrame:
    """Per report, the number of rows in ``now``, and of those that ``before`` lacks: (report, row_count, changed_rows)."""
    known = F.lit(None).cast("boolean")
    if before is None:
        marked = now.withColumn("known", known)
    else:
        marked = now.join(before.distinct().withColumn("known", F.lit(True)), ["report", "row"], "left")
    names = now.sparkSession.createDataFrame([(name,) for name in REPORTS], "report string")
    counts = marked.groupBy("report").agg(F.count("*").alias("row_count"), F.count_if(F.col("known").isNull()).alias("changed_rows"))
    return names.join(counts, "report", "left").na.fill(0)


def report_changes(store: TableStore) -> DataFrame:
    """Per load and report, what the refresh counted after that load: (extracted_at, report, row_count, changed_rows)."""
    return store.read("report_changes").select("extracted_at", "report", "row_count", "changed_rows")
