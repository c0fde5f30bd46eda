"""Normalise order lines into a star schema with ids that survive reloads.

Ids of generated keys (manager, product, shipment, sales) are assigned in
load order: extracts load in ascending ``extracted_at`` and keys first seen
in an extract are numbered after the highest id so far, by their lowest
sheet row or row id in that extract. That is the same as numbering every key
once by (first extract, first position), which one distributed pass over the
history computes without looping over extracts.

:class:`Star` holds lazy DataFrames for one chosen extract (by default the
latest). Lines of one region with two managers repeat once per manager, and
lines whose region has no manager drop, as the inner join to the Users sheet
implies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import ts_literal
from vaultmart.functions.ids import dense_ids, spread_splits
from vaultmart.operators.relational import first_occurrence, growing, join_on_tuple, latest_tuple, tuple_key
from vaultmart.plans.staging import kept_lines, latest_extract, staged_lines, staged_returns
from vaultmart.sources.tables import Sheets

ORDER_ATTRS = ["order_date", "order_priority"]
CUSTOMER_ATTRS = ["customer_name", "customer_segment", "country", "region",
                  "state_or_province", "city", "postal_code"]
PRODUCT_ATTRS = ["product_name", "product_sub_category", "product_category",
                 "product_container", "product_base_margin"]
SHIPMENT_ATTRS = ["ship_mode", "shipping_cost", "ship_date"]
MEASURES = ["unit_price", "quantity_ordered_new", "sales", "discount", "profit"]
FACT_COLUMNS = ["sales_id", "order_id", "customer_id", "manager_id", "product_id",
                "shipping_id", *MEASURES]


# ---------------------------------------------------------------- key maps

def manager_key_map(managers: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """(region, manager) pair -> manager_id, numbered by first extract and lowest sheet row.

    ``splits`` optionally bucket sheet rows (see :func:`spread_splits`).
    """
    first = first_occurrence(managers, ["region", "manager"], "extracted_at", "sheet_row")
    return dense_ids(first, ["first_extracted_at", "_first", "region", "manager"], "manager_id",
                     spread_col="_first", splits=splits).drop("_first")


def tuple_key_map(kept: DataFrame, attrs: list[str], id_col: str,
                  splits: list[float] | None = None) -> DataFrame:
    """Attribute tuple -> id, numbered by first extract and lowest row id there.

    ``splits`` optionally bucket row ids (see :func:`spread_splits`).
    """
    first = first_occurrence(kept, attrs, "extracted_at", "row_id")
    return dense_ids(first, ["first_extracted_at", "_first"], id_col, spread_col="_first",
                     splits=splits).drop("_first")


def sales_key_map(kept: DataFrame, splits: list[float] | None = None) -> DataFrame:
    """row_id -> sales_id, numbered by first extract that kept the line, then row id."""
    first = kept.groupBy("row_id").agg(F.min("extracted_at").alias("first_extracted_at"))
    return dense_ids(first, ["first_extracted_at", "row_id"], "sales_id", spread_col="row_id", splits=splits)


# ---------------------------------------------------------- per-extract dims

def orders_by_extract(kept: DataFrame, returns: DataFrame) -> DataFrame:
    """dim_order of each extract present in ``kept`` (keyed by extracted_at, order_id)."""
    orders = latest_tuple(kept, ["extracted_at", "order_id"], ORDER_ATTRS, "row_id")
    status = (staged_returns(returns).groupBy("extracted_at", "order_id")
              .agg(F.min("status").alias("_status")))
    return (orders.join(growing(status), ["extracted_at", "order_id"], "left")
            .select("extracted_at", "order_id", *ORDER_ATTRS,
                    F.coalesce("_status", F.lit("Delivered")).alias("status")))


def customers_by_extract(kept: DataFrame) -> DataFrame:
    """dim_customer of each extract present in ``kept``."""
    return latest_tuple(kept, ["extracted_at", "customer_id"], CUSTOMER_ATTRS, "row_id")


def managers_by_extract(managers: DataFrame, key_map: DataFrame) -> DataFrame:
    """Distinct (region, manager) pairs of each extract with their stable ids."""
    pairs = managers.select("extracted_at", "region", "manager").distinct()
    return pairs.join(key_map.select("region", "manager", "manager_id"), ["region", "manager"])


def tuples_by_extract(kept: DataFrame, key_map: DataFrame, attrs: list[str], id_col: str) -> DataFrame:
    """Distinct attribute tuples of each extract with their stable ids."""
    distinct = kept.select("extracted_at", *attrs).distinct()
    return join_on_tuple(distinct, key_map.select(id_col, *attrs), attrs).select("extracted_at", id_col, *attrs)


def fact_lines_of(kept: DataFrame, managers_ids: DataFrame, sales_map: DataFrame | None,
                  product_map: DataFrame | None, shipment_map: DataFrame | None) -> DataFrame:
    """Kept lines with their manager id, and the sales, product and shipment ids asked for.

    Every line column stays, so reports read product and shipment attributes
    from the line itself (they are the tuple its id stands for) and join only
    the order and customer dimensions they need. Every kept line has exactly
    one sales id, so leaving the sales map out changes no row; reports that
    never show the id skip numbering the whole line history.
    """
    # Managers are few. Without the hint Spark may take the stored lines for smaller and broadcast them.
    df = kept.join(F.broadcast(managers_ids.select("extracted_at", "region", "manager", "manager_id")),
                   ["extracted_at", "region"])
    tuples = [(key_map, id_col, attrs, f"_{id_col}_key") for key_map, id_col, attrs in (
        (product_map, "product_id", PRODUCT_ATTRS), (shipment_map, "shipping_id", SHIPMENT_ATTRS)) if key_map is not None]
    # All keys are formed before the first join, so that attributes which nobody asks for are never shuffled.
    df = df.withColumns({key: tuple_key(attrs) for _, _, attrs, key in tuples})
    for key_map, id_col, attrs, key in tuples:
        df = df.join(growing(key_map.select(id_col, tuple_key(attrs).alias(key))), key).drop(key)
    if sales_map is not None:
        df = df.join(growing(sales_map.select("row_id", "sales_id")), "row_id")
    return df


class Star:
    """Lazy star schema of one extract (the latest unless ``extract`` is given)."""

    def __init__(self, sheets: Sheets, extract=None):
        self.sheets = sheets
        self.extract = extract if extract is not None else latest_extract(sheets.lines)

    def materialize(self, *names: str) -> "Star":
        """Store the named inputs once, for jobs that read them many times; each read takes only its columns."""
        from vaultmart.session import stored
        for name in names:
            self.__dict__[name] = stored(getattr(self, name), name)
        return self

    # history-wide inputs
    @cached_property
    def staged(self) -> DataFrame:
        return staged_lines(self.sheets.lines)

    @cached_property
    def kept_all(self) -> DataFrame:
        """Kept lines of every extract up to and including this one."""
        return kept_lines(self.staged.where(F.col("extracted_at") <= ts_literal(self.extract)),
                          self.sheets.managers)

    @cached_property
    def current_lines(self) -> DataFrame:
        """Kept lines of this extract, one per row id."""
        here = F.col("extracted_at") == ts_literal(self.extract)
        if "kept_all" in self.__dict__:
            return self.kept_all.where(here)
        # Jobs that need no key map don't look at earlier extracts.
        return kept_lines(staged_lines(self.sheets.lines.where(here)), self.sheets.managers)

    @cached_property
    def managers_all(self) -> DataFrame:
        return self.sheets.managers.where(F.col("extracted_at") <= ts_literal(self.extract))

    # key maps
    @cached_property
    def row_id_splits(self) -> list[float]:
        """Bucket bounds of row ids, from one scan of the raw column, shared by three maps."""
        lines = self.sheets.lines.where(F.col("extracted_at") <= ts_literal(self.extract))
        return spread_splits(lines.select("row_id"), "row_id")

    @cached_property
    def manager_map(self) -> DataFrame:
        return manager_key_map(self.managers_all,
                               spread_splits(self.managers_all.select("sheet_row"), "sheet_row"))

    @cached_property
    def product_map(self) -> DataFrame:
        return tuple_key_map(self.kept_all, PRODUCT_ATTRS, "product_id", self.row_id_splits)

    @cached_property
    def shipment_map(self) -> DataFrame:
        return tuple_key_map(self.kept_all, SHIPMENT_ATTRS, "shipping_id", self.row_id_splits)

    @cached_property
    def sales_map(self) -> DataFrame:
        return sales_key_map(self.kept_all, self.row_id_splits)

    # dimensions of this extract
    @cached_property
    def manager_ids(self) -> DataFrame:
        current = self.sheets.managers.where(F.col("extracted_at") == ts_literal(self.extract))
        return managers_by_extract(current, self.manager_map)

    @cached_property
    def dim_manager(self) -> DataFrame:
        return self.manager_ids.select("manager_id", "region", "manager")

    @cached_property
    def dim_order(self) -> DataFrame:
        returns = self.sheets.returns.where(F.col("extracted_at") == ts_literal(self.extract))
        return orders_by_extract(self.current_lines, returns).drop("extracted_at")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return customers_by_extract(self.current_lines).drop("extracted_at")

    @cached_property
    def dim_product(self) -> DataFrame:
        return tuples_by_extract(self.current_lines, self.product_map, PRODUCT_ATTRS,
                                 "product_id").drop("extracted_at")

    @cached_property
    def dim_shipment(self) -> DataFrame:
        return tuples_by_extract(self.current_lines, self.shipment_map, SHIPMENT_ATTRS,
                                 "shipping_id").drop("extracted_at")

    # facts
    def lines(self, products: bool = False, shipments: bool = False, sales: bool = False,
              columns: list[str] | None = None) -> DataFrame:
        """Fact rows of this extract carrying all line columns (or just ``columns``) plus the ids asked for."""
        df = fact_lines_of(self.current_lines, self.manager_ids, self.sales_map if sales else None,
                           self.product_map if products else None,
                           self.shipment_map if shipments else None)
        return df if columns is None else df.select(*columns)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.lines(products=True, shipments=True, sales=True).select(*FACT_COLUMNS)

    def lines_with_order(self, products: bool = False, shipments: bool = False,
                         sales: bool = False, columns: list[str] | None = None) -> DataFrame:
        """Fact rows with the order dimension's date, priority and status.

        The line's own order_date and order_priority give way to the order's.
        """
        facts = self.lines(products, shipments, sales, columns).drop(*ORDER_ATTRS)
        return facts.join(self.dim_order, "order_id", "left")
