"""Declared schemas of the Orders, Returns and Users sheets and their readers.

Every extract is a full snapshot of the order system, stamped with
``extracted_at``; the three sheets of all extracts sit in one table each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_priority", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("state_or_province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_sub_category", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_container", T.StringType()),
    T.StructField("product_base_margin", T.DoubleType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("shipping_cost", T.DoubleType()),
    T.StructField("ship_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("quantity_ordered_new", T.LongType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

RETURN_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

MANAGER_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]


@dataclass(frozen=True)
class Sheets:
    """The three sheets of any number of extracts."""

    lines: DataFrame
    returns: DataFrame
    managers: DataFrame


def read_sheets(spark: SparkSession, folder: str, fmt: str = "parquet") -> Sheets:
    """Read ``order_lines``, ``order_returns`` and ``region_managers`` from a folder.

    Schemas are declared, never inferred, so a drifting file fails loudly
    instead of silently changing types downstream.
    """
    def load(name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).format(fmt).load(f"{folder}/{name}.{fmt}")

    return Sheets(
        lines=load("order_lines", ORDER_LINE_SCHEMA),
        returns=load("order_returns", RETURN_SCHEMA),
        managers=load("region_managers", MANAGER_SCHEMA),
    )
