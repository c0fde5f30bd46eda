"""Customer-id reconciliation: ids that appear to be one party.

Two customer ids are linked when rows of each carry the same name (trimmed,
lower-cased) and postal code. Each shared (name, postal code) key links its
ids to the key's smallest id, which gives a star per key instead of all
pairs; chains across keys are closed by connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import ts_literal
from vaultmart.operators.components import connected_components
from vaultmart.plans.staging import latest_extract
from vaultmart.sources.tables import Sheets


def normalised_name(c):
    """Name with surrounding Unicode white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def reconcile_customer_ids(sheets: Sheets) -> DataFrame:
    """(customer_id, party_id, party_size) for every customer id of the latest extract."""
    latest = latest_extract(sheets.lines)
    rows = sheets.lines.where(F.col("extracted_at") == ts_literal(latest))
    ids = rows.select(F.col("customer_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    keyed = (rows.where(F.col("customer_name").isNotNull() & F.col("postal_code").isNotNull()
                        & F.col("customer_id").isNotNull())
             .select(normalised_name("customer_name").alias("_name"), "postal_code", "customer_id")
             .distinct())
    anchors = keyed.groupBy("_name", "postal_code").agg(F.min("customer_id").alias("_anchor"))
    edges = (keyed.join(anchors, ["_name", "postal_code"])
             .select(F.col("customer_id").alias("src"), F.col("_anchor").alias("dst")))
    parties = connected_components(ids, edges)
    sizes = parties.groupBy("component").agg(F.count(F.lit(1)).alias("party_size"))
    return (parties.join(sizes, "component")
            .select(F.col("id").alias("customer_id"), F.col("component").alias("party_id"), "party_size"))
