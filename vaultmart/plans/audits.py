"""Audits of the raw extracts: control totals, key checks and line history.

These jobs read the sheets of every extract. "Collapsed" rows are one per
(extracted_at, row_id). Comparisons between consecutive extracts join each
extract's rows with the previous extract's rows shifted by one extract number,
so history of any length is compared in one distributed pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.expressions import MONEY, days_between, money_sum, ts_literal
from vaultmart.plans.staging import (collapsed_lines, extract_ordinals, latest_extract, quarantined_rows,
                                     row_hash)
from vaultmart.sources.store import TableStore
from vaultmart.sources.tables import Sheets


def extract_control_totals(sheets: Sheets) -> DataFrame:
    """Rows, lines, orders, customers, sales, profit and returns of each extract."""
    rows = sheets.lines.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("row_count"))
    lines = (collapsed_lines(sheets.lines).groupBy("extracted_at")
             .agg(F.count("row_id").alias("lines"), F.countDistinct("order_id").alias("orders"),
                  F.countDistinct("customer_id").alias("customers"),
                  money_sum("sales").cast(MONEY).alias("sales"),
                  money_sum("profit").cast(MONEY).alias("profit")))
    line_orders = sheets.lines.select("extracted_at", "order_id").distinct().withColumn("_known", F.lit(True))
    returned = (sheets.returns.where(F.col("order_id").isNotNull())
                .select("extracted_at", "order_id").distinct()
                .join(line_orders, ["extracted_at", "order_id"], "left")
                .groupBy("extracted_at")
                .agg(F.count(F.when(F.col("_known"), 1)).alias("returned_orders"),
                     F.count(F.when(F.col("_known").isNull(), 1)).alias("orphan_returns")))
    return (rows.join(lines, "extracted_at").join(returned, "extracted_at", "left")
            .select("extracted_at", "row_count", "lines", "orders", "customers", "sales", "profit",
                    F.coalesce("returned_orders", F.lit(0)).alias("returned_orders"),
                    F.coalesce("orphan_returns", F.lit(0)).alias("orphan_returns")))


def check_primary_keys(sheets: Sheets) -> DataFrame:
    """Keys held by more than one row of a sheet within one extract, or NULL keys.

    ``versions`` counts the distinct rows behind the key, so exact repeats give 1.
    Rows are compared by a hash of all columns, so only keys and hashes are shuffled.
    """
    out = []
    for sheet, name, key in ((sheets.lines, "order_lines", "row_id"),
                             (sheets.returns, "order_returns", "order_id"),
                             (sheets.managers, "region_managers", "region")):
        versions = sheet.groupBy("extracted_at", key, row_hash(sheet.columns).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
        keys = versions.groupBy("extracted_at", key).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        out.append(keys.where((F.col("copies") > 1) | F.col(key).isNull()).select(
            F.lit(name).alias("sheet"), "extracted_at", F.col(key).cast("string").alias("key_value"),
            "copies", "versions"))
    return reduce(DataFrame.unionByName, out)


def check_foreign_keys(sheets: Sheets) -> DataFrame:
    """Orphans: returns of orders the extract lacks, and line regions without a manager."""
    line_orders = sheets.lines.select("extracted_at", "order_id").where(F.col("order_id").isNotNull()).distinct()
    orphan_returns = (sheets.returns.join(line_orders, ["extracted_at", "order_id"], "left_anti")
                      .groupBy("extracted_at", "order_id").agg(F.count(F.lit(1)).alias("child_rows"))
                      .select(F.lit("returns.order_id").alias("relation"), "extracted_at",
                              F.col("order_id").cast("string").alias("key_value"), "child_rows"))
    regions = sheets.managers.select("extracted_at", "region").where(F.col("region").isNotNull()).distinct()
    orphan_regions = (sheets.lines.groupBy("extracted_at", "region").agg(F.count(F.lit(1)).alias("child_rows"))
                      .join(regions, ["extracted_at", "region"], "left_anti")
                      .select(F.lit("lines.region").alias("relation"), "extracted_at",
                              F.col("region").alias("key_value"), "child_rows"))
    return orphan_returns.unionByName(orphan_regions)


def invalid_order_lines(sheets: Sheets, store: TableStore) -> DataFrame:
    """Write the rejected rows to ``quarantine_lines``; rejected (extracted_at, row_id) pairs with reason and row count."""
    store.write(quarantined_rows(sheets.lines), "quarantine_lines", store.next_version("quarantine_lines"))
    rejected = store.read("quarantine_lines")
    return rejected.groupBy("extracted_at", "row_id", "reason").agg(F.count(F.lit(1)).alias("copies"))


def _latest_collapsed(sheets: Sheets) -> tuple[DataFrame, object]:
    latest = latest_extract(sheets.lines)
    rows = collapsed_lines(sheets.lines.where(F.col("extracted_at") == ts_literal(latest)))
    return rows, latest


ADDRESS = ["region", "state_or_province", "city", "postal_code"]


def customer_moves(sheets: Sheets) -> DataFrame:
    """Customers with more than one address in the latest extract, and their current address."""
    rows, _ = _latest_collapsed(sheets)
    addresses = rows.groupBy("customer_id", *ADDRESS).agg(F.min("row_id").alias("_first"))
    return (addresses.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.min_by("city", "_first").alias("first_city"),
        F.max_by(F.struct("state_or_province", "city"), "_first").alias("_current"))
        .where(F.col("addresses") >= 2)
        .select("customer_id", "addresses", "first_city",
                F.col("_current.state_or_province").alias("current_state"),
                F.col("_current.city").alias("current_city")))


def late_arriving_lines(sheets: Sheets) -> DataFrame:
    """Lines first seen in a later extract than the one their order date belongs to.

    The expected extract depends only on the order date, so it is looked up in
    a table of distinct order dates by the extracts that follow them; that
    table is bounded by calendar days times extracts.
    """
    rows = collapsed_lines(sheets.lines)
    extracts = extract_ordinals(sheets.lines)
    first = (rows.groupBy("row_id")
             .agg(F.min_by(F.struct("extracted_at", "order_id", "order_date"), "extracted_at").alias("_f"))
             .select("row_id", F.col("_f.order_id").alias("order_id"), F.col("_f.order_date").alias("order_date"),
                     F.col("_f.extracted_at").alias("first_extracted_at")))
    dates = first.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    expected = (dates.join(extracts, extracts["extracted_at"] > dates["order_date"])
                .groupBy("order_date").agg(F.min_by(F.struct("extracted_at", "extract_no"), "extracted_at")
                                           .alias("_e"))
                .select("order_date", F.col("_e.extracted_at").alias("expected_extracted_at"),
                        F.col("_e.extract_no").alias("_expected_no")))
    firsts = extracts.select(F.col("extracted_at").alias("first_extracted_at"), F.col("extract_no").alias("_first_no"))
    return (first.join(expected, "order_date").join(firsts, "first_extracted_at")
            .where(F.col("first_extracted_at") > F.col("expected_extracted_at"))
            .select("row_id", "order_id", "order_date", "expected_extracted_at", "first_extracted_at",
                    (F.col("_first_no") - F.col("_expected_no")).cast("int").alias("extracts_late")))


def open_order_backlog(sheets: Sheets) -> DataFrame:
    """Orders of the latest extract with unshipped lines, and days open at extraction."""
    rows, latest = _latest_collapsed(sheets)
    return (rows.where(F.col("ship_date").isNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("open_lines"), F.min_by("order_date", "row_id").alias("order_date"))
            .select("order_id", "order_date", "open_lines",
                    days_between("order_date", ts_literal(latest)).alias("days_open")))


def ship_date_anomalies(sheets: Sheets) -> DataFrame:
    """Lines of the latest extract shipping before their order date or over 30 days after."""
    rows, _ = _latest_collapsed(sheets)
    days = days_between("order_date", "ship_date")
    return (rows.select("row_id", "order_id", days.alias("days"))
            .where((F.col("days") < 0) | (F.col("days") > 30))
            .withColumn("anomaly", F.when(F.col("days") < 0, "ships_before_order").otherwise("ships_late")))


def _beside_previous(rows: DataFrame, extracts: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with ``_old_`` columns and number of the line's extract before, and the number of its next one."""
    by_line = Window.partitionBy("row_id").orderBy("extract_no")
    return rows.join(F.broadcast(extracts), "extracted_at").select(
        "*", *[F.lag(c).over(by_line).alias(f"_old_{c}") for c in ["extract_no", *columns]],
        F.lead("extract_no").over(by_line).alias("_next_no"))


def line_changes_between_extracts(sheets: Sheets) -> DataFrame:
    """Every line of every extract as new, changed or unchanged, plus removed lines.

    Lines are compared by a hash of their values.
    """
    rows = (collapsed_lines(sheets.lines).where(F.col("row_id").isNotNull())
            .select("extracted_at", "row_id", row_hash().alias("_hash")))
    extracts = extract_ordinals(sheets.lines)
    lines = _beside_previous(rows, extracts, ["_hash"])
    no = F.col("extract_no")
    change = (F.when(F.col("_old_extract_no").isNull() | (F.col("_old_extract_no") < no - 1), "new")
              .when(F.col("_hash") == F.col("_old__hash"), "unchanged").otherwise("changed"))
    removed = F.when(F.col("_next_no").isNull() | (F.col("_next_no") > no + 1), F.struct((no + 1).alias("no"), F.lit("removed").alias("change")))
    found = lines.select("row_id", F.explode(F.array_compact(F.array(F.struct(no.alias("no"), change.alias("change")), removed))).alias("_c"))
    # Nothing follows the newest extract, so its lines are not reported as removed.
    times = extracts.select(F.col("extract_no").alias("_no"), "extracted_at")
    return (found.join(F.broadcast(times), F.col("_c.no") == F.col("_no"))
            .select("extracted_at", "row_id", F.col("_c.change").alias("change")))


CORRECTED = ["sales", "discount", "profit", "ship_date"]


def line_value_corrections(sheets: Sheets) -> DataFrame:
    """Lines whose sales, discount, profit or ship date changed from the previous extract."""
    rows = (collapsed_lines(sheets.lines).where(F.col("row_id").isNotNull())
            .select("extracted_at", "row_id", *CORRECTED))
    joined = _beside_previous(rows, extract_ordinals(sheets.lines), CORRECTED).where("_old_extract_no = extract_no - 1")
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in CORRECTED])
    return (joined.where(differs).select(
        "extracted_at", "row_id",
        *[x for c in CORRECTED for x in (F.col(f"_old_{c}").alias(f"old_{c}"), F.col(c).alias(f"new_{c}"))]))
