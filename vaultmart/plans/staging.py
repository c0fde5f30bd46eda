"""Staging: validate the Orders sheet of every extract and keep clean lines.

A line row is keyed by (extracted_at, row_id). Exact repeats of a row inside
one extract collapse to one. A pair is rejected when any of its rows lacks a
key column, or when its rows disagree in any column (NULL equal to NULL).
Both tests run in one partial aggregation per pair: its rows agree when the
smallest and largest hash of their values are equal. Only hashes are shuffled
for it. Pairs with more than one row are few, so just their rows are grouped
afterwards; all others stay in the tasks that read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.operators.relational import growing
from vaultmart.session import has_shared_dir, stored
from vaultmart.sources.tables import LINE_COLUMNS

PAIR = ["extracted_at", "row_id"]
KEY_COLUMNS = ["row_id", "order_id", "order_date", "customer_id"]
VALUE_COLUMNS = [c for c in LINE_COLUMNS if c not in PAIR]

#: Pairs up to which their hashes, 8 bytes each, are sent to all executors instead of shuffling the lines.
FEW = 1_000_000


def row_hash(columns: list[str] = VALUE_COLUMNS):
    """Hash a row's values; which of them are NULL counts too, as hashing alone skips NULLs."""
    nulls = sum((F.col(c).isNull().cast("int") * F.lit(1 << i) for i, c in enumerate(columns)), F.lit(0))
    return F.xxhash64(nulls, *columns)


def line_pairs(lines: DataFrame, *extra) -> DataFrame:
    """One row per (extracted_at, row_id) with its copy count, the reason to reject it, and ``extra`` aggregates."""
    missing = F.greatest(*[F.col(c).isNull().cast("int") for c in KEY_COLUMNS])
    groups = lines.withColumn("_hash", row_hash()).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(missing).alias("_missing"),
        F.min("_hash").alias("_lo"),
        F.max("_hash").alias("_hi"),
        *extra,
    )
    reason = (F.when(F.col("_missing") == 1, F.lit("missing_key"))
              .when(F.col("_lo") != F.col("_hi"), F.lit("conflict")))
    return groups.withColumn("reason", reason)


def noted_pairs(lines: DataFrame) -> DataFrame:
    """The pairs that have more than one row or a reason to reject them, as (extracted_at, row_id, reason, copies)."""
    noted = (line_pairs(lines).where((F.col("copies") > 1) | F.col("reason").isNotNull())
             .select(*PAIR, "reason", "copies"))
    return stored(noted, "pairs") if has_shared_dir(lines.sparkSession) else noted


def _regrouped(lines: DataFrame, noted: DataFrame, group) -> DataFrame:
    """``group(lines)``, for a function that keeps a line as it is when its pair is not among the ``noted`` ones."""
    ids = noted.select(F.xxhash64(*PAIR).alias("_id")).distinct()
    count = ids.limit(FEW + 1).count()
    if count == 0:
        return lines.select(*LINE_COLUMNS)
    if count > FEW:
        return group(lines)
    # A line that only shares its hash with a noted pair is grouped too, which does not change it.
    marked, ids = lines.withColumn("_id", F.xxhash64(*PAIR)), F.broadcast(ids)
    alone = marked.join(ids, "_id", "left_anti").select(*LINE_COLUMNS)
    return alone.unionByName(group(marked.join(ids, "_id", "left_semi").drop("_id")))


def staged_lines(lines: DataFrame, noted: DataFrame | None = None) -> DataFrame:
    """Valid line rows, one per (extracted_at, row_id), in sheet column order.

    ``noted`` are the lines' :func:`noted_pairs`, for callers that have them already.
    """
    def group(rows: DataFrame) -> DataFrame:
        pairs = line_pairs(rows, *[F.first(c).alias(c) for c in VALUE_COLUMNS])
        return pairs.where(F.col("reason").isNull()).select(*LINE_COLUMNS)

    return _regrouped(lines, noted_pairs(lines) if noted is None else noted, group)


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Rejected (extracted_at, row_id) pairs with their reason and number of rows."""
    return (line_pairs(lines).where(F.col("reason").isNotNull())
            .select("extracted_at", "row_id", "reason", "copies"))


def quarantined_rows(lines: DataFrame, noted: DataFrame | None = None) -> DataFrame:
    """The rejected rows themselves, unchanged, with the reason for their pair. ``noted`` as for :func:`staged_lines`."""
    noted = noted_pairs(lines) if noted is None else noted
    bad = noted.where(F.col("reason").isNotNull()).select(F.col("extracted_at").alias("_x"), F.col("row_id").alias("_r"), "reason")
    bad = F.broadcast(bad) if bad.limit(FEW + 1).count() <= FEW else growing(bad)
    cond = lines["extracted_at"].eqNullSafe(bad["_x"]) & lines["row_id"].eqNullSafe(bad["_r"])
    return lines.join(bad, cond, "inner").drop("_x", "_r")


def staged_returns(returns: DataFrame) -> DataFrame:
    """Returns as given, minus rows without an order id."""
    return returns.where(F.col("order_id").isNotNull())


def kept_lines(staged: DataFrame, managers: DataFrame) -> DataFrame:
    """Staged lines whose region exactly equals a region of the same extract's Users sheet."""
    regions = managers.select("extracted_at", "region").where(F.col("region").isNotNull()).distinct()
    return staged.join(regions, ["extracted_at", "region"], "left_semi")


def latest_extract(lines: DataFrame):
    """The newest ``extracted_at`` of a sheet, as a Python value (one scalar)."""
    return lines.agg(F.max("extracted_at")).first()[0]


def extract_times(lines: DataFrame) -> list:
    """The distinct extracts in ascending order; one value per extract."""
    return [r[0] for r in lines.select("extracted_at").distinct().orderBy("extracted_at").collect()
            if r[0] is not None]


def collapsed_lines(lines: DataFrame) -> DataFrame:
    """One row per (extracted_at, row_id) of the raw sheet, valid or not.

    Exact repeats collapse; for a conflicting pair the smallest row stands in.
    """
    def group(rows: DataFrame) -> DataFrame:
        smallest = rows.groupBy(*PAIR).agg(F.min(F.struct(*VALUE_COLUMNS)).alias("_row"))
        return smallest.select(*[F.col(f"_row.{c}").alias(c) if c in VALUE_COLUMNS else F.col(c) for c in LINE_COLUMNS])

    return _regrouped(lines, noted_pairs(lines), group)


def extract_ordinals(sheet: DataFrame) -> DataFrame:
    """Distinct extracts of a sheet numbered 1..n in time order.

    The window has no partition key; its input has one row per extract.
    """
    from pyspark.sql import Window
    return (sheet.select("extracted_at").where(F.col("extracted_at").isNotNull()).distinct()
            .withColumn("extract_no", F.dense_rank().over(Window.orderBy("extracted_at"))))


def stage_extracts(sheets, store) -> DataFrame:
    """Validate all extracts and merge them into the staging tables of ``store``.

    Rejected rows go, unchanged and with their reason, to ``quarantine_lines``.
    Rows already staged are not added again, so staging the same extracts
    twice, or in another order, leaves the same tables.
    """
    def merge(table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        stored = store.read(table)
        if stored is not None:
            known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
            fresh = rows.join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
            if fresh.limit(1).count() == 0:
                return stored
            rows = fresh
        store.append(rows, table, store.next_version(table))
        return store.read(table)

    noted = noted_pairs(sheets.lines)
    merge("quarantine_lines", quarantined_rows(sheets.lines, noted), ["extracted_at", "row_id"])
    merge("stage_returns", staged_returns(sheets.returns), ["extracted_at", "order_id", "status"])
    merge("stage_managers", sheets.managers.distinct(), ["extracted_at", "region", "manager", "sheet_row"])
    return merge("stage_lines", staged_lines(sheets.lines, noted), ["extracted_at", "row_id"])
