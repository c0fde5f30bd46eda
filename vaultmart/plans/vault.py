"""Data Vault history: hubs, the sales link and satellites, loaded extract by extract.

Every extract is a full snapshot. Per extract, each entity yields one tuple
per business key (its dimension row for that extract). Loading an extract:

* a hub appends keys it has not seen, stamped with the load time;
* a satellite appends a version when the key is new or its record hash
  differs from the key's latest version, and otherwise moves only that latest
  version's ``last_seen_dts`` forward; older versions stay untouched, so
  A, B, A gives three versions;
* the link appends sales lines it has not seen, with their hub keys as first
  loaded.

:func:`rebuild_versions` computes the same satellite from the whole history in
one windowed pass; the incremental loader and the rebuild check each other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.expressions import hash_key, record_hash, ts_literal
from vaultmart.operators.relational import growing
from vaultmart.plans.staging import extract_ordinals, extract_times
from vaultmart.plans.star import (CUSTOMER_ATTRS, MEASURES, PRODUCT_ATTRS, SHIPMENT_ATTRS, Star,
                                  customers_by_extract, fact_lines_of, managers_by_extract,
                                  orders_by_extract, tuples_by_extract)
from vaultmart.sources.tables import Sheets

AUDIT_COLUMNS = ["record_hash", "load_dts", "last_seen_dts"]


@dataclass(frozen=True)
class Entity:
    """A vault entity: its business key, attributes and how each enters the record hash."""

    name: str
    key: str
    attrs: tuple[str, ...]
    kinds: dict

    @property
    def hashed(self) -> dict:
        return {self.key: "text", **{a: self.kinds.get(a, "text") for a in self.attrs}}


SALES_IDS = ("order_id", "customer_id", "manager_id", "product_id", "shipping_id")
ENTITIES = {
    "manager": Entity("manager", "manager_id", ("region", "manager"), {}),
    "order": Entity("order", "order_id", ("order_date", "order_priority", "status"),
                    {"order_date": "timestamp"}),
    "customer": Entity("customer", "customer_id", tuple(CUSTOMER_ATTRS), {}),
    "product": Entity("product", "product_id", tuple(PRODUCT_ATTRS), {}),
    "shipment": Entity("shipment", "shipping_id", tuple(SHIPMENT_ATTRS),
                       {"shipping_cost": "money", "ship_date": "timestamp"}),
    "sales": Entity("sales", "sales_id", (*SALES_IDS, *MEASURES),
                    {"unit_price": "money", "sales": "money", "discount": "money", "profit": "money"}),
}
HUB_ENTITIES = ["manager", "order", "customer", "product", "shipment"]


class History:
    """Per-extract snapshots of every entity, with the stable ids of the star schema."""

    def __init__(self, sheets: Sheets):
        self.sheets = sheets
        # Kept lines of all extracts feed every entity; materialise them once.
        self.star = Star(sheets).materialize("kept_all")

    @cached_property
    def extracts(self) -> list:
        return extract_times(self.sheets.lines)

    def snapshots(self, entity: str, row_ids: bool = False) -> DataFrame:
        """(extracted_at, key, attributes, record_hash) for every extract, one row per key.

        ``row_ids`` keeps the row id of sales. Each sales id has one, and Spark
        has spread the rows by it, so grouping by both ids shuffles nothing.
        """
        s = self.star
        if entity == "manager":
            df = managers_by_extract(s.managers_all, s.manager_map)
        elif entity == "order":
            df = orders_by_extract(s.kept_all, self.sheets.returns)
        elif entity == "customer":
            df = customers_by_extract(s.kept_all)
        elif entity == "product":
            df = tuples_by_extract(s.kept_all, s.product_map, PRODUCT_ATTRS, "product_id")
        elif entity == "shipment":
            df = tuples_by_extract(s.kept_all, s.shipment_map, SHIPMENT_ATTRS, "shipping_id")
        elif entity == "sales":
            managers = managers_by_extract(s.managers_all, s.manager_map)
            df = fact_lines_of(s.kept_all, managers, s.sales_map, s.product_map, s.shipment_map)
        else:
            raise ValueError(entity)
        spec = ENTITIES[entity]
        cols = [*(["row_id"] if row_ids and entity == "sales" else []), spec.key, *spec.attrs]
        if entity == "sales":
            # A region with two managers repeats a line; one version per sales id is kept.
            df = (df.groupBy("extracted_at", "row_id", spec.key)
                  .agg(F.min(F.struct(*spec.attrs)).alias("_t"))
                  .select("extracted_at", "row_id", spec.key, *[F.col(f"_t.{a}").alias(a) for a in spec.attrs]))
        return df.select("extracted_at", *cols).withColumn("record_hash", record_hash(spec.hashed))


# ------------------------------------------------------------- incremental loads

def check_keys(snapshots: DataFrame, key: str, what: str) -> None:
    """Refuse loads whose keys are NULL or repeated within an extract (one small aggregate)."""
    bad = (snapshots.groupBy("extracted_at", key).count()
           .where(F.col(key).isNull() | (F.col("count") > 1)).limit(1).collect())
    if bad:
        raise ValueError(f"{what}: NULL or repeated key {bad[0][key]!r} in extract {bad[0]['extracted_at']}")


def new_hub_rows(stored: DataFrame | None, keys: DataFrame, key: str, load_dts) -> DataFrame:
    """The keys not yet in the hub, with their hash key and load time."""
    incoming = keys.select(key).withColumn("bk", hash_key(key)).withColumn("load_dts", ts_literal(load_dts))
    return incoming if stored is None else incoming.join(growing(stored.select(key)), key, "left_anti")


def load_hub(stored: DataFrame | None, keys: DataFrame, key: str, load_dts) -> DataFrame:
    """The hub with the keys it had not seen."""
    new = new_hub_rows(stored, keys, key, load_dts)
    return new if stored is None else stored.unionByName(new)


def load_satellite(stored: DataFrame | None, incoming: DataFrame, key: str, load_dts,
                   check_order: bool = True) -> DataFrame:
    """Apply one snapshot to a satellite.

    ``incoming`` has one row per key with attributes and ``record_hash``.
    Loading an extract older than the satellite's newest is refused; loading
    the same extract again changes nothing, and a same-day change replaces
    that day's version. ``check_order=False`` skips the age test for callers
    that already keep a load log.
    """
    stamp = ts_literal(load_dts)
    fresh = incoming.withColumn("load_dts", stamp).withColumn("last_seen_dts", stamp)
    if stored is None:
        return fresh
    if check_order:
        newest = stored.agg(F.max("last_seen_dts")).first()[0]
        if newest is not None and newest > load_dts:
            raise ValueError(f"extract {load_dts} is older than the loaded {newest}")
    latest = (stored.groupBy(key)
              .agg(F.max_by(F.struct("record_hash", "load_dts"), "load_dts").alias("_l"))
              .select(key, F.col("_l.record_hash").alias("_hash"), F.col("_l.load_dts").alias("_load")))
    matched = incoming.select(key, "record_hash").join(growing(latest), key)
    confirmed = (matched.where(F.col("record_hash") == F.col("_hash"))
                 .select(key, F.col("_load").alias("load_dts"), F.lit(True).alias("_confirmed")))
    replaced = (matched.where((F.col("record_hash") != F.col("_hash")) & (F.col("_load") == stamp))
                .select(key, F.col("_load").alias("load_dts"), F.lit(True).alias("_replaced")))
    changed = fresh.join(growing(confirmed.select(key)), key, "left_anti")
    kept = (stored.join(growing(confirmed), [key, "load_dts"], "left").join(growing(replaced), [key, "load_dts"], "left_anti")
            .withColumn("last_seen_dts", F.when(F.col("_confirmed"), stamp).otherwise(F.col("last_seen_dts")))
            .drop("_confirmed"))
    return kept.unionByName(changed.select(*kept.columns))


def rebuild_versions(snapshots: DataFrame, key: str) -> DataFrame:
    """The satellite of a whole history in one pass (windows hold one row per key and extract)."""
    by_key = Window.partitionBy(key).orderBy("extracted_at")
    starts = F.coalesce(F.lag("record_hash").over(by_key) != F.col("record_hash"), F.lit(True))
    marked = snapshots.withColumn("_version", F.sum(starts.cast("int")).over(
        by_key.rowsBetween(Window.unboundedPreceding, 0)))
    attrs = [c for c in snapshots.columns if c not in ("extracted_at", key, "_version")]
    return (marked.groupBy(key, "_version")
            .agg(F.min_by(F.struct(*attrs), "extracted_at").alias("_v"),
                 F.min("extracted_at").alias("load_dts"), F.max("extracted_at").alias("last_seen_dts"))
            .select(key, *[F.col(f"_v.{a}").alias(a) for a in attrs], "load_dts", "last_seen_dts"))


def _cut(df: DataFrame) -> DataFrame:
    """Store the rows, so that each extract's plan stays short. Compressed columns take far less room than a checkpoint."""
    from vaultmart.session import stored
    return stored(df, "history")


def satellite_history(history: History, entity: str) -> DataFrame:
    """Load every extract in time order into an empty satellite and return it."""
    spec = ENTITIES[entity]
    snaps = _cut(history.snapshots(entity))
    check_keys(snaps, spec.key, f"{entity} satellite")
    stored = None
    for at in history.extracts:
        incoming = snaps.where(F.col("extracted_at") == ts_literal(at)).drop("extracted_at")
        stored = _cut(load_satellite(stored, incoming, spec.key, at))
    return stored.select(spec.key, *spec.attrs, *AUDIT_COLUMNS)


def hub_history(history: History) -> DataFrame:
    """All five hubs after loading every extract, as (entity, key_value, bk, load_dts)."""
    out = None
    for entity in HUB_ENTITIES:
        spec = ENTITIES[entity]
        snaps = _cut(history.snapshots(entity).select("extracted_at", spec.key))
        check_keys(snaps, spec.key, f"{entity} hub")
        stored = None
        for at in history.extracts:
            keys = snaps.where(F.col("extracted_at") == ts_literal(at)).select(spec.key)
            stored = _cut(load_hub(stored, keys, spec.key, at))
        rows = stored.select(F.lit(entity).alias("entity"), F.col(spec.key).cast("bigint").alias("key_value"),
                             "bk", "load_dts")
        out = rows if out is None else out.unionByName(rows)
    return out


def link_history(history: History) -> DataFrame:
    """The insert-only sales link: each sales id with its hub keys as first loaded."""
    first = (history.snapshots("sales", row_ids=True)
             .groupBy("row_id", "sales_id").agg(F.min_by(F.struct("extracted_at", *SALES_IDS), "extracted_at").alias("_f"))
             .select("sales_id", *[F.col(f"_f.{c}").alias(c) for c in SALES_IDS],
                     F.col("_f.extracted_at").alias("load_dts")))
    hub_bks = {"order_bk": "order_id", "customer_bk": "customer_id", "manager_bk": "manager_id",
               "product_bk": "product_id", "shipment_bk": "shipping_id"}
    return first.select("sales_id", hash_key("sales_id").alias("sales_bk"), *SALES_IDS,
                        *[hash_key(c).alias(name) for name, c in hub_bks.items()], "load_dts")


def actual_versions(satellite: DataFrame) -> DataFrame:
    """Versions confirmed by the latest load: last_seen_dts equals the table's greatest."""
    newest = satellite.agg(F.max("last_seen_dts").alias("_newest"))
    return (satellite.join(F.broadcast(newest), F.col("last_seen_dts") == F.col("_newest"))
            .drop("_newest"))


def current_versions(satellite: DataFrame, key: str) -> DataFrame:
    """Per key, the newest of its confirmed versions."""
    actual = actual_versions(satellite)
    return (actual.groupBy(key).agg(F.max_by(F.struct(*actual.columns), "load_dts").alias("_c"))
            .select("_c.*"))


def scd2(satellite: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Versions as validity intervals: valid_to is the next version's load time."""
    by_key = Window.partitionBy(key).orderBy("load_dts")
    current = current_versions(satellite, key).select(key, F.col("load_dts").alias("_current"),
                                                      F.lit(True).alias("_is"))
    return (satellite.withColumn("valid_to", F.lead("load_dts").over(by_key))
            .join(growing(current), [key], "left")
            .select(key, *attrs, F.col("load_dts").alias("valid_from"), "valid_to",
                    F.coalesce(F.col("_is") & (F.col("_current") == F.col("load_dts")), F.lit(False))
                    .alias("is_current")))


def status_changes(history: History) -> DataFrame:
    """Orders whose return status differs from the previous extract's dim_order."""
    orders = history.snapshots("order").select("extracted_at", "order_id", "status")
    by_order = Window.partitionBy("order_id").orderBy("extract_no")
    beside = orders.join(F.broadcast(extract_ordinals(history.sheets.lines)), "extracted_at").select(
        "*", F.lag("extract_no").over(by_order).alias("_old_no"), F.lag("status").over(by_order).alias("old_status"))
    return (beside.where((F.col("_old_no") == F.col("extract_no") - 1) & (F.col("status") != F.col("old_status")))
            .select("extracted_at", "order_id", "old_status", F.col("status").alias("new_status")))


def change_summary(history: History) -> DataFrame:
    """Per extract and entity: new, changed, unchanged and removed keys against earlier loads."""
    extracts = extract_ordinals(history.sheets.lines)
    in_order = Window.orderBy("extract_no")
    parts = []
    for entity in ["order", "customer", "product", "shipment", "sales"]:
        keys = [ENTITIES[entity].key, *(["row_id"] if entity == "sales" else [])]
        snaps = (history.snapshots(entity, row_ids=True).select("extracted_at", *keys, "record_hash")
                 .join(F.broadcast(extracts), "extracted_at"))
        by_key = Window.partitionBy(*keys).orderBy("extract_no")
        marked = (snaps.withColumn("_prev", F.lag("record_hash").over(by_key))
                  .withColumn("_next_no", F.lead("extract_no").over(by_key)))
        kind = (F.when(F.col("_prev").isNull(), "new")
                .when(F.col("_prev") == F.col("record_hash"), "unchanged").otherwise("changed"))
        ends = F.col("_next_no").isNull() | (F.col("_next_no") > F.col("extract_no") + 1)
        # One pass counts everything. What ends with an extract is removed in the next one.
        counts = marked.groupBy("extract_no").agg(
            *[F.count(F.when(kind == k, 1)).alias(f"{k}_keys") for k in ("new", "changed", "unchanged")],
            F.count(F.when(ends, 1)).alias("_ending"))
        parts.append(extracts.join(counts, "extract_no", "left")
                     .withColumn("removed_keys", F.lag("_ending").over(in_order))
                     .select("extracted_at", F.lit(entity).alias("entity"),
                             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("new_keys", "changed_keys", "unchanged_keys", "removed_keys")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
