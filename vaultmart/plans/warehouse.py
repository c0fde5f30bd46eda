"""The warehouse refresh: stage, normalise, historise, check and publish, extract by extract.

``refresh(sheets, store)`` loads every extract of the sheets that the store
has not loaded yet, in ascending ``extracted_at``. Per extract it

1. stages the three sheets (lines validated, rejected rows quarantined),
2. extends the key maps, numbering new keys above the highest id so far,
3. loads the five hubs and the sales link, and their satellites, every row
   marked with the record source that brought it,
4. checks the keys of the rows it added and reconciles the sales fact with the
   extract's lines, refusing to publish on any violation,
5. publishes the current versions as the six mart tables, runs the reports on
   them and counts what changed since the load before,
6. points the names of the catalog, if one is given, to the new tables, and
   installs the reports as SQL views and table functions.

After the last load it counts rows, versions and orphans of the whole vault.

All vault tables, the key maps and the load log only grow: a load writes just
their new rows, and of satellites only what changed. Tables that don't need
each other are written at the same time, so that small ones don't leave the
executors idle. Every write is a new committed version tagged with the load number, so
a refresh stopped anywhere resumes with the first table that has no version
for the load, and a refresh of already loaded extracts writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import hash_key, record_hash, ts_literal
from vaultmart.functions.ids import dense_ids, spread_splits
from vaultmart.operators.relational import growing, join_on_tuple
from vaultmart.plans import checks, retention, satellites, sql_reports
from vaultmart.plans.catalog import Catalog
from vaultmart.plans.mart import PublishedMart, count_changes, report_rows
from vaultmart.plans.staging import (kept_lines, noted_pairs, quarantined_rows, staged_lines, staged_returns)
from vaultmart.plans.star import (FACT_COLUMNS, PRODUCT_ATTRS, SHIPMENT_ATTRS, customers_by_extract,
                                  fact_lines_of, managers_by_extract, orders_by_extract,
                                  tuples_by_extract)
from vaultmart.plans.vault import ENTITIES, HUB_ENTITIES, SALES_IDS, new_hub_rows
from vaultmart.sources.store import TableStore
from vaultmart.sources.tables import Sheets

MART_TABLES = ["manager", "order", "customer", "product", "shipment", "sales"]
SATELLITES = {entity: "lsat_sales" if entity == "sales" else f"sat_{entity}" for entity in MART_TABLES}
VAULT_COLUMNS = ("load_dts", "last_seen_dts", "record_source", "record_hash", "row_num")
HUB_BK = {"manager": "manager_bk", "order": "order_bk", "customer": "customer_bk",
          "product": "product_bk", "shipment": "shipment_bk"}


def strip_vault_columns(df: DataFrame) -> DataFrame:
    """Drop audit columns and hash keys (names ending in ``_bk``)."""
    return df.drop(*[c for c in df.columns if c in VAULT_COLUMNS or c.endswith("_bk")])


class Interrupted(RuntimeError):
    """Raised by a step hook to stop a refresh on purpose."""


class Warehouse:
    """A vault and mart kept in a :class:`TableStore`, and named in ``catalog`` if given."""

    def __init__(self, store: TableStore, on_step: Callable[[str], None] | None = None, catalog: Catalog | None = None):
        self.store = store
        self.catalog = catalog
        self.spark = store.spark
        self.on_step = on_step or (lambda name: None)

    # ------------------------------------------------------------ helpers
    def _commit(self, write: Callable, rows: Callable[[], DataFrame], table: str, load_no: int) -> DataFrame:
        if not self.store.has_version(table, load_no):
            write(rows(), table, load_no)
        return self.store.read(table)

    def _put(self, df: DataFrame, table: str, load_no: int) -> DataFrame:
        """Write ``table`` for load ``load_no`` unless already committed; return the stored rows."""
        self.on_step(f"{load_no}:{table}")
        return self._commit(self.store.write, lambda: df, table, load_no)

    def _add(self, new: DataFrame, table: str, load_no: int) -> DataFrame:
        """Append the rows that load ``load_no`` adds to ``table`` unless already committed; return the whole table."""
        self.on_step(f"{load_no}:{table}")
        return self._commit(self.store.append, lambda: new, table, load_no)

    def _together(self, write: Callable, tables: dict[str, Callable[[], DataFrame]], load_no: int) -> list[DataFrame]:
        """Write or append several tables that don't need each other at the same time; return their stored rows.

        The step hook is called for each table in turn. If it stops the
        refresh, tables started before are still completed.
        """
        running = []
        with ThreadPoolExecutor(len(tables)) as pool:
            for table, rows in tables.items():
                self.on_step(f"{load_no}:{table}")
                running.append(pool.submit(inheritable_thread_target(self.spark)(self._commit), write, rows, table, load_no))
        return [task.result() for task in running]

    def satellite(self, entity: str) -> DataFrame:
        """Every version of an entity: key, attributes, record hash, record source, first and last time seen."""
        newest = self.loaded_extracts()[-1]
        versions = satellites.merged(self.store.read(SATELLITES[entity]), ENTITIES[entity].key)
        return versions.withColumn("last_seen_dts", F.coalesce("closed_dts", ts_literal(newest))).drop("closed_dts")

    def _prev(self, table: str, load_no: int) -> DataFrame | None:
        return self.store.read(table, before=load_no)

    def loaded_extracts(self) -> list:
        log = self.store.read("load_log")
        if log is None:
            return []
        return [r[0] for r in log.select("extracted_at").orderBy("extracted_at").collect()]

    # ------------------------------------------------------------ refresh
    def refresh(self, sheets: Sheets) -> None:
        """Load, in time order, every extract of ``sheets`` not loaded yet.

        An extract counts if any of its sheets has rows, so one without order
        lines is refused, not passed over.
        """
        times = sheets.lines.select("extracted_at")
        for sheet in (sheets.returns, sheets.managers):
            times = times.unionByName(sheet.select("extracted_at").distinct())
        extracts = [r[0] for r in times.distinct().orderBy("extracted_at").collect() if r[0] is not None]
        done = self.loaded_extracts()
        if done:
            self.update_catalog()
            self.install_reports()
        for at in extracts:
            if at in done:
                continue
            if done and at < done[-1]:
                raise ValueError(f"extract {at} is older than the loaded {done[-1]}")
            self.load_extract(sheets, at, len(done) + 1, done[-1] if done else None)
            done.append(at)
            self.install_reports()
        if done and not self.store.has_version("integrity", len(done)):
            self._put(self.check_vault(), "integrity", len(done))

    def update_catalog(self) -> None:
        """Point the catalog's names to the current versions of all tables."""
        if self.catalog is not None:
            self.catalog.point_to(self.store, self.loaded_extracts()[-1])

    def install_reports(self) -> None:
        """Make the reports on the published mart callable in this session's SQL."""
        sql_reports.register_reports(self.spark, PublishedMart(self.store))

    def load_extract(self, sheets: Sheets, at, load_no: int, previous=None, source: str | None = None) -> None:
        """Load one extract. ``previous`` is the time of the load before, ``source`` the record source, by default this time."""
        lit_at, source = ts_literal(at), source or f"{at:%Y-%m-%d %H:%M:%S}"
        expired = self.store.read(retention.EXPIRED)
        lines = sheets.lines.where(F.col("extracted_at") == lit_at)
        returns_sheet = sheets.returns.where(F.col("extracted_at") == lit_at)
        managers_sheet = sheets.managers.where(F.col("extracted_at") == lit_at)

        # 1. stage
        noted = noted_pairs(lines)
        valid = retention.erase(staged_lines(lines, noted), expired)
        if not self.store.has_version("stage_lines", load_no) and valid.limit(1).count() == 0:
            # Nothing is written for a refused extract, so a corrected one can still be loaded.
            raise ValueError(f"extract {at} has no valid lines; refusing an empty snapshot")
        staged, rejected, returns, managers = self._together(self.store.write, {
            "stage_lines": lambda: valid,
            "quarantine_lines": lambda: retention.erase(quarantined_rows(lines, noted), expired),
            "stage_returns": lambda: staged_returns(returns_sheet),
            "stage_managers": lambda: managers_sheet,
        }, load_no)
        kept = kept_lines(staged, managers)

        # 2. key maps; bucket bounds come from one scan each of the staged row ids and sheet rows
        row_splits = spread_splits(staged.select("row_id"), "row_id")
        sheet_splits = spread_splits(managers.select("sheet_row"), "sheet_row")

        def firsts(attrs: list[str]) -> DataFrame:
            return kept.groupBy(*attrs).agg(F.min("row_id").alias("_first"))

        manager_map, product_map, shipment_map, sales_map = self._together(self.store.append, {
            "keymap_manager": lambda: self._new_ids(
                "keymap_manager", load_no,
                managers.groupBy("region", "manager").agg(F.min("sheet_row").alias("_first")),
                ["region", "manager"], "manager_id", ["_first", "region", "manager"], sheet_splits),
            "keymap_product": lambda: self._new_ids(
                "keymap_product", load_no, firsts(PRODUCT_ATTRS), PRODUCT_ATTRS, "product_id", ["_first"], row_splits),
            "keymap_shipment": lambda: self._new_ids(
                "keymap_shipment", load_no, firsts(SHIPMENT_ATTRS), SHIPMENT_ATTRS, "shipping_id", ["_first"], row_splits),
            "keymap_sales": lambda: self._new_ids(
                "keymap_sales", load_no, kept.select("row_id", F.col("row_id").alias("_first")),
                ["row_id"], "sales_id", ["_first"], row_splits),
        }, load_no)

        # 3. snapshots of this extract, then hubs, link and satellites
        manager_ids = managers_by_extract(managers, manager_map)
        facts = fact_lines_of(kept, manager_ids, sales_map, product_map, shipment_map)
        snapshots = {
            "manager": manager_ids.select("manager_id", "region", "manager"),
            "order": orders_by_extract(kept, returns).drop("extracted_at"),
            "customer": customers_by_extract(kept).drop("extracted_at"),
            "product": tuples_by_extract(kept, product_map, PRODUCT_ATTRS, "product_id").drop("extracted_at"),
            "shipment": tuples_by_extract(kept, shipment_map, SHIPMENT_ATTRS, "shipping_id").drop("extracted_at"),
            "sales": (facts.groupBy("sales_id").agg(F.min(F.struct(*FACT_COLUMNS[1:])).alias("_t"))
                      .select("sales_id", *[F.col(f"_t.{c}").alias(c) for c in FACT_COLUMNS[1:]])),
        }

        def hub_rows(entity: str) -> DataFrame:
            stored = self._prev(f"hub_{entity}", load_no)
            return new_hub_rows(stored, snapshots[entity], ENTITIES[entity].key, at).withColumn("record_source", F.lit(source))

        def link_rows() -> DataFrame:
            new, stored = snapshots["sales"].select(
                "sales_id", hash_key("sales_id").alias("sales_bk"), *SALES_IDS,
                *[hash_key(ENTITIES[e].key).alias(HUB_BK[e]) for e in HUB_ENTITIES],
                lit_at.alias("load_dts"), F.lit(source).alias("record_source")), self._prev("link_sales", load_no)
            return new if stored is None else new.join(growing(stored.select("sales_id")), "sales_id", "left_anti")

        def satellite_rows(entity: str) -> DataFrame:
            stored, spec = self._prev(SATELLITES[entity], load_no), ENTITIES[entity]
            incoming = snapshots[entity].withColumn("record_hash", record_hash(spec.hashed))
            return satellites.snapshot_changes(stored, incoming, spec.key, load_no, at, previous, source)

        self._together(self.store.append, {
            **{f"hub_{entity}": partial(hub_rows, entity) for entity in HUB_ENTITIES},
            "link_sales": link_rows,
            **{table: partial(satellite_rows, entity) for entity, table in SATELLITES.items()},
        }, load_no)

        # 4. checks, then 5. publish and report
        self.on_step(f"{load_no}:checks")
        current = {entity: strip_vault_columns(satellites.open_versions(self.store.read(table), ENTITIES[entity].key))
                   for entity, table in SATELLITES.items()}
        with ThreadPoolExecutor(1) as pool:
            keys = pool.submit(inheritable_thread_target(self.spark)(self.check_keys), load_no)
            expected = checks.source_lines(lines, managers, rejected)
            checks.assert_reconciled(checks.reconcile_mart_with_extract(expected, current["sales"]))
        keys.result()
        self._together(self.store.write, {f"mart_{entity}": partial(current.get, entity) for entity in MART_TABLES}, load_no)
        before = self._prev("report_rows", load_no)
        rows = self._put(report_rows(PublishedMart(self.store, load_no)), "report_rows", load_no)
        self._add(count_changes(rows, before).withColumn("extracted_at", lit_at), "report_changes", load_no)
        if self.catalog is not None:
            self.catalog.point_to(self.store, at)
            self._add(self.catalog.row_counts().withColumn("extracted_at", lit_at), "catalog_counts", load_no)
        self._add(self.spark.createDataFrame([(load_no,)], "load_no int").select(
            "load_no", lit_at.alias("extracted_at")), "load_log", load_no)

    def _new_ids(self, table: str, load_no: int, firsts: DataFrame, attrs: list[str],
                 id_col: str, order_cols: list[str], splits: list[float]) -> DataFrame:
        """The keys of this load missing from the key map ``table``, numbered above its highest id."""
        stored = self._prev(table, load_no)
        if stored is None:
            new, top = firsts, 0
        else:
            new = join_on_tuple(firsts, stored.select(*attrs, F.lit(True).alias("_known")), attrs, "left")
            new = new.where(F.col("_known").isNull()).drop("_known")
            top = stored.agg(F.max(id_col)).first()[0] or 0
        return dense_ids(new, order_cols, id_col, spread_col="_first", offset=top, splits=splits).select(
            id_col, *attrs, F.lit(load_no).alias("first_load"))

    # ------------------------------------------------------------ checks
    def check_keys(self, load_no: int) -> None:
        """Check the rows that a load added to the vault: their primary keys, and the hub keys that they refer to.

        Rows of earlier loads passed this check then. Stored keys are read, one
        column each, but only those that an added row has are kept, so what is
        shuffled and compared follows the size of the load. All checks form one
        union, so they run as a single job that stops at the first violation found.
        """
        def added(table: str) -> DataFrame:
            return self.store.read_load(table, load_no)

        found = []
        for entity in HUB_ENTITIES:
            key, hub, sat = ENTITIES[entity].key, f"hub_{entity}", f"sat_{entity}"
            versions = satellites.versions_of(added(sat))
            found += [self._repeated(added(hub), [key], hub), self._stored_before(added(hub), hub, key, load_no),
                      self._repeated(versions, [key, "load_dts"], sat), self._orphans(versions, hub, key, sat)]
        link, versions = added("link_sales"), satellites.versions_of(added("lsat_sales"))
        found += [self._repeated(link, ["sales_id"], "link_sales"), self._stored_before(link, "link_sales", "sales_id", load_no),
                  self._repeated(versions, ["sales_id", "load_dts"], "lsat_sales"),
                  self._orphans(versions, "link_sales", "sales_id", "lsat_sales")]
        found += [self._orphans(link, f"hub_{e}", ENTITIES[e].key, "link_sales") for e in HUB_ENTITIES]
        bad = reduce(DataFrame.unionByName, [part for part in found if part is not None]).limit(1).collect()
        if bad:
            raise ValueError(f"key check failed: {bad[0]['problem']}")

    @staticmethod
    def _repeated(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        dup = (df.groupBy(*keys).count()
               .where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys], F.col("count") > 1)))
        return dup.select(F.concat(F.lit(f"{name}: duplicate or NULL key "),
                                   F.to_json(F.struct(*keys))).alias("problem"))

    def _stored_before(self, added: DataFrame, table: str, key: str, load_no: int) -> DataFrame | None:
        """Added keys that an earlier load had stored already."""
        stored = self._prev(table, load_no)
        if stored is None:
            return None
        return stored.select(key).join(growing(added.select(key)), key, "left_semi").select(
            F.concat(F.lit(f"{table}: duplicate or NULL key "), F.to_json(F.struct(key))).alias("problem"))

    def _orphans(self, added: DataFrame, parent: str, key: str, name: str) -> DataFrame:
        """Added rows whose key is not in the ``parent`` table."""
        keys = added.select(key).distinct()
        known = self.store.read(parent).select(key).join(growing(keys), key, "left_semi")
        return keys.join(growing(known), key, "left_anti").select(
            F.concat(F.lit(f"{name}: {key} "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")), F.lit(" has no parent")).alias("problem"))

    def integrity(self) -> DataFrame:
        """The result of :meth:`check_vault` after the latest refresh."""
        return self.store.read("integrity")

    def check_vault(self) -> DataFrame:
        """Rows, keys, versions per key and orphans of every vault table: one row per table.

        An orphan lacks a parent row for any of its ids; a NULL id has none.
        """
        tables = [(f"hub_{e}", ENTITIES[e].key, []) for e in HUB_ENTITIES]
        tables += [(f"sat_{e}", ENTITIES[e].key, [(f"hub_{e}", ENTITIES[e].key)]) for e in HUB_ENTITIES]
        hubs = [(f"hub_{e}", ENTITIES[e].key) for e in HUB_ENTITIES]
        tables += [("link_sales", "sales_id", hubs), ("lsat_sales", "sales_id", [*hubs, ("link_sales", "sales_id")])]
        parts = []
        for name, key, parents in tables:
            rows = self._vault_rows(name).select(key, *[k for _, k in parents if k != key], F.lit(0).alias("_missing"))
            for parent, parent_key in parents:
                known = self.store.read(parent).select(parent_key, F.lit(1).alias("_found")).distinct()
                # Managers are few, and each has a large share of the sales.
                known = known if parent == "hub_manager" else growing(known)
                rows = rows.join(known, parent_key, "left").withColumn(
                    "_missing", F.when(F.col("_found").isNull(), 1).otherwise(F.col("_missing"))).drop("_found")
            per_key = rows.groupBy(key).agg(F.count("*").alias("_n"), F.sum("_missing").alias("_missing"))
            parts.append(per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"), F.count(key).alias("keys"),
                F.coalesce(F.max("_n"), F.lit(0)).alias("max_versions"),
                F.coalesce(F.sum("_missing"), F.lit(0)).alias("orphans"),
            ).select(F.lit(name).alias("table_name"), "row_count", "keys",
                     F.try_divide(F.col("row_count").cast("double"), "keys").alias("versions_per_key"),
                     "max_versions", "orphans"))
        return reduce(DataFrame.unionByName, parts)

    def _vault_rows(self, table: str) -> DataFrame:
        """A table's rows; of a satellite, its versions."""
        rows = self.store.read(table)
        return satellites.versions_of(rows) if table in SATELLITES.values() else rows

    # ------------------------------------------------------------ upkeep
    def compact(self) -> None:
        """Write each satellite's changes anew with one row per version."""
        for entity, table in SATELLITES.items():
            self.store.rewrite(satellites.compacted(self.store.read(table), ENTITIES[entity].key), table)
        self.update_catalog()

    def expire_customers(self, lines: DataFrame, retention_days: int) -> list[str]:
        """Erase names and addresses of customers without orders for ``retention_days``, history included.

        ``lines`` are the order lines of all extracts. Returns folders of
        earlier runs that still hold older copies; their owner has to remove them.
        """
        left = retention.expire(self.store, lines, retention_days, ENTITIES["customer"].hashed)
        self.update_catalog()
        # Reports show customer names too.
        self.store.rewrite(report_rows(PublishedMart(self.store)), "report_rows")
        return left + self.store.remove_superseded("report_rows")

    # ------------------------------------------------------------ outputs
    def lineage(self) -> DataFrame:
        """Per mart table and record source: the versions it brought, and how many of them the mart shows."""
        parts = []
        for entity, table in SATELLITES.items():
            versions = satellites.merged(self.store.read(table), ENTITIES[entity].key)
            parts.append(versions.groupBy("record_source").agg(
                F.count("*").alias("versions"), F.count_if(F.col("closed_dts").isNull()).alias("published_rows"),
            ).select(F.lit(entity).alias("mart_table"), "record_source", "versions", "published_rows"))
        return reduce(DataFrame.unionByName, parts)

    def mart(self, entity: str) -> DataFrame:
        return self.store.read(f"mart_{entity}")

    def mart_summary(self) -> DataFrame:
        """(mart_table, row_count, column_names) of the published mart."""
        parts = [self.mart(e).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(e).alias("mart_table"), "row_count",
            F.array_sort(F.array(*[F.lit(c) for c in self.mart(e).columns])).alias("column_names"))
            for e in MART_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table_counts(self) -> DataFrame:
        """(table_name, row_count) of every hub, satellite, the link and the mart."""
        names = ([f"hub_{e}" for e in HUB_ENTITIES] + [f"sat_{e}" for e in HUB_ENTITIES]
                 + ["link_sales", "lsat_sales"] + [f"mart_{e}" for e in MART_TABLES])
        parts = [self._vault_rows(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n.replace("mart_", "")).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def enrich_orders(warehouse: Warehouse) -> DataFrame:
    """Add processing and expected processing time to the order mart table and republish it.

    Both follow the rules of the reports of the same name, computed from the
    mart tables; the sales key map supplies each line's row id for ordering.
    """
    from vaultmart.functions.expressions import days_between, exact_mean, round_whole_even
    from vaultmart.operators.windows import trailing_sum_count

    store = warehouse.store
    orders = warehouse.mart("order").drop("processing_time", "expected_processing_time")
    lines = (warehouse.mart("sales").select("sales_id", "order_id", "customer_id", "manager_id", "shipping_id")
             .join(growing(store.read("keymap_sales").select("sales_id", "row_id")), "sales_id")
             .join(growing(orders.select("order_id", "order_date", "order_priority")), "order_id", "left")
             .join(growing(warehouse.mart("shipment").select("shipping_id", "ship_mode", "ship_date")), "shipping_id", "left")
             .join(growing(warehouse.mart("customer").select("customer_id", F.col("state_or_province").alias("_state"))),
                   "customer_id", "left")
             .withColumn("_days", days_between("order_date", "ship_date"))
             .withColumn("_day", F.to_date("order_date")))
    longest = lines.groupBy("order_id").agg(F.max("_days").alias("processing_time"))
    smoothed = trailing_sum_count(lines, ["_state", "order_priority", "ship_mode"],
                                  ["order_date", "row_id", "manager_id"], "_day", "_days", 4)
    value = round_whole_even(exact_mean("_sum", "_count")).cast("int")
    expected = smoothed.groupBy("order_id").agg(
        F.max_by(value, F.struct("row_id", "manager_id")).alias("expected_processing_time"))
    enriched = (orders.join(growing(longest), "order_id", "left").join(growing(expected), "order_id", "left")
                .select(*orders.columns, F.col("processing_time").cast("int"),
                        F.col("expected_processing_time").cast("int")))
    # The rewrite is a new committed revision, so readers switch to it in one step.
    store.rewrite(enriched, "mart_order")
    warehouse.update_catalog()
    return store.read("mart_order")
