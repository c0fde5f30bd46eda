"""A refresh stopped part-way and started again ends exactly where an uninterrupted one does."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.conftest import duck
from vaultmart.plans.mart import REPORTS, report_changes
from vaultmart.plans.sql import reference_sql
from vaultmart.plans.staging import extract_times
from vaultmart.plans.warehouse import SATELLITES, Interrupted, Warehouse
from vaultmart.session import run_dir
from vaultmart.sources.store import TableStore
from vaultmart.sources.tables import Sheets, read_sheets


def _counts(warehouse):
    return {r.table_name: r.row_count for r in warehouse.table_counts().collect()}


@pytest.fixture(scope="module")
def whole(spark, small):
    warehouse = Warehouse(TableStore(spark, run_dir(spark, "warehouse-test")))
    warehouse.refresh(read_sheets(spark, small))
    return warehouse


def test_counts_follow_the_vault_rules(whole, small):
    counts = _counts(whole)
    hubs = duck(small).execute(f"SELECT entity, count(*) FROM ({reference_sql('hub_keys')}) GROUP BY entity").fetchall()
    for entity, n in hubs:
        assert counts[f"hub_{entity}"] == n
    versions = duck(small).execute(f"SELECT count(*) FROM ({reference_sql('customer_versions')})").fetchone()[0]
    assert counts["sat_customer"] == versions


def test_a_refresh_leaves_the_reports_callable_on_the_mart(spark, whole):
    whole.install_reports()
    order_id = whole.mart("order").first()["order_id"]
    lookup = spark.sql(f"SELECT * FROM order_info({order_id})")
    assert lookup.count() >= 8
    assert f"EqualTo(order_id,{order_id})" in lookup._jdf.queryExecution().toString()
    for name in ("days_to_ship", "top_products", "top_customers"):
        files = spark.table(name).inputFiles()
        assert files and all("/mart_" in f for f in files)


def test_report_changes_count_rows_new_since_the_last_load(whole):
    changes = report_changes(whole.store).orderBy("extracted_at").collect()
    first = changes[0]["extracted_at"]
    assert {r["report"] for r in changes} == set(REPORTS)
    assert all(r["changed_rows"] == r["row_count"] for r in changes if r["extracted_at"] == first)
    assert all(r["changed_rows"] <= r["row_count"] for r in changes)


def test_the_vault_has_no_orphans_and_one_row_per_hub_key(whole):
    tables = {r["table_name"]: r for r in whole.integrity().collect()}
    assert len(tables) == 12
    assert all(r["orphans"] == 0 for r in tables.values())
    assert all(r["max_versions"] == 1 for name, r in tables.items() if name.startswith(("hub_", "link_")))


def test_lineage_adds_up_to_satellites_and_mart(whole):
    counts, totals = _counts(whole), whole.lineage().groupBy("mart_table").agg(F.sum("versions"), F.sum("published_rows")).collect()
    assert {name: tuple(rest) for name, *rest in totals} == {
        entity: (counts[table], counts[entity]) for entity, table in SATELLITES.items()
    }
    assert not any("record_source" in whole.mart(entity).columns for entity in SATELLITES)


@pytest.mark.parametrize("problem", ["duplicate", "orphan"])
def test_a_planted_key_fault_stops_the_load(spark, small, problem):
    def plant(step):
        if step != "2:checks":
            return
        store = warehouse.store
        if problem == "duplicate":
            store.append(store.read("hub_customer", before=2).limit(1), "hub_customer", 2)
        else:
            store.append(store.read_load("link_sales", 2).limit(1).withColumn("sales_id", F.lit(-1).cast("long"))
                         .withColumn("product_id", F.lit(-5).cast("long")), "link_sales", 2)

    warehouse = Warehouse(TableStore(spark, run_dir(spark, "warehouse-test")), on_step=plant)
    with pytest.raises(ValueError, match="hub_customer: duplicate" if problem == "duplicate" else "product_id -5 has no parent"):
        warehouse.refresh(read_sheets(spark, small))
    assert not warehouse.store.has_version("mart_sales", 2)


def test_no_file_keeps_an_erased_name_and_later_loads_do_not_bring_it_back(spark, small):
    sheets = read_sheets(spark, small)
    *_, last = extract_times(sheets.lines)
    early = Sheets(*(sheet.where(F.col("extracted_at") < F.lit(last)) for sheet in (sheets.lines, sheets.returns, sheets.managers)))
    warehouse = Warehouse(TableStore(spark, run_dir(spark, "warehouse-test")))
    warehouse.refresh(early)
    before, rows = _counts(warehouse), warehouse.satellite("customer").count()
    assert warehouse.expire_customers(early.lines, 500) == []
    assert (_counts(warehouse), warehouse.satellite("customer").count()) == (before, rows)
    paths = {table: warehouse.store.current_paths(table) for table in ("sat_customer", "mart_customer", "stage_lines")}
    assert warehouse.expire_customers(early.lines, 500) == []
    assert paths == {table: warehouse.store.current_paths(table) for table in paths}
    warehouse.refresh(sheets)

    expired = [row.customer_id for row in warehouse.store.read("expired_customers").collect()]
    names = sheets.lines.groupBy("customer_name").agg(F.min(F.col("customer_id").isin(expired)).alias("gone")).where("gone").collect()
    names = {row.customer_name for row in names if row.customer_name}
    assert len(names) > 5
    for folder, _, files in os.walk(warehouse.store.root.removeprefix("file:")):
        for file in files:
            if file.endswith(".parquet"):
                content = pq.read_table(os.path.join(folder, file)).to_pandas()
                text = "\n".join(content.select_dtypes("object").astype(str).apply("\n".join, axis=1)) if len(content) else ""
                assert not [name for name in names if name in text], folder
    versions = warehouse.satellite("customer").where(F.col("customer_id").isin(expired)).collect()
    assert versions and all(row.city is None and row.postal_code is None for row in versions)


def test_resume_after_a_stop_and_a_half_written_table(spark, small, whole):
    sheets = read_sheets(spark, small)
    stop_at = "2:sat_customer"

    def stop(step):
        if step == stop_at:
            raise Interrupted(step)

    first = Warehouse(TableStore(spark, run_dir(spark, "warehouse-test")), on_step=stop)
    with pytest.raises(Interrupted):
        first.refresh(sheets)
    # A crash during the write leaves a folder without its commit marker.
    partial = f"{first.store.root}/sat_customer/000002-crashed0"
    os.makedirs(partial.removeprefix("file:"))
    spark.createDataFrame([(1,)], "x int").write.mode("overwrite").parquet(f"{partial}/data")
    resumed = Warehouse(first.store)
    resumed.refresh(sheets)
    assert _counts(resumed) == _counts(whole)


def test_rerun_of_a_finished_refresh_changes_nothing(spark, small, whole):
    before = {t: whole.store.current_paths(t) for t in whole.store.tables()}
    again = Warehouse(whole.store)
    again.refresh(read_sheets(spark, small))
    assert {t: again.store.current_paths(t) for t in again.store.tables()} == before


def test_a_load_adds_only_its_new_keys_to_the_hubs(spark, whole):
    parts = whole.store.current_paths("hub_order")
    assert len(parts) == len(whole.loaded_extracts())
    assert sum(spark.read.parquet(p).count() for p in parts) == whole.store.read("hub_order").distinct().count()
