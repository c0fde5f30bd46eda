"""Ready-to-run jobs: each takes a session and the folder holding the three sheets.

These are the entry points a scheduler or notebook calls. Parameterised
reports get the parameter as a keyword; the defaults are the dashboard's
initial state or a representative value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.plans import reports, slices
from vaultmart.plans.star import Star
from vaultmart.sources.tables import read_sheets


def star_of(spark: SparkSession, folder: str) -> Star:
    return Star(read_sheets(spark, folder))


# ---------------------------------------------------------------- star schema

def dim_manager(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).dim_manager


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).dim_order


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).dim_customer


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).dim_product


def dim_shipment(spark: SparkSession, folder: str) -> DataFrame:
    return star_of(spark, folder).dim_shipment


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    # Three key maps and the fact itself read the kept lines, so these are stored once.
    return star_of(spark, folder).materialize("kept_all").fact_sales


def product_key_map(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans.star import PRODUCT_ATTRS
    return star_of(spark, folder).product_map.select("product_id", *PRODUCT_ATTRS, "first_extracted_at")


# ---------------------------------------------------------------- reports

def days_to_ship(spark: SparkSession, folder: str) -> DataFrame:
    return reports.days_to_ship(star_of(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(star_of(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(star_of(spark, folder))


def order_info(spark: SparkSession, folder: str, order_id: int | None = None) -> DataFrame:
    """Order lookup; without an id it looks up the lowest order id on file."""
    star = star_of(spark, folder)
    if order_id is None:
        order_id = star.dim_order.agg(F.min("order_id")).first()[0]
    return reports.order_info(star, order_id)


def profit_per_week(spark: SparkSession, folder: str, week: int = 10) -> DataFrame:
    return reports.profit_per_week(star_of(spark, folder), week)


def profit_per_week_all_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.profit_per_week_all_weeks(star_of(spark, folder))


def processing_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.processing_time(star_of(spark, folder))


def expected_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expected_processing_time(star_of(spark, folder))


# ---------------------------------------------------------------- dashboard

def wide_sales(spark: SparkSession, folder: str) -> DataFrame:
    return slices.wide_sales(star_of(spark, folder))


def slice_lines(spark: SparkSession, folder: str, categories=None, months=None, segments=None) -> DataFrame:
    return slices.slice_lines(wide_sales(spark, folder), categories, months, segments)


def slice_row_count(spark: SparkSession, folder: str, categories=None, months=None,
                    segments=None) -> DataFrame:
    return slices.slice_row_count(slice_lines(spark, folder, categories, months, segments))


def sales_by_category_month(spark: SparkSession, folder: str, categories=None, months=None,
                            segments=None) -> DataFrame:
    return slices.sales_by_category_month(slice_lines(spark, folder, categories, months, segments))


def sales_by_segment_month(spark: SparkSession, folder: str, categories=None, months=None,
                           segments=None) -> DataFrame:
    return slices.sales_by_segment_month(slice_lines(spark, folder, categories, months, segments))


def daily_sales_profit(spark: SparkSession, folder: str, categories=None, months=None,
                       segments=None) -> DataFrame:
    return slices.daily_sales_profit(slice_lines(spark, folder, categories, months, segments))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    return slices.filter_options(wide_sales(spark, folder))


# ---------------------------------------------------------------- analytics

def _analytics():
    from vaultmart.plans import analytics
    return analytics


def monthly_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().monthly_sales_by_region(star_of(spark, folder))


def category_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().category_sales_by_year(star_of(spark, folder))


def shipping_by_mode_priority(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().shipping_by_mode_priority(star_of(spark, folder))


def discount_profit_bands(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().discount_profit_bands(star_of(spark, folder))


def loss_making_products(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().loss_making_products(star_of(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().customer_rfm(star_of(spark, folder))


def sales_rollup_region_category(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().sales_rollup_region_category(star_of(spark, folder))


def cumulative_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().cumulative_daily_sales(wide_sales(spark, folder))


def daily_sales_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().daily_sales_moving_average(wide_sales(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().customer_cohort_retention(star_of(spark, folder))


def returned_orders_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().returned_orders_by_manager(star_of(spark, folder))


def manager_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return _analytics().manager_sales_by_month(star_of(spark, folder))


# ---------------------------------------------------------------- audits

def _audits():
    from vaultmart.plans import audits
    return audits


def extract_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().extract_control_totals(read_sheets(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().check_primary_keys(read_sheets(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().check_foreign_keys(read_sheets(spark, folder))


def customer_moves(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().customer_moves(read_sheets(spark, folder))


def late_arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().late_arriving_lines(read_sheets(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().open_order_backlog(read_sheets(spark, folder))


def ship_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().ship_date_anomalies(read_sheets(spark, folder))


def line_changes_between_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().line_changes_between_extracts(read_sheets(spark, folder))


def line_value_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return _audits().line_value_corrections(read_sheets(spark, folder))


# ---------------------------------------------------------------- vault

def _vault():
    from vaultmart.plans import vault
    return vault


def history_of(spark: SparkSession, folder: str):
    return _vault().History(read_sheets(spark, folder))


def hub_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().hub_history(history_of(spark, folder))


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().satellite_history(history_of(spark, folder), "customer")


def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().satellite_history(history_of(spark, folder), "order")


def sales_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().satellite_history(history_of(spark, folder), "sales")


def sales_link(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().link_history(history_of(spark, folder))


def actual_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().actual_versions(customer_versions(spark, folder))


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().current_versions(customer_versions(spark, folder), "customer_id")


def customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans.star import CUSTOMER_ATTRS
    return _vault().scd2(customer_versions(spark, folder), "customer_id", CUSTOMER_ATTRS)


def customer_as_of(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """The customer dimension as it stood at ``at`` (default: the end of 2015)."""
    import datetime as dt

    from vaultmart.plans.staging import extract_times
    at = at or dt.datetime(2015, 12, 31)
    sheets = read_sheets(spark, folder)
    in_effect = [x for x in extract_times(sheets.lines) if x <= at]
    if not in_effect:
        return Star(sheets, extract=extract_times(sheets.lines)[0]).dim_customer.where(F.lit(False))
    return Star(sheets, extract=in_effect[-1]).dim_customer


def return_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().status_changes(history_of(spark, folder))


def load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _vault().change_summary(history_of(spark, folder))


# ---------------------------------------------------------------- estimates and checks

def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import estimates
    return estimates.approx_distinct_customers_by_month(star_of(spark, folder))


def approx_days_to_ship_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import estimates
    return estimates.approx_days_to_ship_quantiles(star_of(spark, folder))


def frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import estimates
    return estimates.frequent_products(star_of(spark, folder))


def stratified_line_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
                           seed: int = 42) -> DataFrame:
    from vaultmart.plans import estimates
    return estimates.stratified_line_sample(star_of(spark, folder), fraction, seed)


def reconcile_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import parties
    return parties.reconcile_customer_ids(read_sheets(spark, folder))


def invalid_order_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine the rejected rows under ``root`` (a new folder unless given); the rejected pairs."""
    from vaultmart.session import run_dir
    from vaultmart.sources.store import TableStore
    store = TableStore(spark, root or run_dir(spark, "quarantine"))
    return _audits().invalid_order_lines(read_sheets(spark, folder), store)


# ---------------------------------------------------------------- warehouse

def _warehouse(spark: SparkSession, label: str, on_step=None):
    from vaultmart.plans.warehouse import Warehouse
    from vaultmart.session import run_dir
    from vaultmart.sources.store import TableStore
    return Warehouse(TableStore(spark, run_dir(spark, label)), on_step=on_step)


def refresh_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every extract into a warehouse (a new one unless ``root`` is given); mart row counts."""
    from vaultmart.plans.warehouse import Warehouse
    from vaultmart.sources.store import TableStore
    wh = Warehouse(TableStore(spark, root)) if root else _warehouse(spark, "warehouse")
    wh.refresh(read_sheets(spark, folder))
    return wh.mart_summary().select("mart_table", "row_count")


def publish_mart(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, "warehouse")
    wh.refresh(read_sheets(spark, folder))
    return wh.mart_summary()


def mart_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract and show how much each load changed the reports on the mart."""
    from vaultmart.plans.mart import report_changes
    wh = _warehouse(spark, "warehouse")
    wh.refresh(read_sheets(spark, folder))
    return report_changes(wh.store)


def vault_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract and check rows, versions per key and orphans of each vault table."""
    wh = _warehouse(spark, "warehouse")
    wh.refresh(read_sheets(spark, folder))
    return wh.integrity()


def mart_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract and trace the mart's rows to the extracts that brought them."""
    wh = _warehouse(spark, "warehouse")
    wh.refresh(read_sheets(spark, folder))
    return wh.lineage()


def enrich_orders(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import warehouse
    wh = _warehouse(spark, "warehouse")
    wh.refresh(read_sheets(spark, folder))
    return warehouse.enrich_orders(wh)


def resume_warehouse_refresh(spark: SparkSession, folder: str, stop_at: str = "2:sat_customer") -> DataFrame:
    """Stop a refresh at ``stop_at`` (load number and table), start it again, and count every table."""
    from vaultmart.plans.warehouse import Interrupted

    def stop(step: str) -> None:
        if step == stop_at:
            raise Interrupted(step)

    sheets = read_sheets(spark, folder)
    first = _warehouse(spark, "warehouse", on_step=stop)
    try:
        first.refresh(sheets)
    except Interrupted:
        pass
    from vaultmart.plans.warehouse import Warehouse
    again = Warehouse(first.store)
    again.refresh(sheets)
    return again.table_counts()


def register_reports(spark: SparkSession, folder: str, order_id: int | None = None,
                     week: int = 10) -> DataFrame:
    """Install the SQL views and table functions and report their row counts."""
    from vaultmart.plans import sql_reports
    star = star_of(spark, folder)
    sql_reports.register_reports(spark, star)
    if order_id is None:
        order_id = star.dim_order.agg(F.min("order_id")).first()[0]
    return sql_reports.registered_reports(spark, order_id, week)


def export_wide_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the wide table under ``root`` (a new folder unless given); per-partition counts."""
    from vaultmart.plans import exports
    from vaultmart.session import run_dir
    from vaultmart.sources.store import TableStore
    store = TableStore(spark, root or run_dir(spark, "export"))
    return exports.export_wide_sales(wide_sales(spark, folder), store)


def load_order_extracts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage every extract (a new staging folder unless ``root`` is given); the staged lines."""
    from vaultmart.plans import staging
    from vaultmart.session import run_dir
    from vaultmart.sources.store import TableStore
    store = TableStore(spark, root or run_dir(spark, "staging"))
    return staging.stage_extracts(read_sheets(spark, folder), store)


def ship_days_model(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import model
    return model.ship_days_model(star_of(spark, folder))


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import histories

    return histories.customer_first_last_order(read_sheets(spark, folder).lines)


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import histories

    return histories.product_price_changes(spark.read.parquet(f"{folder}/product_prices.parquet"))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import restatements

    return restatements.sales_restatements(read_sheets(spark, folder).lines)


def check_agreed_prices(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import pricing

    return pricing.check_agreed_prices(read_sheets(spark, folder).lines, spark.read.parquet(f"{folder}/product_prices.parquet"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import baskets

    return baskets.products_bought_together(star_of(spark, folder).materialize("kept_all"))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    from vaultmart.plans import baskets

    return baskets.recommend_products(star_of(spark, folder).materialize("current_lines"))


def weekly_demand_forecast(spark: SparkSession, folder: str, start=None) -> DataFrame:
    """Forecast weekly demand from ``start``, a Monday (default: 2015-07-06)."""
    import datetime as dt

    from vaultmart.plans import forecast

    lines = star_of(spark, folder).lines_with_order(columns=["order_id", "product_sub_category", "quantity_ordered_new"])
    return forecast.weekly_demand_forecast(lines, start or dt.date(2015, 7, 6))
