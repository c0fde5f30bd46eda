"""Reports, dimensions and histories on small made-up extracts whose results were worked out by hand.

Rows are compared in order where a report sorts them.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultmart.functions.expressions import days_between, hash_key, percent_of, record_hash, round_2dp, round_whole_even
from vaultmart.plans import reports, slices
from vaultmart.plans.star import Star
from vaultmart.plans.vault import current_versions, load_hub, load_satellite, rebuild_versions
from vaultmart.sources.tables import MANAGER_SCHEMA, ORDER_LINE_SCHEMA, RETURN_SCHEMA, Sheets

AT = dt.datetime(2016, 1, 1)
PEN = {"product_name": "Pen", "product_category": "Office", "product_sub_category": "Pens", "product_base_margin": None}
DESK = {"product_name": "Desk", "product_category": "Furniture", "product_sub_category": "Tables", "product_base_margin": 0.4}
COMMON = {"customer_name": "A", "customer_segment": "Home", "country": "US", "postal_code": "1", "product_container": "Box",
          "ship_mode": "Air", "shipping_cost": 5.0, "unit_price": 1.0, "quantity_ordered_new": 1, "discount": 0.0,
          "order_priority": "High", "region": "East", "state_or_province": "NY", "city": "Albany", "extracted_at": AT}


def day(month, number):
    return dt.datetime(2015, month, number)


def sheets(spark, lines, returns=(), managers=(("East", "M1"), ("West", "M2"))):
    rows = [{**dict.fromkeys(ORDER_LINE_SCHEMA.names), **COMMON, "row_id": i, **line} for i, line in enumerate(lines, 1)]
    return Sheets(
        spark.createDataFrame([tuple(r[c] for c in ORDER_LINE_SCHEMA.names) for r in rows], ORDER_LINE_SCHEMA),
        spark.createDataFrame([(*r, AT) for r in returns], RETURN_SCHEMA),
        spark.createDataFrame([(*m, i, AT) for i, m in enumerate(managers, 1)], MANAGER_SCHEMA),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark):
    first = {"order_id": 101, "order_date": day(1, 5), "customer_id": 1}
    return Star(sheets(spark, [
        {**first, **PEN, "ship_date": day(1, 7), "sales": 100.0, "profit": 10.0},
        {**first, **DESK, "ship_date": day(1, 8), "sales": 200.5, "profit": 20.5},
        {"order_id": 102, "order_date": day(1, 12), "customer_id": 1, "city": "Buffalo", **PEN,
         "ship_date": day(1, 13), "sales": 50.0, "profit": -5.0},
        {"order_id": 103, "order_date": day(1, 13), "order_priority": "Low", "customer_id": 2, "region": "West",
         "state_or_province": "NV", "city": "Reno", **DESK, "ship_date": day(1, 13), "sales": 150.0, "profit": 30.0},
        {"order_id": 104, "order_date": day(10, 1), "customer_id": 1, **PEN, "ship_mode": "Truck", "shipping_cost": 9.0,
         "ship_date": day(10, 5), "sales": 80.0, "profit": 8.0},
        # The North has no manager, so this line is left out everywhere.
        {"order_id": 105, "order_date": day(2, 2), "order_priority": "Low", "customer_id": 3, "region": "North",
         "state_or_province": "ND", "city": "Fargo", **PEN, "ship_date": day(2, 3), "sales": 999.0, "profit": 99.0},
    ], returns=[(102, "Returned"), (102, "Returned"), (999, "Returned")])).materialize("kept_all")


def test_star_schema(star):
    sizes = [df.count() for df in (star.dim_manager, star.dim_order, star.dim_customer, star.dim_product, star.dim_shipment,
                                   star.fact_sales)]
    assert sizes == [2, 4, 2, 2, 4, 5]
    assert rows(star.dim_order.where("status = 'Returned'").select("order_id")) == [(102,)]
    assert rows(star.dim_customer.where("customer_id = 1").select("city")) == [("Buffalo",)]


def test_days_to_ship_in_order(star):
    assert rows(reports.days_to_ship(star)) == [
        ("Furniture", "Low", 0, 0, 0), ("Furniture", "High", 3, 3, 3), ("Office", "High", 1, Decimal("2.33"), 4)]


def test_order_lookup(star):
    found = {r.element: r.status for r in reports.order_info(star, 101).collect()}
    assert (found["Ship Date"], found["Sales"], found["Profit"]) == ("2015-01-08", "300", "30")
    assert rows(reports.order_info(star, 999)) == []


def test_processing_times(star):
    assert sorted(rows(reports.processing_time(star))) == [(101, 3), (102, 1), (103, 0), (104, 4)]
    assert sorted(rows(reports.expected_processing_time(star))) == [(101, 2), (102, 2), (103, 0), (104, 4)]


def test_slices(star):
    wide = slices.wide_sales(star)
    months = [r[0] for r in rows(wide.where("ship_mode = 'Truck'").select("order_month"))]
    assert slices.slice_lines(wide).count() == 5
    assert slices.slice_lines(wide, months=months).count() == 1
    assert slices.slice_lines(wide, categories=["Office"], segments=["Home"]).count() == 3
    assert slices.slice_lines(wide, categories=[]).count() == 0


def test_weekly_profit_in_order(star):
    got = [tuple(v if v is None or isinstance(v, str) else float(v) for v in r) for r in rows(reports.profit_per_week(star, 3))]
    assert got == [
        ("Furniture", "Tables", 150, 33.33, 30, 50.0), ("Furniture", None, 150, 33.33, 30, 50.0),
        ("Office", "Pens", 50, 10.0, -5, -8.93), ("Office", None, 50, 10.0, -5, -8.93), (None, None, 200, 21.05, 25, 21.55)]


def test_top_products_total_only_the_best_five(spark):
    lines = [{"order_id": i, "order_date": day(1, 5), "customer_id": 1, **PEN, "product_name": f"P{i}",
              "ship_date": day(1, 6), "sales": float(70 - 10 * i), "profit": 1.0} for i in range(1, 7)]
    got = rows(reports.top_products(Star(sheets(spark, lines))))
    shares = ["28.57", "23.81", "19.05", "14.29", "9.52"]
    assert got == [("Office", 200, f"P{i}", Decimal(share)) for i, share in enumerate(shares, 1)]


def test_top_customers_divide_by_the_rounded_total(spark):
    lines = [{"order_id": i, "order_date": day(1, 5), "customer_id": i, "customer_name": f"C{i}", **PEN,
              "ship_date": day(1, 6), "sales": 10.0, "profit": profit} for i, profit in enumerate([4.5, 3.5, 1.4, 1.0], 1)]
    got = reports.top_customers(Star(sheets(spark, lines)))
    assert {tuple(r) for r in got.select("total_profit", "customer_name", "profit_per_customer",
                                         "percentage_of_total_profit").collect()} == {
        (10, "C1", 4, 45), (10, "C2", 4, 35), (10, "C3", 1, 14)}


def test_history_of_daily_snapshots(spark):
    """A change, a new key, a removed key that returns, a value that goes back, and days on which one or no key is unchanged."""
    days = [{"a": 1, "b": 1, "c": 1, "d": 1}, {"a": 1, "b": 2, "d": 1, "e": 1}, {"a": 1, "b": 2, "c": 1, "d": 1},
            {"a": 1, "b": 1, "c": 1, "d": 1}, {"a": 1}, {"a": 2}]
    sizes = [(4, 4), (5, 6), (5, 6), (5, 7), (5, 7), (5, 8)]
    hub = satellite = None
    spec = {"key": "text", "value": "text"}
    for number, (snapshot, expected) in enumerate(zip(days, sizes), 1):
        at = day(1, number)
        incoming = spark.createDataFrame(list(snapshot.items()), "key string, value int").withColumn("record_hash", record_hash(spec))
        for _ in range(2):  # loading a day again changes nothing
            hub = load_hub(hub, incoming, "key", at)
            satellite = load_satellite(satellite, incoming, "key", at)
            satellite = spark.createDataFrame(satellite.collect(), satellite.schema)
            hub = spark.createDataFrame(hub.collect(), hub.schema)
            assert (hub.count(), satellite.count()) == expected
        assert dict(rows(current_versions(satellite, "key").select("key", "value"))) == snapshot
    seen = rows(satellite.where("key = 'b'").orderBy("load_dts").select("value", "load_dts", "last_seen_dts"))
    assert seen == [(1, day(1, 1), day(1, 1)), (2, day(1, 2), day(1, 3)), (1, day(1, 4), day(1, 4))]
    with pytest.raises(ValueError, match="older"):
        load_satellite(satellite, incoming, "key", day(1, 2))


def test_history_rebuilt_in_one_pass(spark):
    values = [(day(1, n), "k", v) for n, v in enumerate(["A", "B", "B", "A"], 1)]
    snapshots = spark.createDataFrame(values, "extracted_at timestamp_ntz, key string, record_hash string")
    versions = rebuild_versions(snapshots, "key").orderBy("load_dts")
    assert rows(versions.select("record_hash", "load_dts", "last_seen_dts")) == [
        ("A", day(1, 1), day(1, 1)), ("B", day(1, 2), day(1, 3)), ("A", day(1, 4), day(1, 4))]


def test_expressions(spark):
    late, early = dt.datetime(2015, 1, 1, 23), dt.datetime(2015, 1, 2, 1)
    one = spark.createDataFrame([(1, late, early, "ab", "c", "a", "bc")],
                                "id long, late timestamp_ntz, early timestamp_ntz, a string, b string, c string, d string")
    dec = lambda text: F.lit(Decimal(text))
    got = one.select(
        hash_key("id"), days_between("late", "early"), round_whole_even(dec("2.5")).cast("int"),
        round_whole_even(dec("3.5")).cast("int"), round_2dp(dec("1.005")).cast("string"), percent_of(dec("1.00"), dec("0.00")),
        record_hash({"a": "text", "b": "text"}) == record_hash({"c": "text", "d": "text"})).first()
    assert tuple(got)[:4] == ("c4ca4238a0b923820dcc509a6f75849b", 0, 2, 4)
    assert float(got[4]) == 1.01 and got[5] is None and got[6] is False
