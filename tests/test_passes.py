"""Histories and the model go over the order lines as few times as they need, on made-up lines of two extracts."""

import datetime as dt
import re

import pytest

from tests.test_worked_examples import AT, DESK, PEN, day, rows, sheets
from vaultmart.functions.expressions import ts_literal
from vaultmart.plans import model, vault
from vaultmart.plans.star import Star
from vaultmart.sources.tables import Sheets

LATER = AT + dt.timedelta(days=30)


@pytest.fixture(scope="module")
def two_extracts(spark):
    """Order 101 is returned and order 102 disappears between the extracts; order 103 is new."""
    line = lambda number, order, at, **values: {"row_id": number, "order_id": order, "order_date": day(1, 5), "customer_id": 1,
                                                "ship_date": day(1, 7), "sales": 1.0, "profit": 1.0, "extracted_at": at, **values}
    one = sheets(spark, [line(1, 101, AT, **PEN), line(2, 102, AT, **DESK), line(1, 101, LATER, **PEN), line(3, 103, LATER, **DESK)],
                 returns=[(101, "Returned")])
    later = lambda df: df.withColumn("extracted_at", ts_literal(LATER))
    return Sheets(one.lines, later(one.returns), one.managers.unionByName(later(one.managers)))


@pytest.fixture(scope="module")
def history(two_extracts):
    return vault.History(two_extracts)


def plan(df):
    """The plan as first made, so for a DataFrame that has not run yet."""
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df):
    return plan(df).count("FileScan")


def test_status_changes_build_the_orders_once(history):
    changes = vault.status_changes(history)
    assert scans(changes) == scans(history.snapshots("order"))
    assert rows(changes) == [(LATER, 101, "Delivered", "Returned")]


def test_change_summary_builds_each_entity_once(history):
    summary = vault.change_summary(history)
    assert scans(summary) == sum(scans(history.snapshots(e)) for e in ("order", "customer", "product", "shipment", "sales"))
    counts = {(r.extracted_at, r.entity): tuple(r)[2:] for r in summary.collect()}
    assert counts[AT, "sales"] == (2, 0, 0, 0) and counts[LATER, "sales"] == (1, 0, 1, 1)
    assert counts[LATER, "order"] == (1, 1, 0, 1)


def test_sales_link_groups_lines_where_they_are(history):
    link = vault.link_history(history)
    assert not re.search(r"hashpartitioning\([^)]*sales_id", plan(link))
    assert sorted(rows(link.select("sales_id", "order_id", "load_dts"))) == [(1, 101, AT), (2, 102, AT), (3, 103, LATER)]


def test_model_prepares_its_lines_once(spark):
    lines = [{"order_id": 100 * month + n, "order_date": day(month, 1 + n % 20), "customer_id": 1, "ship_date": day(month, 3 + n % 20),
              "sales": 1.0, "profit": 1.0, **PEN} for month in (1, 9) for n in range(1, 31)]
    predicted = model.ship_days_model(Star(sheets(spark, lines)))
    assert "ExistingRDD" not in plan(predicted)
    assert [r.predicted_days for r in predicted.collect()] == [2.0] * 30
