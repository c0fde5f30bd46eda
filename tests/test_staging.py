"""Staging and the line audits group only lines that need it, and shuffle keys and hashes instead of whole lines.

All lines are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultmart.plans.audits import check_primary_keys, line_changes_between_extracts
from vaultmart.plans.star import PRODUCT_ATTRS, fact_lines_of, tuple_key_map
from vaultmart.plans.staging import collapsed_lines, quarantined_rows, staged_lines
from vaultmart.sources.tables import MANAGER_SCHEMA, ORDER_LINE_SCHEMA, RETURN_SCHEMA, Sheets

TIMES = [dt.datetime(2020, month, 1) for month in (1, 2, 3)]


def lines_of(spark, rows):
    """Lines from (extract number, row id, product name)."""
    known = [{"extracted_at": TIMES[at], "row_id": row, "product_name": name, "order_id": 1, "customer_id": 1, "order_date": TIMES[0]}
             for at, row, name in rows]
    return spark.createDataFrame([tuple(k.get(c) for c in ORDER_LINE_SCHEMA.names) for k in known], ORDER_LINE_SCHEMA)


def shuffled(df):
    """Whether a plan shuffles product names."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any("product_name" in line for line in plan.splitlines() if "Aggregate" in line or "Join" in line)


@pytest.mark.parametrize("job", [staged_lines, collapsed_lines])
def test_lines_without_copies_are_not_grouped(spark, job):
    lines = lines_of(spark, [(0, 1, "a"), (0, 2, "b"), (1, 1, "a")])
    result = job(lines)
    assert not shuffled(result)
    assert sorted(result.collect()) == sorted(lines.collect())


def test_copies_and_conflicts_among_other_lines(spark, monkeypatch):
    lines = lines_of(spark, [(0, 1, "a"), (0, 1, "a"), (0, 2, "c"), (0, 2, "b"), (0, 3, "d"), (0, None, "e"), (1, 2, "c")])
    names = lambda df: sorted((r.row_id or 0, r.product_name) for r in df.collect())
    for few in (1_000_000, 1):
        monkeypatch.setattr("vaultmart.plans.staging.FEW", few)
        assert names(staged_lines(lines)) == [(1, "a"), (2, "c"), (3, "d")]
        assert names(collapsed_lines(lines)) == [(0, "e"), (1, "a"), (2, "b"), (2, "c"), (3, "d")]
        assert names(quarantined_rows(lines)) == [(0, "e"), (2, "b"), (2, "c")]


def test_lines_are_never_broadcast_to_find_their_manager(spark):
    managers = spark.createDataFrame([(TIMES[0], "North", "Ada", 1)], "extracted_at timestamp_ntz, region string, manager string, manager_id long")
    facts = fact_lines_of(lines_of(spark, [(0, 1, "a")]), managers, None, None, None)
    assert "rightHint=(strategy=broadcast)" in facts._jdf.queryExecution().optimizedPlan().toString()


def test_key_check_compares_hashes(spark):
    lines = lines_of(spark, [(0, 1, "a"), (0, 1, "a"), (0, 1, None), (0, 2, "b")])
    found = check_primary_keys(Sheets(lines, spark.createDataFrame([], RETURN_SCHEMA), spark.createDataFrame([], MANAGER_SCHEMA)))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.key_value, r.copies, r.versions) for r in found.collect()] == [("1", 3, 2)]


def test_line_that_is_missing_once_is_removed_and_new_again(spark):
    lines = lines_of(spark, [(0, 1, "a"), (2, 1, "a"), (0, 2, "b"), (1, 2, "c"), (2, 2, "c")])
    found = line_changes_between_extracts(Sheets(lines, None, None))
    assert not shuffled(found)
    assert sorted((r.row_id, r.extracted_at.month, r.change) for r in found.collect()) == [
        (1, 1, "new"), (1, 2, "removed"), (1, 3, "new"), (2, 1, "new"), (2, 2, "changed"), (2, 3, "unchanged")]


def test_facts_find_their_ids_without_shuffling_attributes(spark):
    lines = lines_of(spark, [(0, 1, "a"), (0, 2, None), (0, 3, "b")]).withColumn("region", F.lit("North"))
    managers = spark.createDataFrame([(TIMES[0], "North", "Ada", 1)], "extracted_at timestamp_ntz, region string, manager string, manager_id long")
    products = tuple_key_map(lines, PRODUCT_ATTRS, "product_id")
    products = spark.createDataFrame(products.collect(), products.schema)
    facts = fact_lines_of(lines, managers, None, products, None).select("row_id", "product_id")
    assert sorted(map(tuple, facts.collect())) == [(1, 1), (2, 2), (3, 3)]
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert not any("product_name" in line for line in plan.splitlines() if "Join" in line)
