"""Refused extracts leave nothing behind, and staging an extract again changes nothing."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from vaultmart.plans.staging import stage_extracts
from vaultmart.plans.warehouse import Warehouse
from vaultmart.session import run_dir
from vaultmart.sources.store import TableStore
from vaultmart.sources.tables import read_sheets


def test_an_extract_without_lines_is_refused_and_writes_nothing(spark, small):
    sheets = read_sheets(spark, small)
    store = TableStore(spark, run_dir(spark, "refused"))
    with pytest.raises(ValueError, match="no valid lines"):
        Warehouse(store).refresh(dataclasses.replace(sheets, lines=sheets.lines.where("false")))
    assert not store.has_version("stage_lines", 1)


def test_staging_twice_keeps_repeated_returns_and_one_copy_of_rejected_rows(spark, small):
    sheets = read_sheets(spark, small)
    one = sheets.lines.limit(1)
    # A made-up line without a row id is rejected, and a made-up return is listed twice.
    lines = one.unionByName(one.withColumn("row_id", F.lit(None).cast("long")))
    returns = sheets.returns.limit(1)
    sheets = dataclasses.replace(sheets, lines=lines, returns=returns.unionByName(returns))
    store = TableStore(spark, run_dir(spark, "staged-twice"))
    for _ in range(2):
        stage_extracts(sheets, store)
        assert store.read("quarantine_lines").count() == 1
        assert store.read("stage_returns").count() == 2
        assert store.read("stage_lines").count() == 1
