"""Joins with large tables."""

from pyspark.sql import functions as F

from vaultmart.operators.relational import join_on_tuple
from vaultmart.plans.vault import load_satellite, new_hub_rows
from vaultmart.session import stored


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_keys_are_not_sent_whole_to_every_executor(spark):
    # A small file stands for one of a few MB, which can hold millions of keys.
    keys = stored(spark.range(50).select("id", F.col("id").alias("name")), "keys")
    found = join_on_tuple(keys.select("name"), keys, ["name"])
    assert "Broadcast" not in plan(found) and found.count() == 50
    new = new_hub_rows(keys, stored(spark.range(60), "more-keys"), "id", spark.sql("SELECT TIMESTAMP_NTZ '2015-01-01'").first()[0])
    assert "Broadcast" not in plan(new) and new.count() == 10


def test_satellites_are_updated_without_a_list_of_all_keys(spark):
    first, second = spark.sql("SELECT TIMESTAMP_NTZ '2015-01-01', TIMESTAMP_NTZ '2015-02-01'").first()
    rows = stored(spark.range(50).select("id", F.lit("a").alias("record_hash")), "rows")
    loaded = load_satellite(stored(load_satellite(None, rows, "id", first), "satellite"), rows, "id", second)
    assert "Broadcast" not in plan(loaded)
    assert {tuple(row) for row in loaded.select("load_dts", "last_seen_dts").collect()} == {(first, second)}
