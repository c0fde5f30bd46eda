"""Dense ids agree with a plain global row number, also when cached."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vaultmart.functions.ids import dense_ids


def _frame(spark):
    rows = [(e, r) for e in (3, 1, 2) for r in range(e * 1000, e * 1000 + 300, 7)]
    rows += [(1, -5), (2, 0), (9, 10**12)]  # odd: negative, zero and huge ordering values
    return spark.createDataFrame(rows, "first_extracted_at int, row_id long")


@pytest.mark.parametrize("cached", [False, True])
def test_dense_ids_match_row_number(spark, cached):
    df = _frame(spark)
    got = dense_ids(df, ["first_extracted_at", "row_id"], "id", spread_col="row_id", offset=100, buckets=5)
    if cached:
        got = got.cache()
    want = df.withColumn("id", F.row_number().over(Window.orderBy("first_extracted_at", "row_id")) + 100)
    assert got.count() == df.count()
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    if cached:
        got.unpersist()


def test_dense_ids_without_spread_column(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = {r.k: r.id for r in dense_ids(df, ["k"], "id").collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_numbered_rows_are_never_broadcast(spark, tmp_path):
    spark.range(100_000).withColumnRenamed("id", "n").write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    numbered = dense_ids(rows, ["n"], "number", spread_col="n", splits=[float("-inf"), 50_000.0, float("inf")])
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
    assert numbered.where("number = n + 1").count() == 100_000
