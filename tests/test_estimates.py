"""Estimates stay within their stated error of exact answers computed by brute force."""

import math

import pytest
from pyspark.sql import functions as F

from vaultmart.functions.expressions import days_between
from vaultmart.plans import estimates
from vaultmart.queries import star_of


@pytest.fixture(scope="module")
def star(spark, data_root):
    return star_of(spark, f"{data_root}/sf0.01")


def test_distinct_customers_within_five_percent(star):
    got = {(r.year, r.month): r.customers for r in estimates.approx_distinct_customers_by_month(star).collect()}
    exact = {(r.y, r.m): r.n for r in star.lines_with_order().where(F.col("order_date").isNotNull())
             .groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(star):
    got = {r.product_category: r for r in estimates.approx_days_to_ship_quantiles(star).collect()}
    days = (star.lines_with_order().select("product_category", days_between("order_date", "ship_date").alias("d"))
            .where(F.col("d").isNotNull()).toPandas())
    assert set(got) == set(days["product_category"].unique())
    for category, group in days.groupby("product_category", dropna=False):
        values = sorted(group["d"].tolist())
        n = len(values)
        row = got[None if isinstance(category, float) and math.isnan(category) else category]
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (category, q, value)
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (category, q, value)


def test_frequent_products_cover_the_heavy_ones(star):
    got = {r.product_id: r.lines for r in estimates.frequent_products(star).collect()}
    facts = star.fact_sales
    n = facts.count()
    exact = {r.product_id: r.c for r in facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.1 * exact[p] for p in got)


def test_stratified_sample_is_reproducible_and_even(star):
    facts = star.fact_sales
    first = estimates.stratified_line_sample(star, 0.2, 7)
    again = estimates.stratified_line_sample(star, 0.2, 7)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    assert first.count() == first.select("sales_id").distinct().count()
    assert first.exceptAll(facts).count() == 0
    regions = star.manager_ids.select("manager_id", "region")
    n = dict(facts.join(regions, "manager_id").groupBy("region").count().collect())
    k = dict(first.join(regions, "manager_id").groupBy("region").count().collect())
    for region, total in n.items():
        assert abs(k.get(region, 0) - 0.2 * total) <= 4 * math.sqrt(total * 0.2 * 0.8) + 1
    whole = estimates.stratified_line_sample(star, 1.0, 7)
    assert whole.exceptAll(facts).count() == 0 and facts.exceptAll(whole).count() == 0
