"""The reports registered in SQL return what the DataFrame reports return."""

import pytest

from tests.compare import assert_same_rows, spark_rows
from vaultmart import queries
from vaultmart.plans import sql_reports


@pytest.fixture(scope="module")
def registered(spark, small):
    star = queries.star_of(spark, small)
    sql_reports.register_reports(spark, star)
    return star


def test_views_equal_the_reports(spark, small, registered):
    for name in sql_reports.VIEWS:
        assert_same_rows(spark_rows(spark.table(name)), spark_rows(getattr(queries, name)(spark, small)))


@pytest.mark.parametrize("week", [1, 10, 27, 53])
def test_weekly_profit_function_equals_the_report(spark, small, registered, week):
    got = spark.sql(f"SELECT * FROM profit_per_week({week})")
    assert_same_rows(spark_rows(got), spark_rows(queries.profit_per_week(spark, small, week)))


def test_order_info_function_equals_the_report(spark, small, registered):
    ids = [r.order_id for r in registered.dim_order.orderBy("order_id").limit(3).collect()]
    for order_id in [*ids, -1]:  # -1 is an order id that does not exist
        got = spark.sql(f"SELECT * FROM order_info({order_id})")
        assert_same_rows(spark_rows(got), spark_rows(queries.order_info(spark, small, order_id)))
