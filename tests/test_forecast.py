"""Weekly demand forecasts cover every week and beat repeating last year's demand."""

import datetime as dt
import os

import pandas as pd
import pytest

from vaultmart import queries
from vaultmart.plans.forecast import weekly_demand_forecast

START = pd.Timestamp(2015, 7, 6)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecasts_are_no_worse_than_last_year(spark, data_root, size):
    folder = os.path.join(data_root, size)
    found = queries.weekly_demand_forecast(spark, folder).toPandas()
    lines = queries.star_of(spark, folder).lines_with_order(columns=["order_id", "product_sub_category", "quantity_ordered_new"]).toPandas()
    lines["week"] = lines.order_date.dt.to_period("W").dt.start_time
    demand = lines.groupby(["product_sub_category", "week"]).quantity_ordered_new.sum()
    trained = lines[lines.order_date < START].product_sub_category.dropna().unique()
    weeks = pd.date_range(START, lines.week.max(), freq="7D")
    rows = pd.MultiIndex.from_product([trained, weeks], names=demand.index.names)
    found = found.assign(week=pd.to_datetime(found.week)).set_index(demand.index.names).forecast_quantity
    assert sorted(found.index) == sorted(rows)
    actual = demand.reindex(rows, fill_value=0)
    year_ago = demand.reindex(rows.set_levels(weeks - pd.Timedelta(weeks=52), level=1), fill_value=0)
    assert (found.reindex(rows) - actual).abs().mean() <= abs(year_ago.to_numpy() - actual.to_numpy()).mean()


def test_no_lines_give_no_forecast(spark):
    lines = spark.createDataFrame([], "order_date timestamp_ntz, product_sub_category string, quantity_ordered_new long")
    assert weekly_demand_forecast(lines, dt.date(2015, 7, 6)).count() == 0
