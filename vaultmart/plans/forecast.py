"""Forecast the weekly quantity ordered per product sub-category.

Demand has a strong yearly course and much noise. A forecast therefore starts
from the same season of the last known year, smoothed over neighbouring weeks,
and from the yearly level of the sub-category. How much each of them counts is
learned by least squares from the last training year, forecast in the same way
from the year before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import ts_literal

YEAR = 52
#: Weeks on either side that smooth the season.
NEIGHBOURS = 3
KEY = "product_sub_category"


def weekly_demand(lines: DataFrame) -> DataFrame:
    """(sub-category, week, demand) for weeks with lines; a week is its Monday."""
    week = F.to_date(F.date_trunc("week", "order_date")).alias("week")
    quantity = F.coalesce(F.sum("quantity_ordered_new"), F.lit(0)).cast("double").alias("demand")
    return lines.where(F.col(KEY).isNotNull() & F.col("order_date").isNotNull()).groupBy(KEY, week).agg(quantity)


def last_year(demand: DataFrame, weeks: DataFrame, end: dt.date) -> DataFrame:
    """Features of each (sub-category, week, back): the season ``back`` weeks earlier, and the year's level before ``end``."""
    past = demand.where(F.col("week") < F.lit(end)).select(KEY, F.col("week").alias("_past"), "demand")
    # The week itself and its neighbours, of which those from ``end`` on aren't known yet.
    near = weeks.withColumn("_shift", F.explode(F.sequence(F.lit(-NEIGHBOURS), F.lit(NEIGHBOURS))))
    near = near.withColumn("_past", F.date_add("week", (7 * (F.col("_shift") - F.col("back"))).cast("int"))).where(F.col("_past") < F.lit(end))
    season = near.join(past, [KEY, "_past"], "left").groupBy(KEY, "week").agg(F.avg(F.coalesce("demand", F.lit(0.0))).alias("season"))
    year = past.where(F.col("_past") >= F.lit(end - dt.timedelta(weeks=YEAR)))
    level = year.groupBy(KEY).agg((F.sum("demand") / YEAR).alias("level"))
    return season.join(level, KEY, "left").na.fill(0.0, ["level"])


def grid(keys: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """Every sub-category with each of the weeks from ``start``, and how many weeks back its last known season lies."""
    number = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_n")
    rows = keys.select(KEY, number)
    back = (YEAR * (F.floor(F.col("_n") / YEAR) + 1)).alias("back")
    return rows.select(KEY, F.date_add(F.lit(start), F.col("_n").cast("int") * 7).alias("week"), back)


def weekly_demand_forecast(lines: DataFrame, start: dt.date) -> DataFrame:
    """Forecast every week from ``start``, a Monday, to that of the latest order: (sub-category, week, forecast_quantity).

    Only lines ordered before ``start`` are learned from. ``lines`` has the
    order date, sub-category and quantity of each sales line. A sub-category
    without such lines has no forecast.
    """
    latest = lines.agg(F.to_date(F.date_trunc("week", F.max("order_date")))).first()[0]
    schema = f"{KEY} string, week date, forecast_quantity double"
    if latest is None or latest < start:
        return lines.sparkSession.createDataFrame([], schema)
    # One row per sub-category and week.
    demand = weekly_demand(lines.where(F.col("order_date") < ts_literal(dt.datetime.combine(start, dt.time())))).cache()
    keys = demand.select(KEY).distinct()
    features = VectorAssembler(inputCols=["season", "level"], outputCol="features")
    before = start - dt.timedelta(weeks=YEAR)
    known = last_year(demand, grid(keys, before, YEAR), before).join(demand, [KEY, "week"], "left").na.fill(0.0, ["demand"])
    model = LinearRegression(labelCol="demand", fitIntercept=False, regParam=0.0).fit(features.transform(known))
    weeks = (latest - start).days // 7 + 1
    found = model.transform(features.transform(last_year(demand, grid(keys, start, weeks), start)))
    return found.select(KEY, "week", F.greatest("prediction", F.lit(0.0)).alias("forecast_quantity"))
