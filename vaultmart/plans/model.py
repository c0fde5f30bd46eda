"""A learned estimate of days to ship, as an alternative to the moving-average rule.

A regression tree (Spark ML) learns which combinations of order and product
attributes ship alike; each leaf then predicts the median training label of
its lines, because the median is what minimises absolute error, the measure
the estimate is judged by. Trees split categorical features directly from
their indexed values, so no one-hot expansion is needed. Training, the leaf
medians and scoring all run on the executors; the table of leaf medians has
at most ``2 ** depth`` rows, so it is the only thing broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.expressions import days_between, ts_literal
from vaultmart.operators.relational import growing
from vaultmart.plans.star import Star
from vaultmart.session import stored

FEATURES = ["order_priority", "ship_mode", "product_container", "product_category",
            "product_sub_category", "region", "state_or_province", "order_month"]


def labelled_lines(star: Star) -> DataFrame:
    """Fact rows with the allowed features and the days-to-ship label (NULL days left out)."""
    states = star.dim_customer.select("customer_id", F.col("state_or_province").alias("_state"))
    return (star.lines_with_order(sales=True).drop("state_or_province").join(growing(states), "customer_id", "left")
            .withColumnRenamed("_state", "state_or_province")
            .withColumn("order_month", F.month("order_date").cast("string"))
            .withColumn("label", days_between("order_date", "ship_date").cast("double"))
            .where(F.col("label").isNotNull())
            .select("sales_id", "order_date", "label", *FEATURES))


def ship_days_model(star: Star, split_at: dt.datetime = dt.datetime(2015, 7, 6), seed: int = 42,
                    depth: int = 6, min_leaf: int = 20) -> DataFrame:
    """(sales_id, predicted_days) for every line ordered on or after ``split_at``."""
    # Indexing, training, the medians and scoring all read these few columns, so they are stored once.
    data = stored(labelled_lines(star).fillna("(none)", subset=FEATURES), "labelled-lines")
    train = data.where(F.col("order_date") < ts_literal(split_at))
    test = data.where(F.col("order_date") >= ts_literal(split_at))
    indexed = [f"{c}_ix" for c in FEATURES]
    indexer = StringIndexer(inputCols=FEATURES, outputCols=indexed, handleInvalid="keep",
                            stringOrderType="alphabetAsc").fit(train)
    # A split needs a bin for each value of a feature, and one for values not seen in training.
    bins = max(32, *(len(labels) + 1 for labels in indexer.labelsArray))
    assembler = VectorAssembler(inputCols=indexed, outputCol="features")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", leafCol="leaf",
                                 maxDepth=depth, maxBins=bins, minInstancesPerNode=min_leaf, seed=seed)
    fitted = Pipeline(stages=[indexer, assembler, tree]).fit(train)
    medians = (fitted.transform(train).groupBy("leaf")
               .agg(F.percentile("label", 0.5).alias("_median")))
    return (fitted.transform(test).join(F.broadcast(medians), "leaf", "left")
            .select("sales_id", F.coalesce("_median", "prediction").cast("double").alias("predicted_days")))


def baseline_error(star: Star, split_at: dt.datetime = dt.datetime(2015, 7, 6)) -> DataFrame:
    """Mean absolute error of predicting each (priority, ship mode) group's training mean."""
    data = labelled_lines(star)
    means = (data.where(F.col("order_date") < ts_literal(split_at))
             .groupBy("order_priority", "ship_mode").agg(F.avg("label").alias("_mean")))
    test = data.where(F.col("order_date") >= ts_literal(split_at))
    overall = data.where(F.col("order_date") < ts_literal(split_at)).agg(F.avg("label").alias("_all"))
    return (test.join(means, [test["order_priority"].eqNullSafe(means["order_priority"]),
                              test["ship_mode"].eqNullSafe(means["ship_mode"])], "left")
            .join(F.broadcast(overall), how="left")
            .agg(F.avg(F.abs(F.col("label") - F.coalesce("_mean", "_all"))).alias("mae")))
