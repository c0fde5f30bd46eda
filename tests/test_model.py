"""The learned days-to-ship estimate beats the group-mean rule on held-out lines."""

import datetime as dt

from pyspark.sql import functions as F

from vaultmart.functions.expressions import ts_literal
from vaultmart.plans import model
from vaultmart.queries import star_of


def test_model_beats_group_means_and_is_repeatable(spark, data_root):
    star = star_of(spark, f"{data_root}/sf0.01")
    predictions = model.ship_days_model(star)
    held_out = (model.labelled_lines(star)
                .where(F.col("order_date") >= ts_literal(dt.datetime(2015, 7, 6)))
                .select("sales_id", "label"))
    scored = predictions.join(held_out, "sales_id")
    assert predictions.count() == held_out.count() == scored.count()
    assert predictions.select("sales_id").distinct().count() == held_out.count()
    mae = scored.agg(F.avg(F.abs(F.col("predicted_days") - F.col("label")))).first()[0]
    assert mae <= model.baseline_error(star).first()[0]
    again = model.ship_days_model(star)
    assert predictions.exceptAll(again).count() == 0 and again.exceptAll(predictions).count() == 0
