"""How strongly assets are going to move, from how strongly they moved lately."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import is_finite

# The last day, week and month of trading.
SPANS = (1, 5, 22)


def move_forecast(daily: DataFrame, dim: DataFrame, test_from: date) -> DataFrame:
    """Every daily move (the size of the return) since `test_from`, with the asset's next one and its forecast.

    The forecast is a weighted sum of the asset's average moves over its last day, week and month of trading. One set
    of weights for all assets is fitted to the moves dated before `test_from`, so no forecast knows a later day. Without
    any such moves, the monthly average is the forecast.
    """
    in_time = Window.partitionBy("asset_id").orderBy("price_date")
    moves = daily.filter(is_finite("return_1d")).select("asset_id", "price_date", F.abs("return_1d").alias("move"))
    averages = [f"_{n}" for n in SPANS]
    rows = moves.select(
        "*", F.lead("move").over(in_time).alias("next_move"), F.lead("price_date").over(in_time).alias("_next_date"),
        *[F.avg("move").over(in_time.rowsBetween(1 - n, 0)).alias(f"_{n}") for n in SPANS])
    assemble = VectorAssembler(inputCols=averages, outputCol="_averages")
    known = assemble.transform(rows.filter(F.col("_next_date") < F.lit(test_from)))
    tested = rows.filter(F.col("price_date") >= F.lit(test_from))
    weighted = F.col(averages[-1])
    if not known.isEmpty():
        model = LinearRegression(featuresCol="_averages", labelCol="next_move", regParam=1e-6, standardization=True).fit(known)
        weighted = F.lit(float(model.intercept))
        for weight, average in zip(model.coefficients, averages):
            weighted = weighted + F.lit(float(weight)) * F.col(average)
    return tested.withColumn("forecast", F.greatest(weighted, F.lit(0.0))).join(dim.select("asset_id", "asset_type", "symbol"), "asset_id").select(
        "asset_type", "symbol", "price_date", "move", "next_move", "forecast")
