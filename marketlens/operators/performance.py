"""How assets performed: changes over fixed spans, and the worst fall from a peak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ticks import is_price

SPANS = (7, 30, 90)


def asset_performance(daily: DataFrame, dim: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """One row per asset with a price: its last close, its change over each span of days, and its worst fall.

    `change_<n>d` compares the last close with the latest close dated at least n days before it, NULL without
    one. `max_drawdown` is the lowest close relative to the highest one until then, less 1: 0 for an asset that never
    fell, and never below -1. It is reached on `trough_date` first, from the peak that was reached on `peak_date` first.
    """
    prices = daily.filter(is_price("close_price")).select("asset_id", "price_date", F.col("close_price").alias("close"))
    last = prices.groupBy("asset_id").agg(F.max("price_date").alias("last_date"))

    def close_before(days: int):
        counted = F.when(F.col("price_date") <= F.date_sub("last_date", days), F.col("price_date"))
        return F.max_by("close", counted)

    changes = prices.join(last, "asset_id").groupBy("asset_id", "last_date").agg(
        close_before(0).alias("last_close"), *[close_before(n).alias(f"_{n}") for n in spans])
    changes = changes.select("asset_id", "last_date", "last_close", *[(F.col("last_close") / F.col(f"_{n}") - 1).alias(f"change_{n}d") for n in spans])

    # One row per day and asset, so the window holds years, not ticks.
    until = Window.partitionBy("asset_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.min(F.struct((-F.col("close")).alias("close"), F.col("price_date").alias("date"))).over(until)
    falls = prices.withColumn("_peak", peak).select(
        "asset_id", F.struct((F.col("close") / -F.col("_peak.close") - 1).alias("fall"), F.col("price_date").alias("trough"), F.col("_peak.date").alias("peak")).alias("_fall"))
    worst = falls.groupBy("asset_id").agg(F.min("_fall").alias("_fall"))
    return changes.join(worst, "asset_id").join(dim.select("asset_id", "asset_type", "symbol", "name"), "asset_id").select(
        "asset_type", "symbol", "name", "last_date", "last_close", *[f"change_{n}d" for n in spans],
        F.col("_fall.fall").alias("max_drawdown"), F.col("_fall.peak").alias("peak_date"), F.col("_fall.trough").alias("trough_date"))
