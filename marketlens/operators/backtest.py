"""What following the movers would have earned: each day's top gainers, held until the next day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_TOP_N
from marketlens.functions import is_finite
from marketlens.operators.keyed import top_per_key
from marketlens.operators.ticks import is_price


def ambiguous_coins(stage_crypto: DataFrame) -> DataFrame:
    """Coin symbols that several coin ids share, so that their prices belong to different coins."""
    return stage_crypto.groupBy("symbol").agg(F.min("id").alias("_low"), F.max("id").alias("_high")).filter("_low <> _high").select(
        F.lit("crypto").alias("asset_type"), "symbol")


def compounded(day_return: str, *keys: str) -> Column:
    """100 times the product of 1 + `day_return` up to each price_date. A product allows a loss of everything."""
    until = Window.partitionBy(*keys).orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    return 100 * F.product(1 + F.col(day_return)).over(until)


def movers_backtest(daily: DataFrame, dim: DataFrame, stage_crypto: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per asset type and day: what the previous day's n largest gainers earned, against all assets of the type.

    Each type follows its own calendar, the dates on which any of its assets has a daily row. On a day, every asset with a
    price can be bought, and the n with the largest gain (ties by symbol) are. An asset without a price on the next
    day earns 0. `value` and `market_value` start from 100 and compound the average earnings of the chosen and of all
    assets. Coins whose symbol several coin ids share are left out, since their closes jump between coins.
    """
    assets = dim.select("asset_id", "asset_type", "symbol").join(ambiguous_coins(stage_crypto), ["asset_type", "symbol"], "left_anti")
    rows = daily.select("asset_id", "price_date", "close_price", "return_1d").join(assets, "asset_id")
    # One row per type and date, so this window holds years, not prices.
    calendar = rows.select("asset_type", "price_date").distinct().withColumn(
        "next_date", F.lead("price_date").over(Window.partitionBy("asset_type").orderBy("price_date"))).filter("next_date is not null")
    in_time = Window.partitionBy("asset_id").orderBy("price_date")
    held = (
        rows.filter(is_price("close_price"))
        .withColumn("_priced", F.lead("price_date").over(in_time))
        .withColumn("_close", F.lead("close_price").over(in_time))
        .join(F.broadcast(calendar), ["asset_type", "price_date"])
        .withColumn("earned", F.when(F.col("_priced") == F.col("next_date"), F.col("_close") / F.col("close_price") - 1).otherwise(0.0))
    )
    market = held.groupBy("asset_type", "next_date").agg(F.avg("earned").alias("market_return"))
    gainers = held.filter(is_finite("return_1d") & (F.col("return_1d") > 0))
    chosen = top_per_key(gainers, ["asset_type", "next_date"], [F.col("return_1d").desc(), F.col("symbol").asc()], n, "position")
    chosen = chosen.groupBy("asset_type", "next_date").agg(F.count("*").alias("holdings"), F.avg("earned").alias("day_return"))
    days = (
        calendar.select("asset_type", "next_date").join(market, ["asset_type", "next_date"], "left").join(chosen, ["asset_type", "next_date"], "left")
        .withColumnRenamed("next_date", "price_date").na.fill(0, ["holdings", "day_return", "market_return"])
    )
    return days.select(
        "asset_type", "price_date", "holdings", "day_return", compounded("day_return", "asset_type").alias("value"),
        compounded("market_return", "asset_type").alias("market_value"))
