"""The coin market as one daily index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import as_utc, utc_date
from marketlens.operators.backtest import compounded
from marketlens.operators.ticks import is_price


def crypto_market_index(stage_crypto: DataFrame, as_of: datetime) -> DataFrame:
    """Per UTC date: coins, their market cap, the cap-weighted index (100 on the first date) and its largest coin.

    A coin (an id) counts on a date with its last poll that has a price and a market cap. The index moves only by coins
    that also count on the previous date, weighted by their market cap then, so coins that enter or leave don't move it.
    """
    polls = stage_crypto.filter((F.col("ingestion_time") <= F.lit(as_utc(as_of))) & is_price("price_usd") & is_price("market_cap_usd"))
    last = F.max(F.struct("ingestion_time", F.col("market_cap_usd").alias("cap"), F.col("price_usd").alias("price"))).alias("_last")
    coins = polls.groupBy("id", utc_date("ingestion_time").alias("price_date")).agg(last).select("id", "price_date", "_last.cap", "_last.price")
    in_time = Window.partitionBy("id").orderBy("price_date")
    coins = coins.withColumns({f"_{c}": F.lag(c).over(in_time) for c in ("price_date", "cap", "price")})
    # A coin counts towards the move from its own previous date. Only that from the market's previous date is used.
    moves = coins.groupBy("price_date", "_price_date").agg(
        F.count("*").alias("coins"), F.sum("cap").alias("cap"), F.min(F.struct((-F.col("cap")).alias("cap"), "id")).alias("top"),
        (F.sum(F.col("_cap") * (F.col("price") / F.col("_price"))) / F.sum("_cap") - 1).alias("move"))
    days = moves.groupBy("price_date").agg(
        F.sum("coins").alias("coins"), F.sum("cap").alias("total_cap"), F.min("top").alias("top"),
        F.max(F.struct("_price_date", "move")).alias("_latest"))
    # One row per date: this window holds years, not polls.
    previous = F.lag("price_date").over(Window.partitionBy(F.lit(0)).orderBy("price_date"))
    days = days.withColumn("_previous", previous).withColumn(
        "day_return", F.when(F.col("_latest._price_date") == F.col("_previous"), F.col("_latest.move")).otherwise(0.0))
    return days.select(
        "price_date", "coins", "total_cap", "day_return", compounded("day_return").alias("value"),
        F.col("top.id").alias("top_id"), (-F.col("top.cap") / F.col("total_cap")).alias("top_share"))
