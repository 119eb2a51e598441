"""Vendor downloads: quote text, last complete bars and the per-stock current record.

A download (`fetch_id`) asks for a list of tickers and returns bars and quote documents.
The current record of a chosen stock is its last complete bar, its universe name and its
quote's dollar volume and return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import dollar_volume, is_real, numeric_text, pct_to_fraction, to_second, utc_date
from marketlens.operators.keyed import broadcast_if_small, first_per_key

BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
QUOTE_TEXTS = ["regular_market_price", "regular_market_volume", "regular_market_change_percent"]


def quotes_parse(quotes: DataFrame) -> DataFrame:
    """One typed quote per (fetch_id, symbol): latest lookup, numbers parsed leniently."""
    order = [F.col("fetched_at").desc()] + [F.col(c).asc_nulls_last() for c in QUOTE_TEXTS]
    best = first_per_key(quotes, ["fetch_id", "symbol"], order)
    price = numeric_text("regular_market_price")
    volume = numeric_text("regular_market_volume")
    return best.select(
        "fetch_id",
        "symbol",
        "fetched_at",
        price.alias("price"),
        volume.alias("volume"),
        dollar_volume(price, volume).alias("volume_usd"),
        pct_to_fraction(numeric_text("regular_market_change_percent")).alias("return_24h"),
    )


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars whose six fields are all present and not NaN."""
    cond = F.lit(True)
    for c in BAR_FIELDS:
        cond = cond & is_real(c)
    return bars.filter(cond)


def last_complete_bar(bars: DataFrame) -> DataFrame:
    """Each (fetch_id, symbol)'s complete bar with the latest start, time cut to the second."""
    order = [F.col("datetime").desc(), F.col("close").desc(), F.col("volume").desc()]
    best = first_per_key(complete_bars(bars), ["fetch_id", "symbol"], order)
    return best.select(
        "fetch_id", "symbol", to_second("datetime").alias("datetime"),
        "open", "high", "low", "close", F.col("volume").cast("long").alias("volume"),
    )


def stock_snapshot(chosen: DataFrame, bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """One record per download and chosen stock that has a complete bar.

    `chosen` holds (symbol, name); stocks without a complete bar are dropped and not
    replaced. Quote metrics are NULL when the lookup failed.
    """
    picked = broadcast_if_small(chosen.select("symbol", "name"))
    last = last_complete_bar(bars.join(picked.select("symbol"), "symbol", "left_semi"))
    quote = quotes_parse(quotes).select("fetch_id", "symbol", "volume_usd", "return_24h")
    return (
        last.join(picked, "symbol")
        .join(quote, ["fetch_id", "symbol"], "left")
        .select("fetch_id", "symbol", "name", "datetime", "open", "high", "low", "close", "volume",
                "volume_usd", "return_24h")
    )


def _rolled_up(bars: DataFrame, period: str, start: Column) -> DataFrame:
    """OHLC bars per symbol and `period` from the complete 5-minute vendor bars.

    A bar downloaded several times counts once, in its latest download (then the larger close and
    volume); bar starts within one second are the same bar. Open of the first bar, highest high, lowest
    low, close of the last bar, summed share volume and the number of bars. Every figure is an
    aggregate with map-side combining, so a heavily traded symbol never lands in one task.
    """
    order = [F.col("fetched_at").desc(), F.col("close").desc(), F.col("volume").desc()]
    started = complete_bars(bars).withColumn("datetime", to_second("datetime"))
    return (
        first_per_key(started, ["symbol", "datetime"], order)
        .withColumn(period, start)
        .groupBy("symbol", period)
        .agg(
            F.min_by("open", "datetime").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "datetime").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).cast("long").alias("bars"),
        )
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """Daily OHLC bars per symbol and UTC date."""
    return _rolled_up(bars, "price_date", utc_date("datetime"))


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Hourly OHLC bars per symbol and UTC hour."""
    return _rolled_up(bars, "hour", F.timestamp_seconds(F.floor(F.unix_seconds("datetime") / 3600) * 3600))
