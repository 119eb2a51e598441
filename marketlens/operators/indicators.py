"""Chart indicators of daily closes: moving average, bands, MACD and RSI."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ticks import is_price

SPAN = 20
RSI_SPAN = 14


def _recursive(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds the indicators that build on their own value of the day before to one asset's closes."""
    rows = rows.sort_values("price_date", ignore_index=True)
    close = rows["close_price"]
    macd = close.ewm(span=12, adjust=False).mean() - close.ewm(span=26, adjust=False).mean()
    change = close.diff()

    def smoothed(moves: pd.Series) -> pd.Series:
        # The plain average of the first changes, from which each later change moves it by its share.
        start = moves.iloc[1:RSI_SPAN + 1].mean()
        return pd.concat([pd.Series([start], index=[RSI_SPAN]), moves.iloc[RSI_SPAN + 1:]]).ewm(alpha=1 / RSI_SPAN, adjust=False).mean()

    rsi = pd.Series(float("nan"), index=rows.index)
    if len(rows) > RSI_SPAN:
        gain, loss = smoothed(change.clip(lower=0)), smoothed(-change.clip(upper=0))
        rsi = (100 * gain / (gain + loss)).where(gain + loss > 0, 50.0).reindex(rows.index)
    return rows.assign(macd=macd, macd_signal=macd.ewm(span=9, adjust=False).mean(), rsi_14=rsi)


def technical_indicators(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Every daily close that is a price, with the usual indicators of its asset up to that day.

    `sma_20` is the average of the last 20 closes and `band_width` twice their deviation, NULL before there are 20.
    `macd` is the difference of the 12- and 26-day exponential averages, `macd_signal` its own 9-day one. `rsi_14` is the
    smoothed share of rises in all changes in percent, NULL before there are 14 changes and 50 without any change.
    """
    prices = daily.filter(is_price("close_price")).select("asset_id", "price_date", "close_price")
    in_time = Window.partitionBy("asset_id").orderBy("price_date")
    span = in_time.rowsBetween(1 - SPAN, 0)
    full = F.row_number().over(in_time) >= SPAN
    averaged = prices.select(
        "*", F.when(full, F.avg("close_price").over(span)).alias("sma_20"), F.when(full, 2 * F.stddev_pop("close_price").over(span)).alias("band_width"))
    # Each asset has one row a day, so a group holds years, not ticks. The window's partitioning is reused.
    found = averaged.groupBy("asset_id").applyInPandas(
        _recursive, "asset_id long, price_date date, close_price double, sma_20 double, band_width double, macd double, macd_signal double, rsi_14 double")
    return found.join(dim.select("asset_id", "asset_type", "symbol"), "asset_id").select(
        "asset_type", "symbol", "price_date", "close_price", "sma_20", "band_width", "macd", "macd_signal", "rsi_14")
