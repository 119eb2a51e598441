"""Which assets move together, and which move against each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import is_finite

# Assets in one tile. Two tiles of ten years of days take some 60 MB in a task.
TILE = 512
SIDES = {"with": -1, "against": 1}
BEST = "asset_type string, symbol string, side string, partner_type string, partner_symbol string, days long, correlation double"


def _pair(x: np.ndarray, y: np.ndarray) -> float:
    """The correlation of two series by its definition; NaN where one of them is constant."""
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    x, y = x - x.mean(), y - y.mean()
    return (x @ y) / np.sqrt((x @ x) * (y @ y))


def correlated(left: np.ndarray, right: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlations of every row of `left` with every row of `right`.

    Columns are days, NaN where a series has none. A correlation is NaN where the two have fewer than `min_days` days in
    common, or one of them is constant on those.
    """
    held, sums, squares, flat = [], [], [], []
    for series in (left, right):
        known = ~np.isnan(series)
        # Values near 0 keep the sums exact enough; the correlation doesn't depend on level and scale.
        centred = np.where(known, series - np.nanmedian(series, axis=1, keepdims=True), 0.0)
        largest = np.abs(centred).max(axis=1, keepdims=True)
        centred /= np.where(largest > 0, largest, 1.0)
        held.append(known.astype(float))
        sums.append(centred)
        squares.append(centred**2)
        flat.append(largest[:, 0] == 0)
    days = held[0] @ held[1].T
    with np.errstate(all="ignore"):
        sum_left, sum_right = sums[0] @ held[1].T, held[0] @ sums[1].T
        square_left, square_right = squares[0] @ held[1].T, held[0] @ squares[1].T
        spread_left, spread_right = square_left - sum_left**2 / days, square_right - sum_right**2 / days
        found = (sums[0] @ sums[1].T - sum_left * sum_right / days) / np.sqrt(spread_left * spread_right)
        # Differences of nearly equal sums, and very small ones, say little: such pairs are computed one by one.
        sure = (spread_left > 1e-6 * square_left) & (spread_right > 1e-6 * square_right) & (np.minimum(spread_left, spread_right) > 1e-100)
    usable = (days >= max(min_days, 2)) & ~flat[0][:, None] & ~flat[1][None, :]
    found[~usable] = np.nan
    for i, j in np.argwhere(usable & ~sure):
        common = (held[0][i] * held[1][j]).astype(bool)
        found[i, j] = _pair(left[i, common], right[j, common])
    return days.astype(np.int64), np.round(np.clip(found, -1, 1), 6) + 0.0


def asset_correlations(daily: DataFrame, dim: DataFrame, n: int = 5, min_days: int = 30, tile: int = TILE) -> DataFrame:
    """Every asset's n partners whose daily returns move most with its own, and the n that move most against them.

    Two assets are partners if both have a finite return on at least `min_days` common dates and neither is constant
    there. Assets are dealt into tiles, and a task compares two tiles by products of matrices and keeps each
    asset's best partners only, so no table of all pairs is ever made.
    """
    returns = daily.filter(is_finite("return_1d")).groupBy("asset_id").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("price_date").alias("day"), F.col("return_1d").alias("value")))).alias("_returns"))
    assets = returns.filter(F.size("_returns") >= min_days).join(dim.select("asset_id", "asset_type", "symbol"), "asset_id").select(
        "asset_id", "asset_type", "symbol", F.col("_returns.day").alias("days"), F.col("_returns.value").alias("returns")).checkpoint(eager=True)
    tiles = -(-assets.count() // tile) or 1
    # An asset goes to every pair of tiles that its own tile is part of.
    own, other = F.col("tile"), F.col("other")
    dealt = assets.withColumn("tile", F.pmod(F.xxhash64("asset_id"), F.lit(tiles)).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "tile", "asset_type", "symbol", "days", "returns")

    def best(pair: pd.DataFrame) -> pd.DataFrame:
        # In the order of the names, equal correlations are ranked right by a stable sort.
        pair = pair.assign(_name=[(t.encode(), s.encode()) for t, s in zip(pair["asset_type"], pair["symbol"])]).sort_values("_name", ignore_index=True)
        dates, places = np.unique(np.concatenate(pair["days"].to_list()), return_inverse=True)
        series = np.full((len(pair), len(dates)), np.nan)
        series[np.repeat(np.arange(len(pair)), pair["days"].map(len)), places] = np.concatenate(pair["returns"].to_list())
        names = pair[["asset_type", "symbol"]].to_numpy()
        low, high = (np.flatnonzero(pair["tile"] == pair[end].iloc[0]) for end in ("low", "high"))
        days, found = correlated(series[low], series[high], min_days)
        if pair["low"].iloc[0] == pair["high"].iloc[0]:
            # One value for both assets of a pair, and none for an asset with itself.
            found = np.where(np.tri(len(found), dtype=bool), found.T, found)
            np.fill_diagonal(found, np.nan)
            sides = [(low, high, days, found)]
        else:
            sides = [(low, high, days, found), (high, low, days.T, found.T)]
        rows = []
        for assets_, partners, common, values in sides:
            for side, sign in SIDES.items():
                order = np.argsort(sign * values, axis=1, kind="stable")[:, :n]  # NaN comes last
                i, j = np.repeat(np.arange(len(values)), order.shape[1]), order.ravel()
                kept = ~np.isnan(values[i, j])
                i, j = i[kept], j[kept]
                rows.append(pd.DataFrame({
                    "asset_type": names[assets_[i], 0], "symbol": names[assets_[i], 1], "side": side,
                    "partner_type": names[partners[j], 0], "partner_symbol": names[partners[j], 1], "days": common[i, j], "correlation": values[i, j]}))
        return pd.concat(rows, ignore_index=True)

    found = dealt.groupBy("low", "high").applyInPandas(best, BEST)
    nearest_first = F.when(F.col("side") == "with", -F.col("correlation")).otherwise(F.col("correlation"))
    place = F.row_number().over(Window.partitionBy("asset_type", "symbol", "side").orderBy(nearest_first, "partner_type", "partner_symbol"))
    return found.withColumn("position", place).filter(F.col("position") <= n).select(
        "asset_type", "symbol", "side", "position", "partner_type", "partner_symbol", "days", "correlation")
