"""Top movers: assets ranked by their latest daily return.

Each asset uses its own latest daily row, so stocks stay visible while markets are
shut; an asset whose latest return is NULL or NaN drops out and no earlier day replaces
it. Scope 'all' ranks coins and stocks together and adds a direction-signed return.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_TOP_N, MOVER_SCOPES
from marketlens.functions import is_real, signed_return
from marketlens.operators.keyed import broadcast_if_small, first_per_key, top_per_key

MOVER_COLUMNS = ["asset_type", "symbol", "name", "return_1d", "volume_usd"]
RANKINGS = ("abs", "gainers", "losers")


def _with_assets(daily: DataFrame, dim: DataFrame) -> DataFrame:
    names = broadcast_if_small(dim.select("asset_id", "asset_type", "symbol", "name"))
    return daily.join(names, "asset_id")


def latest_daily(daily: DataFrame) -> DataFrame:
    """Each asset's daily row with the latest price_date."""
    return first_per_key(daily, ["asset_id"], [F.col("price_date").desc()])


def _ranking(by: str):
    r = F.col("return_1d")
    if by == "abs":
        return None, [F.abs(r).desc(), F.col("asset_type").asc(), F.col("symbol").asc()]
    if by == "gainers":
        return r > F.lit(0.0), [r.desc(), F.col("asset_type").asc(), F.col("symbol").asc()]
    if by == "losers":
        return r < F.lit(0.0), [r.asc(), F.col("asset_type").asc(), F.col("symbol").asc()]
    raise ValueError(f"by must be one of {RANKINGS}, not {by!r}")


def top_movers(
    daily: DataFrame, dim: DataFrame, scope: str = "all", n: int = DEFAULT_TOP_N, by: str = "abs"
) -> DataFrame:
    """The n largest latest daily moves in scope 'crypto', 'stock' or 'all'.

    by='abs' ranks by the size of the move (gainers and losers alike); 'gainers' keeps
    positive returns, largest first; 'losers' keeps negative ones, most negative first.
    Scope 'all' with by='abs' adds `signed_return`.
    """
    if scope not in MOVER_SCOPES:
        raise ValueError(f"scope must be one of {MOVER_SCOPES}, not {scope!r}")
    keep, order = _ranking(by)
    rows = _with_assets(daily, dim)
    if scope != "all":
        rows = rows.filter(F.col("asset_type") == scope)
    latest = latest_daily(rows).filter(is_real("return_1d"))
    if keep is not None:
        latest = latest.filter(keep)
    top = latest.orderBy(*order).limit(n).select(*MOVER_COLUMNS)
    if scope == "all" and by == "abs":
        top = top.withColumn("signed_return", signed_return("asset_type", "return_1d"))
    return top


def daily_top_movers(daily: DataFrame, dim: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest moves of every UTC day, both types together, numbered by `position`."""
    rows = _with_assets(daily.filter(is_real("return_1d")), dim)
    _, order = _ranking("abs")
    return top_per_key(rows, ["price_date"], order, n, "position").select(
        "price_date", F.col("position").cast("int"), *MOVER_COLUMNS
    )


def top_movers_history(daily: DataFrame, dim: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The daily top movers, ordered by day and position."""
    return daily_top_movers(daily, dim, n).orderBy("price_date", "position")


def mover_persistence(daily: DataFrame, dim: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Every run of consecutive UTC calendar days an asset spent among the daily top n movers.

    One row per run: first and last day, its length in days and the best position reached.
    A run is found by subtracting the asset's day number from the date, which is constant
    within a run. The window is partitioned by asset and holds at most one row per day.
    """
    tops = daily_top_movers(daily, dim, n)
    w = Window.partitionBy("asset_type", "symbol").orderBy("price_date")
    runs = tops.withColumn("_run", F.date_sub("price_date", F.row_number().over(w)))
    return runs.groupBy("asset_type", "symbol", "_run").agg(
        F.min("price_date").alias("first_day"),
        F.max("price_date").alias("last_day"),
        F.count(F.lit(1)).cast("long").alias("days"),
        F.min("position").alias("best_position"),
    ).drop("_run")


def asset_volatility(daily: DataFrame, dim: DataFrame, date_from: date, date_to: date) -> DataFrame:
    """Per asset: days with a real return in [date_from, date_to], their mean and sample deviation.

    The deviation uses divisor days - 1 and is NULL below two days. Returns are daily
    fractions, not annualised.
    """
    rows = daily.filter(
        F.col("price_date").between(F.lit(date_from), F.lit(date_to)) & is_real("return_1d")
    )
    stats = rows.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("return_1d").alias("mean_return"),
        F.stddev_samp("return_1d").alias("volatility"),
    )
    return _with_assets(stats, dim).select(
        "asset_type", "symbol", F.col("days").cast("long"), "mean_return",
        F.when(F.col("days") >= 2, F.col("volatility")).alias("volatility"),
    )


def rolling_volatility(daily: DataFrame, dim: DataFrame, days: int = 30) -> DataFrame:
    """Per asset and day with a real return: the sample deviation of the real daily returns
    in the `days` calendar days ending that day (NULL below two), and how many there were.

    The window runs over one asset's daily rows, at most one per calendar day, so a
    partition stays small however many intraday facts the asset has.
    """
    rows = daily.filter(is_real("return_1d")).withColumn("_day", F.unix_date("price_date"))
    w = Window.partitionBy("asset_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    stats = rows.select(
        "asset_id", "price_date",
        F.count(F.lit(1)).over(w).cast("long").alias("days"),
        F.stddev_samp("return_1d").over(w).alias("volatility"),
    )
    return _with_assets(stats, dim).select(
        "asset_type", "symbol", "price_date", "days",
        F.when(F.col("days") >= 2, F.col("volatility")).alias("volatility"),
    )
