"""The stock universe: one row per symbol with display name and market cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_TOP_N
from marketlens.operators.keyed import first_per_key

# When a symbol repeats, the largest market cap wins, then the smallest display name.
def listing_order() -> list:
    return [F.col("marketcap").desc_nulls_last(), F.col("name").asc_nulls_last()]


def project_universe(raw: DataFrame) -> DataFrame:
    """symbol, shortname as name, and marketcap of every export row."""
    return raw.select("symbol", F.col("shortname").alias("name"), "marketcap")


def load_universe(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(universe, quarantine): one row per exact non-NULL symbol, and the rows without one."""
    listed = project_universe(raw.filter(F.col("symbol").isNotNull()))
    universe = first_per_key(listed, ["symbol"], listing_order())
    quarantine = raw.filter(F.col("symbol").isNull())
    return universe, quarantine


def upsert_universe(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upserts on symbol: an incoming row replaces the name and market cap of a stored one."""
    cols = ["symbol", "name", "marketcap"]
    return current.select(*cols).join(incoming.select("symbol"), "symbol", "left_anti").unionByName(
        incoming.select(*cols)
    )


def top_by_marketcap(universe: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest non-NULL market caps, ties by binary symbol order, ranked from 1."""
    if n <= 0:
        return universe.limit(0).select("symbol", "name", F.lit(1).alias("rank"))
    order = [F.col("marketcap").desc(), F.col("symbol").asc()]
    top = universe.filter(F.col("marketcap").isNotNull()).orderBy(*order).limit(n)
    # At most n rows, so the global window is bounded by the parameter.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "symbol", "name", "rank", "marketcap"
    )


def universe_coverage(top: DataFrame, dim: DataFrame, facts: DataFrame) -> DataFrame:
    """For each chosen stock: its fact count and latest snapshot in the warehouse (exact symbols)."""
    stock_ids = dim.filter(F.col("asset_type") == "stock").select("asset_id", "symbol")
    chosen = top.join(stock_ids, "symbol", "left")
    per_asset = facts.join(F.broadcast(chosen.select("asset_id").filter("asset_id is not null")),
                           "asset_id", "left_semi").groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("facts"), F.max("snapshot_ts").alias("last_snapshot_ts")
    )
    return chosen.join(per_asset, "asset_id", "left").select(
        "symbol", F.col("rank").cast("int"), "marketcap",
        F.coalesce(F.col("facts"), F.lit(0)).cast("long").alias("facts"), "last_snapshot_ts",
    ).orderBy("rank")
