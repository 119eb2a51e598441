"""The asset catalogue: the dimension's assets, per type or all, in binary symbol order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import ASSET_TYPES


def check_asset_type(asset_type: str) -> str:
    if asset_type not in ASSET_TYPES:
        raise ValueError(f"asset_type must be one of {ASSET_TYPES}, not {asset_type!r}")
    return asset_type


def assets_by_type(dim: DataFrame, asset_type: str) -> DataFrame:
    """One type's assets as (asset_type, symbol, name), sorted by symbol."""
    check_asset_type(asset_type)
    return (
        dim.filter(F.col("asset_type") == asset_type)
        .select("asset_type", "symbol", "name")
        .orderBy("symbol")
    )


def all_assets(dim: DataFrame) -> DataFrame:
    """Every asset as (asset_type, symbol, name), sorted by type and then symbol."""
    return dim.select("asset_type", "symbol", "name").orderBy("asset_type", "symbol")


def shared_symbols(dim: DataFrame) -> DataFrame:
    """Symbols that name both a coin and a stock, with both ids and names."""
    crypto = dim.filter(F.col("asset_type") == "crypto").select(
        "symbol", F.col("asset_id").alias("crypto_id"), F.col("name").alias("crypto_name")
    )
    stock = dim.filter(F.col("asset_type") == "stock").select(
        "symbol", F.col("asset_id").alias("stock_id"), F.col("name").alias("stock_name")
    )
    return crypto.join(stock, "symbol").select(
        "symbol",
        F.col("crypto_id").cast("long"),
        F.col("stock_id").cast("long"),
        "crypto_name",
        "stock_name",
    )
