"""The names that assets have had, and how whole sectors moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import is_real
from marketlens.operators.keyed import first_per_key

UNKNOWN_SECTOR = "Unknown"


def asset_name_history(stage_crypto: DataFrame, stage_stock: DataFrame) -> DataFrame:
    """Every version of an asset's symbol and name, and from when to when it was valid.

    An asset is a coin id or a stock symbol. Names count without white space around them, and rows without one don't
    count. Of several rows of one poll, the one with the smallest name and then symbol does. A version ends where
    the next begins; the last one has no end. A name that returns is a new version.
    """
    name = F.regexp_replace("name", r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("name")
    coins = stage_crypto.select(F.lit("crypto").alias("asset_type"), F.col("id").alias("source_id"), "ingestion_time", "symbol", name)
    stocks = stage_stock.select(F.lit("stock").alias("asset_type"), F.col("symbol").alias("source_id"), "ingestion_time", "symbol", name)
    asset = ["asset_type", "source_id"]
    # The smallest pair of a poll is an aggregate, combined before rows are shuffled.
    said = F.struct("name", "symbol")
    polls = coins.unionByName(stocks).filter(F.col("name") != "").groupBy(*asset, "ingestion_time").agg(F.min(said).alias("said"))
    # Polls of one day are compared apart from other days, whose last and first names link them.
    polls = polls.withColumn("_day", F.floor(F.unix_seconds("ingestion_time") / 86400))
    in_day = Window.partitionBy(*asset, "_day").orderBy("ingestion_time")
    last = polls.groupBy(*asset, "_day").agg(F.max_by("said", "ingestion_time").alias("_last"))
    before = last.select(*asset, "_day", F.lag("_last").over(Window.partitionBy(*asset).orderBy("_day")).alias("_before"))
    changes = (
        polls.withColumn("_previous", F.lag("said").over(in_day))
        .filter(F.col("_previous").isNull() | (F.col("_previous") != F.col("said")))
        .join(before, [*asset, "_day"])
        .filter(F.col("_previous").isNotNull() | F.col("_before").isNull() | (F.col("_before") != F.col("said")))
    )
    in_time = Window.partitionBy(*asset).orderBy("ingestion_time")
    return changes.select(
        *asset, F.row_number().over(in_time).alias("version"), "said.symbol", "said.name",
        F.col("ingestion_time").alias("valid_from"), F.lead("ingestion_time").over(in_time).alias("valid_to"))


def sector_performance(daily: DataFrame, dim: DataFrame, companies: DataFrame) -> DataFrame:
    """Per date and sector: stocks with a return, how many rose and fell, and their plain and cap-weighted mean return.

    A stock belongs to the company row of its exact symbol (of several, the one with the largest market cap, then the
    smallest name and sector). Stocks without such a row or without a sector are `Unknown`. Only
    companies with a market cap above 0 have a weight.
    """
    order = [F.col("marketcap").desc_nulls_last(), F.col("shortname").asc_nulls_last(), F.col("sector").asc_nulls_last()]
    listed = first_per_key(companies.filter(F.col("symbol").isNotNull()), ["symbol"], order).select("symbol", "sector", "marketcap")
    stocks = dim.filter(F.col("asset_type") == "stock").select("asset_id", "symbol").join(listed, "symbol", "left")
    moves = daily.filter(is_real("return_1d")).join(stocks, "asset_id")
    weight = F.when(F.col("marketcap") > 0, F.col("marketcap"))
    return moves.groupBy("price_date", F.coalesce("sector", F.lit(UNKNOWN_SECTOR)).alias("sector")).agg(
        F.count("*").alias("stocks"),
        F.count(F.when(F.col("return_1d") > 0, 1)).alias("advancers"),
        F.count(F.when(F.col("return_1d") < 0, 1)).alias("decliners"),
        F.avg("return_1d").alias("mean_return"),
        (F.sum(weight * F.col("return_1d")) / F.sum(weight)).alias("weighted_return"))
