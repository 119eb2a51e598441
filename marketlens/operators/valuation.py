"""Companies that look cheap or dear against their industry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.keyed import first_per_key
from marketlens.operators.ticks import is_price


def company_valuation(companies: DataFrame, daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Each company's value per unit of yearly earnings (`multiple`), and its premium over the industry's median.

    `companies` are rows of the company export; of repeated symbols the largest market cap counts, then the largest earnings
    and price. Its market cap is carried from the export's price to the stock's latest close, where both are known.
    Companies without a market cap and earnings above 0 are left out.
    """
    largest = [F.nanvl(c, F.lit(None)).desc_nulls_last() for c in ("marketcap", "ebitda", "currentprice")]
    listed = first_per_key(companies.filter("symbol is not null"), ["symbol"], [*largest, F.col("industry").asc_nulls_last()])
    closes = daily.filter(is_price("close_price")).groupBy("asset_id").agg(F.max_by("close_price", "price_date").alias("last_close"))
    closes = closes.join(dim.filter("asset_type = 'stock'").select("asset_id", "symbol"), "asset_id").select("symbol", "last_close")
    valued = listed.filter(is_price("marketcap") & is_price("ebitda")).join(closes, "symbol", "left")
    carried = F.col("marketcap") * F.col("last_close") / F.col("currentprice")
    valued = valued.select(
        "symbol", F.coalesce("industry", F.lit("Unknown")).alias("industry"), "last_close", "ebitda",
        F.when(F.col("last_close").isNotNull() & is_price("currentprice"), carried).otherwise(F.col("marketcap")).alias("value_now"))
    valued = valued.withColumn("multiple", F.col("value_now") / F.col("ebitda"))
    medians = valued.groupBy("industry").agg(F.median("multiple").alias("industry_median"))
    return valued.join(medians, "industry").select(
        "symbol", "industry", "last_close", "value_now", "multiple", "industry_median", (F.col("multiple") / F.col("industry_median") - 1).alias("premium"))
