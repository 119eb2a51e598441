"""Bad price ticks: prices that can't be, and isolated jumps between two ordinary prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import utc_date

DEFAULT_JUMP = 0.2


def is_price(column: str) -> Column:
    """Whether a value is a finite number above 0; NULL for NULL."""
    value = F.col(column)
    return ~F.isnan(value) & (value > 0) & (value < float("inf"))


def with_neighbours(facts: DataFrame) -> DataFrame:
    """Facts with the closes of the previous and the next fact of their asset (NULL at its ends).

    An asset's facts are ordered one UTC date at a time. The first and last close of every date, one row per
    asset and date, link the dates, so the dates of a heavily traded asset are spread over many tasks.
    """
    day = ["asset_id", "snapshot_date"]
    in_time = Window.partitionBy(*day).orderBy("snapshot_ts")
    edges = facts.groupBy(*day).agg(F.min_by("close_price", "snapshot_ts").alias("_first"), F.max_by("close_price", "snapshot_ts").alias("_last"))
    by_date = Window.partitionBy("asset_id").orderBy("snapshot_date")
    edges = edges.select(*day, F.lag("_last").over(by_date).alias("_before"), F.lead("_first").over(by_date).alias("_after"))
    return (
        facts.withColumn("previous_close", F.lag("close_price").over(in_time))
        .withColumn("next_close", F.lead("close_price").over(in_time))
        .join(edges, day)
        .withColumn("previous_close", F.coalesce("previous_close", "_before"))
        .withColumn("next_close", F.coalesce("next_close", "_after"))
        .drop("_before", "_after")
    )


def price_outliers(facts: DataFrame, dim: DataFrame, jump: float = DEFAULT_JUMP) -> DataFrame:
    """Facts whose close is not a price ('invalid') or stands out from both neighbours ('spike').

    A close that isn't a finite number above 0 is invalid; a NULL close is no tick at all. Among the valid
    ones, a spike is over `jump` above the larger neighbour, or so far below the smaller one that `jump` more
    wouldn't reach it. Neighbours are the previous and next valid closes of the asset; where one is missing, and
    where a price changes its level for good, there is no spike.
    """
    if "snapshot_date" not in facts.columns:
        facts = facts.withColumn("snapshot_date", utc_date("snapshot_ts"))
    ticks = facts.filter(F.col("close_price").isNotNull()).select("asset_id", "snapshot_ts", "close_price", "snapshot_date")
    none = F.lit(None).cast("double")
    invalid = ticks.filter(~is_price("close_price")).select(
        "asset_id", "snapshot_ts", "close_price", F.lit("invalid").alias("reason"), none.alias("previous_close"), none.alias("next_close"))
    close, before, after = F.col("close_price"), F.col("previous_close"), F.col("next_close")
    above = close > (1 + jump) * F.greatest(before, after)
    below = (1 + jump) * close < F.least(before, after)
    spikes = with_neighbours(ticks.filter(is_price("close_price"))).filter(before.isNotNull() & after.isNotNull() & (above | below)).select(
        "asset_id", "snapshot_ts", "close_price", F.lit("spike").alias("reason"), "previous_close", "next_close")
    names = dim.select("asset_id", "asset_type", "symbol")
    return invalid.unionByName(spikes).join(names, "asset_id").select(
        "asset_type", "symbol", "snapshot_ts", "close_price", "reason", "previous_close", "next_close")
