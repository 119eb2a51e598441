"""Daily closes: each asset's last intraday snapshot of every UTC day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import as_utc, utc_date


def daily_price_fact(facts: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per (asset_id, price_date) from that day's latest fact, even with a NULL close.

    No sums or gap filling: a day without facts has no row. The return is renamed
    `return_1d`. The date is the UTC date, whatever the session time zone.
    """
    date = F.col("snapshot_date") if "snapshot_date" in facts.columns else utc_date("snapshot_ts")
    dated = facts.withColumn("price_date", date)
    # Numbers by time need no sorting of the facts, and each task sends on one row per asset and date.
    last = dated.groupBy(F.col("asset_id").cast("long").alias("asset_id"), "price_date").agg(
        *[F.max_by(c, "snapshot_ts").alias(c) for c in ("close_price", "volume", "volume_usd")],
        F.max_by("return_24h", "snapshot_ts").alias("return_1d"),
        F.max("snapshot_ts").alias("last_snapshot_ts"),
    )
    return last if with_time else last.drop("last_snapshot_ts")


def facts_as_of(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Facts with snapshot_ts <= as_of, pruning date partitions after as_of's date."""
    as_of = as_utc(as_of)
    out = facts.filter(F.col("snapshot_ts") <= F.lit(as_of))
    if "snapshot_date" in facts.columns:
        out = out.filter(F.col("snapshot_date") <= F.lit(as_of.date()))
    return out
