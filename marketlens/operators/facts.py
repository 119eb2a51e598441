"""Intraday price facts: one row per (asset_id, snapshot_ts).

Coins are keyed by poll time and stocks by bar start time. A stock bar polled many
times keeps its latest-arrived revision, whatever its age. The stored rows carry the
ordering keys of the stage row that produced them (feed, ingestion time, coin rank and
id), so that merges across loads can apply the same choice as a single load.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import as_utc, coin_volume, pct_to_fraction, utc_date
from marketlens.operators.keyed import broadcast_if_small, first_per_key

KEY = ["asset_id", "snapshot_ts"]
MEASURES = ["close_price", "volume", "volume_usd", "return_24h"]
PUBLIC = KEY + MEASURES
PRIVATE = ["_feed", "_ingestion_time", "_rank", "_coin_id"]
PARTITIONS = ["snapshot_date", "asset_bucket"]
STORED = PUBLIC + PRIVATE + PARTITIONS

# Among coin rows sharing a key: best rank, smallest id, then the largest measures.
def crypto_row_order() -> list:
    return [
        F.col("rank").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("price_usd").desc_nulls_last(),
        F.col("volume_24h_usd").desc_nulls_last(),
        F.col("percent_change_24h").desc_nulls_last(),
    ]
# Among revisions of one stock bar: latest arrival, then the largest measures.
def stock_row_order() -> list:
    return [
        F.col("ingestion_time").desc_nulls_last(),
        F.col("close_price").desc_nulls_last(),
        F.col("volume").desc_nulls_last(),
        F.col("volume_usd").desc_nulls_last(),
        F.col("return_24h").desc_nulls_last(),
    ]
# The same choice expressed on stored facts, for merges across loads.
def stored_order() -> list:
    return [
        F.col("_ingestion_time").desc_nulls_last(),
        F.col("_rank").asc_nulls_last(),
        F.col("_coin_id").asc_nulls_last(),
        F.col("close_price").desc_nulls_last(),
        F.when(F.col("_feed") == "stock", F.col("volume")).desc_nulls_last(),
        F.col("volume_usd").desc_nulls_last(),
        F.col("return_24h").desc_nulls_last(),
    ]


def fresh(stage: DataFrame, as_of: datetime, lookback: timedelta | None) -> DataFrame:
    """Stage rows with ingestion_time > as_of - lookback; no upper bound. None keeps all rows."""
    if lookback is None:
        return stage
    return stage.filter(F.col("ingestion_time") > F.lit(as_utc(as_of) - lookback))


def _ids(dim: DataFrame, asset_type: str) -> DataFrame:
    return broadcast_if_small(
        dim.filter(F.col("asset_type") == asset_type).select("asset_id", "symbol")
    )


def crypto_fact_rows(
    stage: DataFrame, dim: DataFrame, as_of: datetime, lookback: timedelta | None, revisions: bool = False
) -> DataFrame:
    """Fresh coin tickers as facts: price as close, coins traded as volume, percent as fraction.

    With `revisions`, all rows of a key are kept, for a caller that applies `newest_facts` itself.
    """
    rows = fresh(stage, as_of, lookback).join(_ids(dim, "crypto"), "symbol")
    if not revisions:
        rows = first_per_key(rows, ["asset_id", "ingestion_time"], crypto_row_order())
    return rows.select(
        F.col("asset_id").cast("long"),
        F.col("ingestion_time").alias("snapshot_ts"),
        F.col("price_usd").alias("close_price"),
        coin_volume("volume_24h_usd", "price_usd").alias("volume"),
        F.col("volume_24h_usd").alias("volume_usd"),
        pct_to_fraction("percent_change_24h").alias("return_24h"),
        F.lit("crypto").alias("_feed"),
        F.col("ingestion_time").alias("_ingestion_time"),
        F.col("rank").alias("_rank"),
        F.col("id").alias("_coin_id"),
    )


def stock_fact_rows(
    stage: DataFrame, dim: DataFrame, as_of: datetime, lookback: timedelta | None, revisions: bool = False
) -> DataFrame:
    """Fresh stock bars as facts, keeping the latest-arrived revision of each bar, or all with `revisions`."""
    rows = fresh(stage, as_of, lookback).join(_ids(dim, "stock"), "symbol")
    if not revisions:
        rows = first_per_key(rows, ["asset_id", "datetime"], stock_row_order())
    return rows.select(
        F.col("asset_id").cast("long"),
        F.col("datetime").alias("snapshot_ts"),
        "close_price",
        F.col("volume").cast("double").alias("volume"),
        "volume_usd",
        "return_24h",
        F.lit("stock").alias("_feed"),
        F.col("ingestion_time").alias("_ingestion_time"),
        F.lit(None).cast("int").alias("_rank"),
        F.lit(None).cast("string").alias("_coin_id"),
    )


def asset_bucket(asset_id, buckets: int):
    """The storage bucket of an asset: a stable hash of its id modulo `buckets`."""
    return F.pmod(F.xxhash64(F.col(asset_id) if isinstance(asset_id, str) else asset_id), F.lit(buckets)).cast("int")


def with_partitions(facts: DataFrame, buckets: int) -> DataFrame:
    """Adds the storage partition columns: the UTC date and the asset bucket."""
    return facts.withColumns({"snapshot_date": utc_date("snapshot_ts"),
                              "asset_bucket": asset_bucket("asset_id", buckets)})


def newest_facts(rows: DataFrame) -> DataFrame:
    """One fact per (asset_id, snapshot_ts) of rows in stored form: the one that a single load of all their stage rows keeps.

    The partition columns follow from the key. Naming them lets rows that are dealt out by partition stay where they are.
    """
    return first_per_key(rows, [*PARTITIONS, *KEY], stored_order())


def merge_facts(existing: DataFrame, incoming: DataFrame, keep: str = "incoming") -> DataFrame:
    """Merges incoming facts into existing ones on (asset_id, snapshot_ts).

    keep='incoming' replaces all four measures of an existing fact, even with NULL.
    keep='newest' keeps the fact from the newer stage row, so merges commute.
    Both inputs are in stored form; the caller restricts `existing` to the touched dates.
    """
    cols = STORED
    inc = incoming.select(*cols)
    old = existing.select(*cols)
    if keep == "incoming":
        return old.join(inc.select(*KEY), KEY, "left_anti").unionByName(inc)
    if keep == "newest":
        return first_per_key(old.unionByName(inc), KEY, stored_order())
    raise ValueError(f"keep must be 'incoming' or 'newest', not {keep!r}")


def public(facts: DataFrame) -> DataFrame:
    """The fact table's public columns."""
    return facts.select(*PUBLIC)
