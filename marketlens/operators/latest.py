"""Latest stage rows: the newest poll batch of a feed, or the newest row of every symbol."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import as_utc
from marketlens.operators.keyed import first_per_key


def latest_batch(stage: DataFrame, as_of: datetime) -> DataFrame:
    """Rows whose ingestion_time equals the newest one at or before `as_of`, repeats kept."""
    eligible = stage.filter(F.col("ingestion_time") <= F.lit(as_utc(as_of)))
    newest = eligible.agg(F.max("ingestion_time").alias("_newest"))
    # A single-row aggregate: broadcasting it has a fixed size.
    return eligible.join(
        F.broadcast(newest), F.col("ingestion_time") == F.col("_newest")
    ).drop("_newest")


def latest_per_symbol(stage: DataFrame, feed: str, as_of: datetime) -> DataFrame:
    """The newest row of every symbol at or before `as_of`.

    Ties go to the best coin rank and smallest coin id, or to the newest bar for stocks,
    then to the row smallest column by column.
    """
    eligible = stage.filter(F.col("ingestion_time") <= F.lit(as_utc(as_of)))
    if feed == "crypto":
        order = [F.col("ingestion_time").desc(), F.col("rank").asc_nulls_last(),
                 F.col("id").asc_nulls_last()]
    elif feed == "stock":
        order = [F.col("ingestion_time").desc(), F.col("datetime").desc_nulls_last()]
    else:
        raise ValueError(f"feed must be 'crypto' or 'stock', not {feed!r}")
    order += [F.col(c).asc_nulls_last() for c in stage.columns]
    return first_per_key(eligible, ["symbol"], order).select(*stage.columns)
