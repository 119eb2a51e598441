"""Validation of polled feed rows before they are appended to the stage tables.

The stage tables have no key: every valid row lands as often as it arrives. A row that
breaks a NOT NULL rule of its stage goes to a quarantine output with its original values.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import as_utc
from marketlens.config import DEFAULT_LOAD_TIME
from marketlens.schemas import CRYPTO_TICKERS, STOCK_OHLCV

# NOT NULL columns of each stage table.
REQUIRED_COLUMNS = {
    "crypto": ("id", "symbol"),
    "stock": ("symbol", "datetime"),
}
STAGE_SCHEMAS = {"crypto": CRYPTO_TICKERS, "stock": STOCK_OHLCV}
FEED_TABLES = {"crypto": "crypto_tickers", "stock": "stock_ohlcv"}


def _valid(feed: str) -> Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS[feed]:
        cond = cond & F.col(c).isNotNull()
    return cond


def stage_rows(raw: DataFrame, feed: str, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Valid rows of a feed in stage form: a missing ingestion time becomes `load_time`.

    Every other column is copied unchanged.
    """
    cols = [c.name for c in STAGE_SCHEMAS[feed].fields]
    return raw.filter(_valid(feed)).select(
        *[
            F.coalesce(F.col("ingestion_time"), F.lit(as_utc(load_time))).alias("ingestion_time")
            if c == "ingestion_time"
            else F.col(c)
            for c in cols
        ]
    )


def quarantine_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Rows that break a NOT NULL rule of the stage, with their original values."""
    cols = [c.name for c in STAGE_SCHEMAS[feed].fields]
    return raw.filter(~_valid(feed)).select(*cols)


def stage_crypto(raw: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Valid coin tickers in crypto stage form."""
    return stage_rows(raw, "crypto", load_time)


def stage_stock(raw: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Valid stock bars in stock stage form."""
    return stage_rows(raw, "stock", load_time)
