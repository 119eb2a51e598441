"""Loads from landed files: company exports into the universe, vendor downloads into the warehouse."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_AS_OF
from marketlens.operators import ingest, universe
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.bars import read_bars
from marketlens.sources.quotes import read_quotes_json
from marketlens.sources.universe_csv import read_universe_csv


def load_company_export(wh: Warehouse, path: str) -> DataFrame:
    """Upserts the company export (CSV) at `path` into the universe, and returns the universe.

    The export's name and market cap replace those of a known symbol, even with NULL; symbols that it lacks stay.
    Rows without a symbol go to quarantine. Loading the same file again changes nothing.
    """
    listed, unnamed = universe.load_universe(read_universe_csv(wh.spark, path))
    unnamed.write.mode("overwrite").parquet(wh.path("quarantine", "stock_universe_raw", f"load={_load_id([path])}"))
    wh.upsert_universe(listed)
    return wh.universe()


def load_vendor_files(wh: Warehouse, companies: str, bars: str, quotes: str, n: int | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Carries landed vendor downloads through the stock stage into the warehouse and its served results.

    `companies` is a company export (CSV), `bars` holds bar files (Parquet) and `quotes` quote documents (JSON lines).
    Every download gives one record for each of the `n` largest companies (default: all with a market cap) that
    has a complete bar. A record counts as ingested when its download's last bars were fetched. The
    dimension is written before the facts, and the served results are refreshed after them. The stage keeps one
    load per set of files, so loading the same files again changes nothing.

    Returns the loaded companies' facts: symbol, the name in the universe, snapshot_ts and the measures.
    """
    known = load_company_export(wh, companies)
    chosen = known.filter(F.col("marketcap").isNotNull()) if n is None else universe.top_by_marketcap(known, n)
    downloaded = read_bars(wh.spark, bars)
    records = ingest.stock_snapshot(chosen, downloaded, read_quotes_json(wh.spark, quotes))
    fetched = downloaded.groupBy("fetch_id").agg(F.max("fetched_at").alias("ingestion_time"))
    staged = records.join(fetched, "fetch_id").select(
        "ingestion_time", "symbol", "name", "datetime", F.col("open").alias("open_price"), F.col("high").alias("high_price"),
        F.col("low").alias("low_price"), F.col("close").alias("close_price"), "volume", "volume_usd", "return_24h")
    wh.append_stage("stock", staged, load_id=_load_id([companies, bars, quotes]))
    wh.load_intraday(as_of)

    stocks = wh.dim().filter(F.col("asset_type") == "stock").select("asset_id", "symbol")
    return wh.facts().join(stocks, "asset_id").join(known.select("symbol", "name"), "symbol").select(
        "symbol", "name", "snapshot_ts", "close_price", "volume", "volume_usd", "return_24h")


def _load_id(paths: Iterable[str]) -> str:
    """A name for the load of these files, the same whenever they are loaded."""
    return "files-" + hashlib.sha256("\n".join(paths).encode()).hexdigest()[:12]
