"""Runnable jobs: each takes a SparkSession and the folder of landed tables, returns a DataFrame.

The landed tables are `<folder>/<name>.parquet`: crypto_tickers, stock_ohlcv,
stock_universe_raw, stock_bars, stock_quotes, snapshot_payloads and warehouse_assets.
Jobs that need the warehouse build it once per session and folder: the two feeds are
validated and appended to the stage, the dimension starts from warehouse_assets, and a
backfill load fills the facts. Later jobs in the same session read those tables.
"""

from __future__ import annotations

import threading
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import storage
from marketlens.config import (
    DEFAULT_AS_OF,
    DEFAULT_LOAD_TIME,
    DEFAULT_LOOKBACK,
    DEFAULT_TOP_N,
    SPAN_START,
)
from marketlens.operators import alerts, backtest, catalog, coin_index, correlations, forecast, history, indicators, ingest, latest, movers
from marketlens.operators import panels, peers, performance, quality, restatements, series, snapshots, ticks, universe, valuation
from marketlens.operators import facts as fact_ops
from marketlens.plans.archive import StageArchive, archive_profile
from marketlens.plans.refresh import refresh_snapshots, served_movers
from marketlens.plans.warehouse import Warehouse
from marketlens.sources import records
from marketlens.sources.tables import read_input

_BUILT: dict[tuple, Warehouse] = {}
_LOCK = threading.RLock()


def _memo(spark: SparkSession, folder: str, label: str, build) -> Warehouse:
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), label)
    with _LOCK:
        if key not in _BUILT:
            _BUILT[key] = build()
        return _BUILT[key]


def staged_warehouse(spark: SparkSession, folder: str,
                     load_time: datetime = DEFAULT_LOAD_TIME) -> Warehouse:
    """A warehouse whose stage holds both validated feeds and whose dimension is warehouse_assets."""
    def build() -> Warehouse:
        wh = Warehouse(spark, storage.new_root(spark, "warehouse"))
        wh.append_stage("crypto", read_input(spark, folder, "crypto_tickers"), load_time, "initial")
        wh.append_stage("stock", read_input(spark, folder, "stock_ohlcv"), load_time, "initial")
        wh.seed_dim(read_input(spark, folder, "warehouse_assets"))
        return wh
    return _memo(spark, folder, f"staged-{load_time.isoformat()}", build)


def loaded_warehouse(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> Warehouse:
    """The staged warehouse after a backfill intraday load of every stage row."""
    def build() -> Warehouse:
        wh = staged_warehouse(spark, folder)
        wh.load_intraday(as_of, None)
        wh.register_views()
        return wh
    return _memo(spark, folder, f"loaded-{as_of.isoformat()}", build)


# Stage -------------------------------------------------------------------------------------
def stage_crypto_append(spark: SparkSession, folder: str,
                        load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Valid coin tickers appended to the crypto stage (NULL id or symbol quarantined)."""
    return staged_warehouse(spark, folder, load_time).stage("crypto")


def stage_stock_append(spark: SparkSession, folder: str,
                       load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Valid stock bars appended to the stock stage (NULL symbol or bar time quarantined)."""
    return staged_warehouse(spark, folder, load_time).stage("stock")


def stage_freshness(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                    lookback: timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Per feed: newest poll, rows a ten-minute load picks up, future-stamped rows, total rows."""
    wh = staged_warehouse(spark, folder)
    return quality.stage_freshness({"crypto": wh.stage("crypto"), "stock": wh.stage("stock")},
                                   as_of, lookback)


def stage_archive(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Both stages archived by arrival date: rows staged, rows archived and facts loaded from the archive, per date."""
    staged = staged_warehouse(spark, folder)
    stages = {feed: staged.stage(feed) for feed in ("crypto", "stock")}
    archive = StageArchive(spark, storage.new_root(spark, "stage-archive"))
    for feed, stage in stages.items():
        archive.add(feed, stage)
    wh = Warehouse(spark, storage.new_root(spark, "archive-load"))
    wh.seed_dim(read_input(spark, folder, "warehouse_assets"))
    wh.load_rows(archive.rows("crypto"), archive.rows("stock"), as_of)
    return archive_profile(stages, archive, wh.facts_stored())


def stage_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows in every landing table."""
    names = ["crypto_tickers", "stock_ohlcv", "stock_universe_raw", "stock_bars", "stock_quotes",
             "snapshot_payloads"]
    return quality.duplicate_profile({n: read_input(spark, folder, n) for n in names})


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each NOT NULL, unique and check rule of the landing tables and assets."""
    return quality.constraint_violations(
        read_input(spark, folder, "stock_universe_raw"), read_input(spark, folder, "crypto_tickers"),
        read_input(spark, folder, "stock_ohlcv"), read_input(spark, folder, "warehouse_assets"))


def bar_revision_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stock bar was re-polled or revised, and the close the load keeps."""
    return quality.bar_revision_stats(staged_warehouse(spark, folder).stage("stock"))


def late_bars(spark: SparkSession, folder: str, lag: timedelta = timedelta(days=4)) -> DataFrame:
    """Stock bars that arrived more than `lag` after their bar time, per arrival day."""
    return quality.late_bars(staged_warehouse(spark, folder).stage("stock"), lag)


def coin_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Coin symbols carried by several coin ids, and polls where they collide."""
    return quality.coin_id_collisions(staged_warehouse(spark, folder).stage("crypto"))


def latest_crypto(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest coin poll batch at or before as_of."""
    return latest.latest_batch(staged_warehouse(spark, folder).stage("crypto"), as_of)


def latest_stock(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest stock poll batch at or before as_of."""
    return latest.latest_batch(staged_warehouse(spark, folder).stage("stock"), as_of)


def latest_crypto_per_symbol(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest ticker of every coin symbol."""
    return latest.latest_per_symbol(staged_warehouse(spark, folder).stage("crypto"), "crypto", as_of)


def latest_stock_per_symbol(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest bar of every stock symbol (an old bar that arrived last included)."""
    return latest.latest_per_symbol(staged_warehouse(spark, folder).stage("stock"), "stock", as_of)


# Dimension and facts -----------------------------------------------------------------------
def asset_dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Every asset of either stage upserted into warehouse_assets, keeping existing ids."""
    return loaded_warehouse(spark, folder).dim()


def crypto_fact_rows(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                     lookback: timedelta | None = None) -> DataFrame:
    """Coin stage rows as intraday facts; lookback None takes every stage row."""
    wh = staged_warehouse(spark, folder)
    dim = loaded_warehouse(spark, folder).dim()
    return fact_ops.public(fact_ops.crypto_fact_rows(wh.stage("crypto"), dim, as_of, lookback))


def stock_fact_rows(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                    lookback: timedelta | None = None) -> DataFrame:
    """Stock stage rows as intraday facts, latest-arrived revision per bar."""
    wh = staged_warehouse(spark, folder)
    dim = loaded_warehouse(spark, folder).dim()
    return fact_ops.public(fact_ops.stock_fact_rows(wh.stage("stock"), dim, as_of, lookback))


def intraday_load(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                  lookback: timedelta | None = None) -> DataFrame:
    """The fact table after one load of both feeds into an empty warehouse.

    With `lookback`, only rows ingested after as_of - lookback are loaded; None loads all.
    """
    if lookback is None:
        return fact_ops.public(loaded_warehouse(spark, folder).facts())
    wh = Warehouse(spark, storage.new_root(spark, "load"), stage_from=staged_warehouse(spark, folder))
    wh.seed_dim(read_input(spark, folder, "warehouse_assets"))
    wh.load_intraday(as_of, lookback)
    return fact_ops.public(wh.facts())


def _by_natural_key(dim: DataFrame, facts: DataFrame) -> DataFrame:
    return facts.join(dim.select("asset_id", "asset_type", "symbol"), "asset_id").select(
        "asset_type", "symbol", "snapshot_ts", *fact_ops.MEASURES)


def intraday_load_incremental(spark: SparkSession, folder: str,
                              step: timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """The fact table left by a ten-minute load run every ten minutes across the span."""
    base = staged_warehouse(spark, folder)
    wh = Warehouse(spark, storage.new_root(spark, "replay"), stage_from=base)
    wh.seed_dim(read_input(spark, folder, "warehouse_assets"))
    wh.replay_loads(SPAN_START, DEFAULT_LOAD_TIME, step)
    return _by_natural_key(wh.dim(), wh.facts())


def daily_price_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's last snapshot of every UTC day, through the registered SQL view."""
    loaded_warehouse(spark, folder).register_views()
    return spark.table("daily_price_fact")


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Key, check and foreign-key counts of the loaded dimension and facts."""
    wh = loaded_warehouse(spark, folder)
    return quality.warehouse_integrity(wh.dim(), wh.facts())


def asset_last_seen(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per asset: last snapshot, number of facts, and whether it has data in the last 7 days."""
    wh = loaded_warehouse(spark, folder)
    return quality.asset_last_seen(wh.dim(), wh.facts(), as_of)


def asset_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Assets whose stage rows carry several names, with the name the dimension keeps."""
    wh = staged_warehouse(spark, folder)
    return quality.asset_name_conflicts(wh.stage("crypto"), wh.stage("stock"),
                                        loaded_warehouse(spark, folder).dim())


def asset_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol and name that an asset has had, with the time for which it was valid."""
    wh = staged_warehouse(spark, folder)
    return history.asset_name_history(wh.stage("crypto"), wh.stage("stock"))


def sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How each stock sector moved every day, with its rising and falling stocks."""
    wh = loaded_warehouse(spark, folder)
    return history.sector_performance(wh.daily_stored(), wh.dim(), read_input(spark, folder, "stock_universe_raw"))


def shared_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols naming both a coin and a stock."""
    return catalog.shared_symbols(loaded_warehouse(spark, folder).dim())


# Catalogue ---------------------------------------------------------------------------------
def assets_crypto(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's coins, by symbol."""
    return catalog.assets_by_type(loaded_warehouse(spark, folder).dim(), "crypto")


def assets_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's stocks, by symbol."""
    return catalog.assets_by_type(loaded_warehouse(spark, folder).dim(), "stock")


def assets_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalogue, by type and symbol."""
    return catalog.all_assets(loaded_warehouse(spark, folder).dim())


# Series ------------------------------------------------------------------------------------
def busiest_stock(dim: DataFrame, facts: DataFrame) -> str | None:
    """The stock symbol with the most facts (ties by symbol): one row read back."""
    stocks = dim.filter(F.col("asset_type") == "stock").select("asset_id", "symbol")
    counts = facts.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n")).join(stocks, "asset_id")
    row = counts.orderBy(F.desc("n"), "symbol").select("symbol").first()
    return None if row is None else row[0]


def price_series(spark: SparkSession, folder: str, asset_type: str = "stock",
                 symbol: str | None = None, date_from: datetime | None = None,
                 date_to: datetime | None = None) -> DataFrame:
    """One asset's prices over the last seven days (default: the busiest stock)."""
    wh = loaded_warehouse(spark, folder)
    dim, facts = wh.dim(), wh.facts()
    if symbol is None:
        symbol = busiest_stock(dim, facts) or ""
    return series.price_series(dim, facts, asset_type, symbol, date_from, date_to, last_seen=wh.last_seen())


def price_series_fallback(spark: SparkSession, folder: str, date_from: datetime | None = None,
                          date_to: datetime | None = None) -> DataFrame:
    """Stocks without data in the range (default: the last seven days), with their moved range and prices."""
    wh = loaded_warehouse(spark, folder)
    return series.price_series_fallback(wh.dim(), wh.facts(), date_from, date_to, last_seen=wh.last_seen())


def price_series_bulk(spark: SparkSession, folder: str, date_from: datetime | None = None,
                      date_to: datetime | None = None) -> DataFrame:
    """Every asset's price series (default: over the last seven days), with the stock fallback."""
    wh = loaded_warehouse(spark, folder)
    return series.price_series_bulk(wh.dim(), wh.facts(), date_from, date_to, last_seen=wh.last_seen())


def price_series_nested(spark: SparkSession, folder: str, date_from: datetime | None = None,
                        date_to: datetime | None = None) -> DataFrame:
    """Every asset's price series as one row with its ordered points."""
    return series.nest_points(price_series_bulk(spark, folder, date_from, date_to))


def catalogue_symbol_text(assets: DataFrame) -> DataFrame:
    """A one-row symbol text listing the given assets' symbols, lower-cased and padded,
    with an empty piece, as a user would type it."""
    piece = F.concat(F.lit(" "), F.lower("symbol"), F.lit(" "))
    return assets.agg(
        F.concat_ws(",", F.array_sort(F.collect_set(piece)), F.lit("")).alias("symbols"))


def indexed_comparison(spark: SparkSession, folder: str, symbols: str | None = None,
                       date_from: datetime | None = None,
                       date_to: datetime | None = None) -> DataFrame:
    """Base-100 comparison of the comma-separated `symbols` (default: those of the existing
    asset table, typed loosely)."""
    wh = loaded_warehouse(spark, folder)
    if symbols is not None:
        return series.compare_symbols(wh.dim(), wh.facts(), symbols, date_from, date_to)
    texts = catalogue_symbol_text(read_input(spark, folder, "warehouse_assets"))
    return series.indexed_comparison(wh.dim(), wh.facts(), series.wanted_symbols(texts), date_from, date_to)


def indexed_comparison_all(spark: SparkSession, folder: str, date_from: datetime | None = None,
                           date_to: datetime | None = None) -> DataFrame:
    """Base-100 comparison of every asset (default: over the last seven days)."""
    wh = loaded_warehouse(spark, folder)
    return series.indexed_comparison(wh.dim(), wh.facts(), None, date_from, date_to)


# Movers ------------------------------------------------------------------------------------
def daily_as_of(wh: Warehouse, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily closes built only from facts at or before as_of."""
    return wh.daily_as_of(as_of)


def _movers(spark, folder, scope, by="abs", n=DEFAULT_TOP_N, as_of=DEFAULT_AS_OF) -> DataFrame:
    wh = loaded_warehouse(spark, folder)
    return movers.top_movers(daily_as_of(wh, as_of), wh.dim(), scope, n, by)


def top_movers_crypto(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                      n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n coins with the largest latest daily moves."""
    return _movers(spark, folder, "crypto", n=n, as_of=as_of)


def top_movers_stock(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                     n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n stocks with the largest latest daily moves."""
    return _movers(spark, folder, "stock", n=n, as_of=as_of)


def top_movers_all(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                   n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest latest daily moves of both types, with the signed return."""
    return _movers(spark, folder, "all", n=n, as_of=as_of)


def top_movers_gainers(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                       n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest positive latest daily returns."""
    return _movers(spark, folder, "all", "gainers", n=n, as_of=as_of)


def top_movers_losers(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                      n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n most negative latest daily returns."""
    return _movers(spark, folder, "all", "losers", n=n, as_of=as_of)


def top_movers_history(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The largest moves of every UTC day of the history."""
    wh = loaded_warehouse(spark, folder)
    return movers.top_movers_history(daily_as_of(wh), wh.dim(), n)


def mover_persistence(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Runs of consecutive days each asset spent among the daily top movers."""
    wh = loaded_warehouse(spark, folder)
    return movers.mover_persistence(daily_as_of(wh), wh.dim(), n)


def asset_volatility(spark: SparkSession, folder: str, date_from: date = date(2026, 11, 1),
                     date_to: date = date(2026, 11, 30)) -> DataFrame:
    """Sample deviation of each asset's daily returns over the 30 days before as_of."""
    wh = loaded_warehouse(spark, folder)
    return movers.asset_volatility(wh.daily_stored(), wh.dim(), date_from, date_to)


def rolling_volatility(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Each asset's 30-day rolling volatility of daily returns, per day up to as_of."""
    wh = loaded_warehouse(spark, folder)
    return movers.rolling_volatility(daily_as_of(wh), wh.dim(), days)


def scoped_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The three mover scopes as stored by the snapshot refresh, which runs once per warehouse.

    The dashboard panels are all served from this one computation.
    """
    wh = loaded_warehouse(spark, folder)
    with _LOCK:
        if not getattr(wh, "movers_served", False):
            refresh_snapshots(wh, DEFAULT_AS_OF, DEFAULT_TOP_N, wh.daily_as_of(DEFAULT_AS_OF))
            wh.movers_served = True
    return served_movers(wh)


def movers_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each scope's movers as a leaderboard with direction."""
    return panels.leaderboard(scoped_movers(spark, folder))


def liquidity_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return against dollar volume of the coin and stock movers."""
    return panels.liquidity_momentum(scoped_movers(spark, folder))


def volume_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each mover's share of its scope's dollar volume."""
    return panels.volume_weights(scoped_movers(spark, folder))


def type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Combined movers per asset type."""
    return panels.type_breakdown(scoped_movers(spark, folder))


def market_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Bullish combined movers per asset type."""
    return panels.market_bias(scoped_movers(spark, folder))


def market_bias_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Bullish mover counts of both types in one row."""
    return panels.market_bias_wide(market_bias(spark, folder))


def market_bias_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Bullish assets among every day's largest movers, per type."""
    wh = loaded_warehouse(spark, folder)
    return panels.market_bias_daily(movers.daily_top_movers(daily_as_of(wh), wh.dim()))


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """All nine dashboard panels from one stored computation of the three mover scopes."""
    return panels.dashboard_panels(scoped_movers(spark, folder))


def snapshot_refresh(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
                     n: int = DEFAULT_TOP_N) -> DataFrame:
    """The five served results recomputed and stored; the three movers scopes read back."""
    wh = loaded_warehouse(spark, folder)
    with _LOCK:
        out = refresh_snapshots(wh, as_of, n, wh.daily_as_of(as_of))
        # The panels show the default results and renew them after any others.
        wh.movers_served = (as_of, n) == (DEFAULT_AS_OF, DEFAULT_TOP_N)
    return out


def price_outliers(spark: SparkSession, folder: str, jump: float = ticks.DEFAULT_JUMP) -> DataFrame:
    """Facts whose close can't be a price, or jumps away from both neighbours."""
    wh = loaded_warehouse(spark, folder)
    return ticks.price_outliers(wh.facts(), wh.dim(), jump)


def asset_performance(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every asset's change over 7, 30 and 90 days, and its worst fall from a peak."""
    wh = loaded_warehouse(spark, folder)
    return performance.asset_performance(daily_as_of(wh, as_of), wh.dim())


# Analysis of daily closes ----------------------------------------------------------------------
def movers_backtest(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, n: int = DEFAULT_TOP_N) -> DataFrame:
    """What buying each day's n largest gainers until the next day would have earned, per asset type."""
    wh = loaded_warehouse(spark, folder)
    return backtest.movers_backtest(daily_as_of(wh, as_of), wh.dim(), wh.stage("crypto"), n)


def asset_peer_groups(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Groups of assets alike in return, volatility and traded volume."""
    wh = loaded_warehouse(spark, folder)
    return peers.asset_peer_groups(wh.daily_stored(), wh.dim(), k)


def asset_correlations(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, n: int = 5, min_days: int = 30) -> DataFrame:
    """The n assets that move most with each asset, and the n that move most against it."""
    wh = loaded_warehouse(spark, folder)
    return correlations.asset_correlations(daily_as_of(wh, as_of), wh.dim(), n, min_days)


def technical_indicators(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Moving average, bands, MACD and RSI of every asset and day."""
    wh = loaded_warehouse(spark, folder)
    return indicators.technical_indicators(daily_as_of(wh, as_of), wh.dim())


def move_forecast(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, test_from: date = date(2026, 11, 1)) -> DataFrame:
    """How strongly every asset is expected to move on its next day, for each day since test_from."""
    wh = loaded_warehouse(spark, folder)
    return forecast.move_forecast(daily_as_of(wh, as_of), wh.dim(), test_from)


def crypto_market_index(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The coin market as a daily index weighted by market cap."""
    return coin_index.crypto_market_index(staged_warehouse(spark, folder).stage("crypto"), as_of)


def close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closes and returns of stocks that changed after the day was over."""
    return restatements.close_restatements(staged_warehouse(spark, folder).stage("stock"))


def company_valuation(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Company value per unit of earnings, against the industry's median."""
    wh = loaded_warehouse(spark, folder)
    return valuation.company_valuation(read_input(spark, folder, "stock_universe_raw"), daily_as_of(wh, as_of), wh.dim())


# Universe and vendor downloads ---------------------------------------------------------------
def universe_load(spark: SparkSession, folder: str) -> DataFrame:
    """The company export loaded into the stock universe, one row per exact symbol."""
    wh = staged_warehouse(spark, folder)
    if not storage.exists(spark, wh.path("config", "stock_universe")):
        loaded, quarantined = universe.load_universe(read_input(spark, folder, "stock_universe_raw"))
        quarantined.write.mode("overwrite").parquet(wh.path("quarantine", "stock_universe_raw"))
        wh.write_universe(loaded)
    return wh.universe()


def universe_top_n(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest stocks by market cap."""
    return universe.top_by_marketcap(universe_load(spark, folder), n).select("symbol", "name", "rank")


def universe_coverage(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Which of the n largest universe stocks reach the warehouse with facts."""
    wh = loaded_warehouse(spark, folder)
    top = universe.top_by_marketcap(universe_load(spark, folder), n)
    return universe.universe_coverage(top, wh.dim(), wh.facts())


def quotes_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quote metrics per download and symbol."""
    return ingest.quotes_parse(read_input(spark, folder, "stock_quotes"))


def last_complete_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Each downloaded ticker's last complete bar."""
    return ingest.last_complete_bar(read_input(spark, folder, "stock_bars"))


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OHLC bars per symbol and UTC date from every complete vendor bar."""
    return ingest.daily_bars(read_input(spark, folder, "stock_bars"))


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly OHLC bars per symbol and UTC hour from every complete vendor bar."""
    return ingest.hourly_bars(read_input(spark, folder, "stock_bars"))


def stock_snapshot(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """One current record per chosen stock and download, also written as JSON lines."""
    chosen = universe.top_by_marketcap(universe_load(spark, folder), n)
    snap = ingest.stock_snapshot(chosen, read_input(spark, folder, "stock_bars"),
                                 read_input(spark, folder, "stock_quotes"))
    path = staged_warehouse(spark, folder).path("records", f"stock_snapshot-n{n}")
    records.write_records_json(snap, path)
    return snap


def stock_records_stage(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N,
                        load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The stock records landed in a stock stage after a JSON round trip."""
    stock_snapshot(spark, folder, n)
    base = staged_warehouse(spark, folder)
    recs = records.read_records_json(spark, base.path("records", f"stock_snapshot-n{n}"))
    wh = Warehouse(spark, storage.new_root(spark, "records-stage"))
    wh.append_stage("stock", records.records_to_stage(recs, load_time), load_time, "records")
    return wh.stage("stock")


# Stored documents ----------------------------------------------------------------------------
def snapshot_decode_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the stored latest-batch documents."""
    return snapshots.decode_latest(read_input(spark, folder, "snapshot_payloads"))


def snapshot_decode_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the stored top-movers documents."""
    return snapshots.decode_movers(read_input(spark, folder, "snapshot_payloads"))


def snapshot_status(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Whether each served key's current document is usable, with the error message."""
    return snapshots.snapshot_status(read_input(spark, folder, "snapshot_payloads"), as_of)


def snapshot_current_payloads(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The document each key holds at as_of, byte for byte."""
    return snapshots.current_payloads(read_input(spark, folder, "snapshot_payloads"), as_of)




# Streams -----------------------------------------------------------------------------------
def _feed_path(folder: str, feed: str) -> str:
    table = {"crypto": "crypto_tickers", "stock": "stock_ohlcv"}[feed]
    return f"{folder.rstrip('/')}/{table}.parquet"


def _stream_stage(spark: SparkSession, folder: str, feed: str, load_time: datetime) -> DataFrame:
    from marketlens.streaming import run_stage_stream

    wh = Warehouse(spark, storage.new_root(spark, f"stream-stage-{feed}"))
    run_stage_stream(wh, feed, _feed_path(folder, feed), wh.path("_checkpoints", "stage", feed), load_time)
    return wh.stage(feed)


def stream_stage_crypto(spark: SparkSession, folder: str,
                        load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Coin tickers appended to the crypto stage from a file stream, invalid rows quarantined."""
    return _stream_stage(spark, folder, "crypto", load_time)


def stream_stage_stock(spark: SparkSession, folder: str,
                       load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Stock bars appended to the stock stage from a file stream, invalid rows quarantined."""
    return _stream_stage(spark, folder, "stock", load_time)


def streaming_warehouse(spark: SparkSession, folder: str):
    """A warehouse loaded by the streaming load from both feed files, seeded with warehouse_assets.

    After every micro-batch the stream also keeps the daily table, each feed's latest poll
    batch and the five served results current.
    """
    from marketlens.streaming import run_streaming_load

    options = {"keep_daily": True, "track_latest": True, "refresh": True, "alert_from": alerts.DEFAULT_THRESHOLD}

    def build():
        wh = Warehouse(spark, storage.new_root(spark, "stream-load"))
        wh.seed_dim(read_input(spark, folder, "warehouse_assets"))
        handler = run_streaming_load(wh, _feed_path(folder, "crypto"), _feed_path(folder, "stock"),
                                     wh.path("_checkpoints", "load"), **options)
        wh.stream_handler = handler
        return wh
    return _memo(spark, folder, "stream", build)


def intraday_load_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, by natural key, kept by the streaming load."""
    wh = streaming_warehouse(spark, folder)
    return _by_natural_key(wh.dim(), wh.facts())


def stream_daily_price_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The daily closes kept current by the streaming load, by natural key."""
    wh = streaming_warehouse(spark, folder)
    names = wh.dim().select("asset_id", "asset_type", "symbol")
    return wh.daily_stored().join(names, "asset_id").select(
        "asset_type", "symbol", "price_date", "close_price", "volume", "volume_usd", "return_1d")


def stream_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The served top movers as left by refreshing after every micro-batch of the streaming load."""
    wh = streaming_warehouse(spark, folder)
    return served_movers(wh)


def stream_move_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of daily moves of five percent or more, as kept by the streaming load."""
    wh = streaming_warehouse(spark, folder)
    return wh.alerts().join(wh.dim().select("asset_id", "asset_type", "symbol"), "asset_id").select(
        "asset_type", "symbol", "started_at", "last_at", "snapshots", "peak_return", "is_open")


def stream_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's latest poll batch as kept by the streaming load."""
    wh = streaming_warehouse(spark, folder)
    handler = wh.stream_handler
    crypto = handler.latest_version("crypto").select(
        F.lit("crypto").alias("feed"), "symbol", "name", "ingestion_time", F.col("price_usd").alias("price"))
    stock = handler.latest_version("stock").select(
        F.lit("stock").alias("feed"), "symbol", "name", "ingestion_time", F.col("close_price").alias("price"))
    return crypto.unionByName(stock)
