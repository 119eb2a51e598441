"""The jobs with other arguments than their defaults."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.schemas import CRYPTO_TICKERS, STOCK_OHLCV, WAREHOUSE_ASSETS

UTC = timezone.utc
AS_OF = datetime(2026, 10, 1, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_comparison_of_given_symbols_and_dates(spark, folder):
    date_from, date_to = AS_OF - timedelta(days=20), AS_OF
    every = jobs.indexed_comparison_all(spark, folder, date_from, date_to)
    first, second = [r[0] for r in every.select("symbol").distinct().orderBy("symbol").limit(2).collect()]
    found = jobs.indexed_comparison(spark, folder, f" {first.lower()},,{second} ", date_from, date_to)
    assert rows(found) == rows(every.where(F.col("symbol").isin(first, second)))
    low, high = found.agg(F.min("snapshot_ts").cast("long"), F.max("snapshot_ts").cast("long")).first()
    assert date_from.timestamp() <= low <= high <= date_to.timestamp()


def test_series_of_given_dates(spark, folder):
    date_from, date_to = AS_OF - timedelta(days=2), AS_OF
    bulk = jobs.price_series_bulk(spark, folder, date_from, date_to)
    coins = bulk.where("asset_type = 'crypto'").agg(F.min("snapshot_ts").cast("long"), F.max("snapshot_ts").cast("long")).first()
    assert date_from.timestamp() <= coins[0] <= coins[1] <= date_to.timestamp()
    nested = jobs.price_series_nested(spark, folder, date_from, date_to)
    assert nested.count() == bulk.select("asset_type", "symbol").distinct().count()
    moved = jobs.price_series_fallback(spark, folder, date_from, date_to).select("symbol").distinct()
    assert moved.join(bulk.where("asset_type = 'stock'"), "symbol", "left_anti").count() == 0


@pytest.mark.parametrize("job", [jobs.top_movers_crypto, jobs.top_movers_stock, jobs.top_movers_all,
                                 jobs.top_movers_gainers, jobs.top_movers_losers])
def test_movers_at_another_time(spark, folder, job):
    ten = rows(job(spark, folder, AS_OF))
    assert rows(job(spark, folder, AS_OF, 3)) == ten[:3]
    assert ten != rows(job(spark, folder))


def test_panels_keep_their_results_after_another_refresh(spark, folder):
    before = sorted(rows(jobs.movers_leaderboard(spark, folder)), key=str)
    assert jobs.snapshot_refresh(spark, folder, AS_OF, 2).groupBy("scope").count().agg(F.max("count")).first()[0] == 2
    assert sorted(rows(jobs.movers_leaderboard(spark, folder)), key=str) == before


def test_load_with_a_lookback(spark, folder):
    """Coins are keyed by poll time, so the load takes just the full load's coins after that time."""
    since = AS_OF - timedelta(days=5)
    coins = jobs.assets_crypto(spark, folder).select("symbol").join(
        jobs.loaded_warehouse(spark, folder).dim().where("asset_type = 'crypto'"), "symbol").select("asset_id")
    part = jobs.intraday_load(spark, folder, AS_OF, timedelta(days=5)).join(coins, "asset_id", "left_semi")
    full = jobs.intraday_load(spark, folder).join(coins, "asset_id", "left_semi").where(F.col("snapshot_ts") > F.lit(since))
    assert part.count() > 0
    assert sorted(rows(part), key=str) == sorted(rows(full), key=str)


def test_load_time_fills_missing_poll_times(spark, tmp_path):
    coin = (None, "btc", "BTC", "Bitcoin", 1, 40000.0, 2e9, None, 2.5)
    bar = (None, "AAA", "Aaa Inc", AS_OF, 1.0, 1.0, 1.0, 100.0, 10, 5000.0, 0.01)
    for name, data, schema in (("crypto_tickers", [coin], CRYPTO_TICKERS), ("stock_ohlcv", [bar], STOCK_OHLCV),
                               ("warehouse_assets", [], WAREHOUSE_ASSETS)):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stage_crypto_append, jobs.stage_stock_append, jobs.stream_stage_crypto, jobs.stream_stage_stock):
        staged = job(spark, str(tmp_path), AS_OF).select(F.col("ingestion_time").cast("long"))
        assert rows(staged) == [(int(AS_OF.timestamp()),)]
