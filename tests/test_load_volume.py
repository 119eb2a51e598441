"""Loads move, sort and copy no more rows than they need, and end as before. Prices are made up."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import dimension, facts
from marketlens.operators.daily import daily_price_fact
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import CRYPTO_TICKERS, STOCK_OHLCV, WAREHOUSE_ASSETS
from marketlens.storage import new_root
from marketlens.streaming.load import StreamingLoad

NOON = datetime(2026, 11, 3, 12, tzinfo=timezone.utc)


def bars(spark, *rows):
    """Stock bars of (minutes after noon at which they arrived, symbol, name, minutes after noon at which they began, close)."""
    return spark.createDataFrame(
        [(NOON + timedelta(minutes=m), s, name, NOON + timedelta(minutes=at), 1.0, 1.0, 1.0, close, 5, 1.0, 0.1) for m, s, name, at, close in rows],
        STOCK_OHLCV)


def seeded(spark, label):
    wh = Warehouse(spark, new_root(spark, label), buckets=2)
    wh.seed_dim(spark.createDataFrame([(7, "stock", "AAA", "a"), (8, "stock", "BBB", "b")], WAREHOUSE_ASSETS))
    return wh


def test_a_first_and_a_later_load_choose_among_revisions(spark):
    wh = seeded(spark, "revisions")
    for rows, want in (
        ([(1, "AAA", "a", 0, 1.0), (9, "AAA", "a", 0, 2.0), (5, "AAA", "a", 0, 3.0), (5, "BBB", "b", 0, 4.0)], [(7, 2.0), (8, 4.0)]),
        ([(20, "AAA", "a", 0, 5.0), (30, "AAA", "a", 0, 6.0)], [(7, 6.0), (8, 4.0)]),
    ):
        incoming = facts.stock_fact_rows(bars(spark, *rows), wh.dim(), NOON, None, revisions=True)
        assert incoming.count() == len(rows)
        wh.upsert_facts(wh.with_partitions(incoming))
        assert sorted((r.asset_id, r.close_price) for r in wh.facts().collect()) == want


def test_daily_closes_need_no_sorted_facts(spark):
    rows = [(7, NOON, 1.0, 1.0, 1.0, 0.1), (7, NOON + timedelta(hours=1), None, 2.0, None, float("nan")), (8, NOON, 3.0, 3.0, 3.0, 0.3)]
    daily = daily_price_fact(spark.createDataFrame(rows, "asset_id long, snapshot_ts timestamp, close_price double, volume double, volume_usd double, return_24h double"))
    assert "Sort" not in daily._jdf.queryExecution().executedPlan().toString()
    got = {r.asset_id: (r.close_price, r.volume, r.volume_usd, str(r.return_1d)) for r in daily.collect()}
    assert got == {7: (None, 2.0, None, "nan"), 8: (3.0, 3.0, 3.0, "0.3")}


def test_only_newest_arrivals_are_compared_for_names(spark, monkeypatch):
    compared, first = [], dimension.first_per_key
    monkeypatch.setattr(dimension, "first_per_key", lambda df, *a: (compared.append(df.count()), first(df, *a))[1])
    stock = bars(spark, *[(m, "AAA", f"old {m}", 0, 1.0) for m in range(50)], (60, "AAA", "z", 5, 1.0), (60, "AAA", "a", 0, 1.0), (3, "BBB", "b", 0, 1.0))
    seen = dimension.seen_assets(None, stock)
    assert {(r.symbol, r.name) for r in seen.collect()} == {("AAA", "z"), ("BBB", "b")}
    assert compared == [3]


def test_a_streamed_batch_is_not_copied(spark, tmp_path, monkeypatch):
    wh = seeded(spark, "stream")
    batch = bars(spark, *[(m, "AAA", "a", m, 1.0) for m in range(200)])
    both = batch.select(F.lit("stock").alias("feed"), F.lit(None).cast(CRYPTO_TICKERS).alias("crypto"), F.struct(*batch.columns).alias("stock"))
    copied, frame = [], type(both)
    checkpoint = frame.checkpoint

    def noted(self: DataFrame, *args, **options):
        out = checkpoint(self, *args, **options)
        copied.append(out.count())
        return out

    monkeypatch.setattr(frame, "checkpoint", noted)
    load = StreamingLoad(wh, str(tmp_path), track_latest=True, alert_from=0.05)
    load.process(both, 0)
    assert copied and max(copied) <= wh.dim().count()
    assert [(r.symbol, r.datetime.astimezone(timezone.utc)) for r in load.latest_version("stock").collect()] == [("AAA", NOON + timedelta(minutes=199))]
    assert [(r.asset_id, r.snapshots) for r in wh.alerts().collect()] == [(7, 200)]
