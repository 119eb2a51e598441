"""Repeated loads read only the stage loads that can matter to them, and end as loads of the whole stage do. Prices are made up."""

from datetime import datetime, timedelta, timezone

import pytest

from marketlens.operators import latest
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import CRYPTO_TICKERS, STOCK_OHLCV, WAREHOUSE_ASSETS
from marketlens.storage import new_root
from marketlens.streaming import run_streaming_load

NOON = datetime(2026, 11, 3, 12, tzinfo=timezone.utc)
STEP = timedelta(minutes=10)


def bars(spark, *rows):
    """Stock bars of (minutes after noon at which they arrived, symbol, name, close)."""
    return spark.createDataFrame([(NOON + timedelta(minutes=m), s, name, NOON, 1.0, 1.0, 1.0, close, 5, 1.0, 0.1) for m, s, name, close in rows], STOCK_OHLCV)


@pytest.fixture
def wh(spark):
    warehouse = Warehouse(spark, new_root(spark, "stage-loads"))
    warehouse.seed_dim(spark.createDataFrame([(7, "stock", "AAA", "seeded")], WAREHOUSE_ASSETS))
    return warehouse


def folders_read(monkeypatch):
    """Notes which load folders are read from here on, and forbids reading the whole stage."""
    read, rows_of = set(), Warehouse.rows_of

    def noted(self, feed, loads):
        loads = list(loads)
        read.update(load.folder.rsplit("=")[-1] for load in loads)
        return rows_of(self, feed, loads)

    monkeypatch.setattr(Warehouse, "rows_of", noted)
    monkeypatch.setattr(Warehouse, "stage", lambda self, feed: pytest.fail("read the whole stage"))
    return read


def test_a_scheduled_load_reads_new_loads_only(spark, wh, monkeypatch):
    wh.append_stage("stock", bars(spark, (-30, "AAA", "old", 1.0), (-21, "BBB", "b", 1.0)), load_id="one")
    wh.load_intraday(NOON - 2 * STEP, STEP)
    wh.append_stage("stock", bars(spark, (-5, "AAA", "new", 2.0), (-5, "CCC", "c", 3.0)), load_id="two")
    wh.append_stage("crypto", spark.createDataFrame([], CRYPTO_TICKERS), load_id="none")
    read = folders_read(monkeypatch)
    wh.load_intraday(NOON, STEP)
    assert read == {"two", "none"}
    read.clear()
    wh.load_intraday(NOON, STEP)
    assert read == {"two"}
    assert {(r.asset_id, r.symbol, r.name) for r in wh.dim().collect()} == {(7, "AAA", "new"), (8, "BBB", "b"), (9, "CCC", "c")}
    assert sorted((r.asset_id, r.close_price) for r in wh.facts().collect()) == [(7, 2.0), (8, 1.0), (9, 3.0)]
    assert {r.symbol for r in wh.served("latest_batch", "stock", STOCK_OHLCV).collect()} == {"AAA", "CCC"}


def test_late_names_and_rewritten_loads(spark, wh):
    wh.append_stage("stock", bars(spark, (0, "AAA", "new", 1.0)), load_id="one")
    assert [r.name for r in wh.upsert_new_assets().collect()] == ["new"]
    # A load that arrived before the named one brings an asset, but no newer name.
    wh.append_stage("stock", bars(spark, (-60, "AAA", "old", 1.0), (-60, "BBB", "b", 1.0)), load_id="late")
    assert sorted(r.name for r in wh.upsert_new_assets().collect()) == ["b", "new"]
    wh.append_stage("stock", bars(spark, (0, "DDD", "d", 1.0)), load_id="one")
    assert sorted(r.name for r in wh.upsert_new_assets().collect()) == ["b", "d", "new"]
    wh.seed_dim(spark.createDataFrame([], WAREHOUSE_ASSETS))
    assert sorted(r.name for r in wh.upsert_new_assets().collect()) == ["b", "d", "old"]


def test_the_last_poll_is_found_in_any_mix_of_loads(spark, wh):
    wh.append_stage("stock", bars(spark, (0, "A", "a", 1.0), (50, "B", "b", 1.0)), load_id="long")
    wh.append_stage("stock", bars(spark, (10, "C", "c", 1.0), (20, "D", "d", 1.0)), load_id="short")
    wh.append_stage("stock", bars(spark), load_id="empty")
    # As left by a writer that stopped before it marked the load.
    bars(spark, (30, "E", "e", 1.0)).write.parquet(f"{wh.stage_root}/stage/stock/load=unmarked")
    for minutes in (-1, 0, 5, 10, 25, 30, 49, 50, 99):
        as_of = NOON + timedelta(minutes=minutes)
        want = [r.symbol for r in latest.latest_batch(wh.stage("stock"), as_of).collect()]
        assert [r.symbol for r in latest.latest_batch(wh.stage_around("stock", as_of), as_of).collect()] == want
        since = wh.stage_since("stock", as_of).filter(f"ingestion_time > timestamp'{as_of:%Y-%m-%d %H:%M:%S}+00:00'")
        assert since.count() == sum(m > minutes for m in (0, 50, 10, 20, 30))


def test_a_micro_batch_reads_no_older_stage_rows(spark, wh, tmp_path, monkeypatch):
    (tmp_path / "crypto").mkdir()
    spark.createDataFrame([], CRYPTO_TICKERS).write.mode("overwrite").parquet(f"{tmp_path}/crypto")
    read = set()
    for part, rows in enumerate([[(0, "AAA", "a", 1.0)], [(10, "AAA", "a", 2.0), (10, "BBB", "b", 1.0)]]):
        bars(spark, *rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/stock")
        if part:
            read = folders_read(monkeypatch)
        run_streaming_load(wh, f"{tmp_path}/crypto", f"{tmp_path}/stock", f"{tmp_path}/checkpoint", refresh=True, as_of=NOON + STEP)
    assert len(read) == 1 and read.pop().endswith("1")
    assert {r.symbol for r in wh.served("latest_batch", "stock", STOCK_OHLCV).collect()} == {"AAA", "BBB"}
