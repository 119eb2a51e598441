"""Laws of the load: idempotence, order independence, streaming equals batch, exactly-once appends."""

import glob
import os
import shutil
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_AS_OF
from marketlens.operators import facts as fact_ops
from marketlens.operators.daily import daily_price_fact
from marketlens.plans import jobs
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import STOCK_OHLCV, WAREHOUSE_ASSETS
from marketlens.sources.stage import stage_rows
from marketlens.sources.tables import read_input
from marketlens.streaming import run_stage_stream, run_streaming_load
from tests.compare import spark_rows

UTC = timezone.utc


def by_key(wh):
    return spark_rows(jobs._by_natural_key(wh.dim(), wh.facts()))


def fresh_wh(spark, label, buckets=None):
    return Warehouse(spark, tempfile.mkdtemp(prefix=f"{label}-"), buckets=buckets)


def split_files(spark, df, parts, folder):
    """Writes `df` as `parts` Parquet files under `folder`; returns the file paths in name order."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = f"{data_root}/sf0.001"
    crypto = read_input(spark, folder, "crypto_tickers")
    stock = read_input(spark, folder, "stock_ohlcv")
    assets = read_input(spark, folder, "warehouse_assets")
    batch = fresh_wh(spark, "batch")
    batch.append_stage("crypto", crypto)
    batch.append_stage("stock", stock)
    batch.seed_dim(assets)
    batch.load_intraday(DEFAULT_AS_OF, None)
    return crypto, stock, assets, batch


def test_reload_changes_nothing(small):
    _, _, _, batch = small
    before = by_key(batch)
    ids_before = spark_rows(batch.dim())
    batch.load_intraday(DEFAULT_AS_OF, None)
    assert by_key(batch) == before
    assert spark_rows(batch.dim()) == ids_before


def test_existing_ids_are_kept_and_keys_unique(small):
    _, _, assets, batch = small
    dim = {(r["asset_type"], r["symbol"]): r["asset_id"] for r in batch.dim().collect()}
    for r in assets.collect():
        assert dim[(r["asset_type"], r["symbol"])] == r["asset_id"]
    assert len(set(dim.values())) == len(dim)
    facts = batch.facts()
    assert facts.count() == facts.select("asset_id", "snapshot_ts").distinct().count()


def test_earlier_part_first_then_all_gives_same_table(spark, small):
    crypto, stock, assets, batch = small
    cut = datetime(2026, 9, 1, tzinfo=UTC)
    wh = fresh_wh(spark, "two-step")
    wh.append_stage("crypto", crypto.filter(F.col("ingestion_time") < F.lit(cut)), load_id="early")
    wh.append_stage("stock", stock.filter(F.col("ingestion_time") < F.lit(cut)), load_id="early")
    wh.seed_dim(assets)
    wh.load_intraday(DEFAULT_AS_OF, None)
    wh.append_stage("crypto", crypto, load_id="early")
    wh.append_stage("stock", stock, load_id="early")
    wh.load_intraday(DEFAULT_AS_OF, None)
    assert by_key(wh) == by_key(batch)


def test_streaming_load_equals_batch_after_restart(spark, small):
    crypto, stock, assets, batch = small
    root = tempfile.mkdtemp(prefix="stream-src-")
    c_files = split_files(spark, crypto, 5, f"{root}/crypto_parts")
    s_files = split_files(spark, stock, 5, f"{root}/stock_parts")
    os.makedirs(f"{root}/crypto")
    os.makedirs(f"{root}/stock")
    wh = fresh_wh(spark, "stream", buckets=4)
    wh.seed_dim(assets)
    checkpoint = f"{wh.root}/_checkpoints/load"
    for files, feed in ((c_files[:2], "crypto"), (s_files[:3], "stock")):
        for f in files:
            shutil.copy(f, f"{root}/{feed}/")
    run_streaming_load(wh, f"{root}/crypto", f"{root}/stock", checkpoint, max_files_per_trigger=1,
                       keep_daily=True)
    for files, feed in ((c_files[2:], "crypto"), (s_files[3:], "stock")):
        for f in files:
            shutil.copy(f, f"{root}/{feed}/")
    run_streaming_load(wh, f"{root}/crypto", f"{root}/stock", checkpoint, max_files_per_trigger=2,
                       keep_daily=True)
    assert by_key(wh) == by_key(batch)
    stored_daily = wh.daily_stored().join(wh.dim(), "asset_id").select(
        "asset_type", "symbol", "price_date", "close_price", "return_1d")
    batch_daily = daily_price_fact(batch.facts()).join(batch.dim(), "asset_id").select(
        "asset_type", "symbol", "price_date", "close_price", "return_1d")
    assert spark_rows(stored_daily) == spark_rows(batch_daily)
    # Running again with nothing new changes nothing.
    run_streaming_load(wh, f"{root}/crypto", f"{root}/stock", checkpoint)
    assert by_key(wh) == by_key(batch)


def test_stage_stream_lands_each_row_once_across_restarts(spark, small):
    _, stock, _, _ = small
    root = tempfile.mkdtemp(prefix="stage-src-")
    files = split_files(spark, stock, 4, f"{root}/parts")
    os.makedirs(f"{root}/feed")
    wh = fresh_wh(spark, "stage-stream")
    checkpoint = f"{wh.root}/_checkpoints/stage"
    shutil.copy(files[0], f"{root}/feed/")
    run_stage_stream(wh, "stock", f"{root}/feed", checkpoint, max_files_per_trigger=1)
    for f in files[1:]:
        shutil.copy(f, f"{root}/feed/")
    run_stage_stream(wh, "stock", f"{root}/feed", checkpoint, max_files_per_trigger=1)
    run_stage_stream(wh, "stock", f"{root}/feed", checkpoint, max_files_per_trigger=1)
    assert spark_rows(wh.stage("stock")) == spark_rows(stage_rows(stock, "stock"))
    assert wh.stage("stock").count() + wh.quarantine("stock").count() == stock.count()


def test_replay_equals_running_each_load(spark):
    start = datetime(2024, 1, 8, 14, 0, tzinfo=UTC)
    step = timedelta(minutes=10)

    def bar(ing_min, close, bar_min=0, symbol="AAA"):
        return (start + timedelta(minutes=ing_min), symbol, f"{symbol} Inc", start + timedelta(minutes=bar_min),
                1.0, 1.0, 1.0, close, 1, 1.0, 0.0)

    stage = [bar(-5, 1.0), bar(3, 2.0), bar(9, 3.0), bar(10, 4.0), bar(12, 5.0, 5), bar(25, 6.0),
             bar(25, 7.0), bar(31, 8.0, 5, "BBB"), bar(40, 9.0, 5)]
    rows = spark.createDataFrame(stage, STOCK_OHLCV)
    end = start + 4 * step
    literal = fresh_wh(spark, "literal")
    literal.seed_dim(spark.createDataFrame([], WAREHOUSE_ASSETS))
    for k in range(1, 5):
        as_of = start + k * step
        seen = rows.filter(F.col("ingestion_time") <= F.lit(as_of))
        literal.append_stage("stock", seen, load_id="stage")
        literal.load_intraday(as_of, step)
    folded = fresh_wh(spark, "folded")
    folded.seed_dim(spark.createDataFrame([], WAREHOUSE_ASSETS))
    folded.append_stage("stock", rows)
    folded.replay_loads(start, end, step)
    assert by_key(folded) == by_key(literal)
    closes = sorted((r["symbol"], r["close_price"]) for r in jobs._by_natural_key(folded.dim(), folded.facts()).collect())
    assert closes == [("AAA", 7.0), ("AAA", 9.0), ("BBB", 8.0)]


def test_shares_sum_to_one_and_series_start_at_100(spark, data_root):
    folder = f"{data_root}/sf0.001"
    shares = jobs.volume_weights(spark, folder).groupBy("scope").agg(F.sum("share").alias("s")).collect()
    for r in shares:
        assert r["s"] == pytest.approx(1.0)
    rebased = jobs.indexed_comparison_all(spark, folder)
    firsts = rebased.groupBy("asset_type", "symbol").agg(F.min_by("value", "snapshot_ts").alias("v")).collect()
    assert firsts and all(r["v"] == 100.0 for r in firsts)


def test_fact_rows_keep_private_ordering_columns(small):
    _, _, _, batch = small
    assert set(fact_ops.PRIVATE) <= set(batch.facts_stored().columns)


def test_bucketed_reload_rewrites_only_touched_partitions(spark, small):
    crypto, stock, assets, batch = small
    wh = fresh_wh(spark, "bucketed", buckets=4)
    wh.append_stage("crypto", crypto)
    wh.append_stage("stock", stock)
    wh.seed_dim(assets)
    wh.load_intraday(DEFAULT_AS_OF, None)
    assert by_key(wh) == by_key(batch)
    late = stock.orderBy("datetime").limit(1).withColumn("ingestion_time", F.lit(DEFAULT_AS_OF))
    wh.append_stage("stock", late.withColumn("close_price", F.lit(-1.0)), load_id="late")
    touched = wh.upsert_facts(wh.with_partitions(fact_ops.stock_fact_rows(
        wh.stage("stock").filter(F.col("close_price") == -1.0), wh.dim(), DEFAULT_AS_OF, None)), "newest")
    assert len(touched) == 1
    changed = wh.facts().filter(F.col("close_price") == -1.0).count()
    assert changed == 1 and wh.facts().count() == batch.facts().count()
