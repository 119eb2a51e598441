"""The stage archive: what it keeps, what it reads, and that loads from it equal loads from the stage."""

from datetime import date, datetime, timedelta, timezone

from marketlens.plans.archive import StageArchive
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import CRYPTO_TICKERS, STOCK_OHLCV, WAREHOUSE_ASSETS
from marketlens.storage import new_root

NIGHT = datetime(2026, 11, 3, 23, 30, tzinfo=timezone.utc)


def bar(hours, close, symbol="AAA"):
    return (NIGHT + timedelta(hours=hours), symbol, symbol, NIGHT, 1.0, 1.0, 1.0, close, 5, float("nan"), None)


def test_dates_are_archived_once_and_read_alone(spark):
    archive = StageArchive(spark, new_root(spark, "archive"))
    rows = [bar(0, 1.0), bar(0, 1.0), bar(0, 2.0), bar(1, 3.0), bar(30, 4.0)]
    stage = spark.createDataFrame(rows, STOCK_OHLCV)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        for _ in range(2):
            assert sorted(archive.add("stock", stage)) == [date(2026, 11, 3), date(2026, 11, 4), date(2026, 11, 5)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert archive.rows("stock").count() == 4
    archive.add("stock", spark.createDataFrame([bar(1, 9.0)], STOCK_OHLCV))
    one = archive.rows("stock", [date(2026, 11, 4)])
    assert sorted(r.close_price for r in one.collect()) == [3.0, 9.0]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and len(one.inputFiles()) <= len(archive.rows("stock").inputFiles())
    assert archive.rows("crypto").count() == 0


def test_days_loaded_in_any_order_equal_one_load(spark):
    rows = [bar(0, 1.0), bar(20, 2.0), bar(50, 3.0), bar(50, 7.0, "BBB"), bar(2, 8.0, "BBB")]
    stage = spark.createDataFrame(rows, STOCK_OHLCV)
    archive = StageArchive(spark, new_root(spark, "archive"))
    days = sorted(archive.add("stock", stage))
    loaded = []
    for order in (None, days, days[::-1] + days[:1]):
        wh = Warehouse(spark, new_root(spark, "archive-load"))
        wh.seed_dim(spark.createDataFrame([], WAREHOUSE_ASSETS))
        for day in order or [None]:
            part = stage if day is None else archive.rows("stock", [day])
            wh.load_rows(spark.createDataFrame([], CRYPTO_TICKERS), part, NIGHT)
        names = wh.dim().select("asset_id", "symbol")
        loaded.append(sorted(tuple(r) for r in wh.facts().join(names, "asset_id").select("symbol", "snapshot_ts", "close_price", "volume").collect()))
    assert loaded[0] == loaded[1] == loaded[2] and [r[2] for r in loaded[0]] == [3.0, 7.0]
