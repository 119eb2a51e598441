"""Small hand-built cases with results worked out by hand: load and movers, series,
the stock snapshot and stored documents."""

import tempfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.operators import ingest, movers, panels, series, snapshots, universe
from marketlens.operators.daily import daily_price_fact, facts_as_of
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import (
    CRYPTO_TICKERS, DAILY_FACT, SNAPSHOT_PAYLOADS, STOCK_BARS, STOCK_OHLCV, STOCK_QUOTES, STOCK_UNIVERSE_RAW,
    WAREHOUSE_ASSETS,
)
from marketlens.sources.universe_csv import read_universe_csv

UTC = timezone.utc


def t(day, hh, mm, ss=0, us=0, month=1, year=2024):
    return datetime(year, month, day, hh, mm, ss, us, tzinfo=UTC)


def rows(df):
    return [tuple(r) for r in df.collect()]


# A. Load and movers ---------------------------------------------------------------------
@pytest.fixture(scope="module")
def case_a(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="case-a-"))
    crypto = [
        (t(8, 14, 55), "btc", "BTC", "Bitcoin", 1, 40000.0, 2e9, None, 2.5),
        (t(8, 14, 55), "dup", "DUP", "Dup Coin", 2, 2.0, 100.0, None, 0.0),
        (t(8, 14, 55), "nul", "NUL", "Null Coin", 3, None, 500.0, None, None),
        (t(8, 14, 50), "old", "OLD", "Old Coin", 4, 1.0, 1.0, None, 1.0),
        (t(8, 14, 55), "zer", "ZER", "Zero Coin", 5, 0.0, 1000.0, None, -50.0),
    ]
    stock = [
        (t(8, 14, 52), "AAA", "Aaa Inc", t(8, 14, 50), 1.0, 1.0, 1.0, 100.0, 10, 5000.0, 0.01),
        (t(8, 14, 57), "AAA", "Aaa Inc", t(8, 14, 50), 1.0, 1.0, 1.0, 101.0, 12, 6000.0, 0.03),
        (t(8, 14, 57), "DUP", "Dup Corp", t(5, 20, 55), 1.0, 1.0, 1.0, 50.0, 7, 2000.0, -0.04),
    ]
    wh.append_stage("crypto", spark.createDataFrame(crypto, CRYPTO_TICKERS))
    wh.append_stage("stock", spark.createDataFrame(stock, STOCK_OHLCV))
    wh.seed_dim(spark.createDataFrame([], WAREHOUSE_ASSETS))
    as_of = t(8, 15, 0)
    wh.load_intraday(as_of, timedelta(minutes=10))
    return wh, as_of


def test_case_a_dimension_and_facts(case_a):
    wh, as_of = case_a
    dim = sorted(rows(wh.dim().select("asset_id", "asset_type", "symbol")))
    assert dim == [(1, "crypto", "BTC"), (2, "crypto", "DUP"), (3, "crypto", "NUL"), (4, "crypto", "OLD"),
                   (5, "crypto", "ZER"), (6, "stock", "AAA"), (7, "stock", "DUP")]
    facts = {r["asset_id"]: r for r in wh.facts().collect()}
    assert sorted(facts) == [1, 2, 3, 5, 6, 7]
    assert (facts[1]["volume"], facts[1]["return_24h"]) == (50000.0, 0.025)
    assert (facts[2]["volume"], facts[2]["return_24h"]) == (50.0, 0.0)
    assert (facts[3]["volume"], facts[3]["return_24h"]) == (None, None)
    assert (facts[5]["volume"], facts[5]["return_24h"]) == (None, -0.5)
    assert (facts[6]["close_price"], facts[6]["volume"], facts[6]["volume_usd"]) == (101.0, 12.0, 6000.0)
    assert facts[7]["snapshot_ts"] == t(5, 20, 55).replace(tzinfo=None)


def test_case_a_second_load_changes_nothing(case_a):
    wh, as_of = case_a
    before = sorted(rows(wh.facts()))
    dim_before = sorted(rows(wh.dim()))
    wh.load_intraday(as_of, timedelta(minutes=10))
    assert sorted(rows(wh.facts())) == before
    assert sorted(rows(wh.dim())) == dim_before


def test_case_a_movers_and_panels(case_a):
    wh, as_of = case_a
    daily = daily_price_fact(facts_as_of(wh.facts(), as_of))
    dim = wh.dim()
    top = movers.top_movers(daily, dim, "all", 4)
    assert rows(top.select("asset_type", "symbol", "signed_return")) == [
        ("crypto", "ZER", -0.5), ("stock", "DUP", 0.04), ("stock", "AAA", -0.03), ("crypto", "BTC", 0.025)]
    scoped = panels.scoped_movers(movers.top_movers(daily, dim, "crypto", 4),
                                  movers.top_movers(daily, dim, "stock", 4), top)
    board = rows(panels.leaderboard(scoped).filter("scope = 'all'").select("symbol", "direction"))
    assert board == [("AAA", "up"), ("BTC", "up"), ("DUP", "down"), ("ZER", "down")]
    assert sorted(rows(panels.type_breakdown(scoped))) == [("crypto", 2), ("stock", 2)]
    assert sorted(rows(panels.market_bias(scoped))) == [("crypto", 1), ("stock", 1)]
    weights = dict((r["symbol"], r["share"]) for r in
                   panels.volume_weights(scoped).filter("scope = 'stock'").collect())
    assert weights == {"AAA": 0.75, "DUP": 0.25}
    assert rows(panels.market_bias_wide(panels.market_bias(scoped))) == [(1, 1)]


# B. Series --------------------------------------------------------------------------------
@pytest.fixture(scope="module")
def case_b(spark):
    dim = spark.createDataFrame(
        [(1, "stock", "AAA", "Aaa Inc"), (2, "crypto", "BTC", "Bitcoin"), (3, "crypto", "ZER", "Zero")],
        WAREHOUSE_ASSETS)
    facts = spark.createDataFrame([
        (1, t(4, 15, 0), None), (1, t(4, 20, 0), 80.0), (1, t(5, 15, 0), 100.0), (1, t(5, 20, 0), 120.0),
        (2, t(5, 23, 59, 59), 40000.0), (2, t(6, 0, 0), 50000.0), (2, t(6, 12, 0), None),
        (3, t(5, 10, 0), 0.0), (3, t(5, 11, 0), 5.0),
    ], "asset_id bigint, snapshot_ts timestamp, close_price double").withColumns(
        {"volume": F.lit(1.0), "volume_usd": F.lit(2.0), "return_24h": F.lit(0.01)})
    return dim, facts


def test_case_b_daily_closes(case_b):
    _, facts = case_b
    got = sorted(rows(daily_price_fact(facts).select("asset_id", "price_date", "close_price")))
    assert got == [(1, date(2024, 1, 4), 80.0), (1, date(2024, 1, 5), 120.0), (2, date(2024, 1, 5), 40000.0),
                   (2, date(2024, 1, 6), None), (3, date(2024, 1, 5), 5.0)]


def test_case_b_daily_dates_ignore_session_zone(spark, case_b):
    _, facts = case_b
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(rows(daily_price_fact(facts).select("asset_id", "price_date")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (2, date(2024, 1, 6)) in got and (1, date(2024, 1, 4)) in got and len(got) == 5


def test_case_b_comparison(case_b):
    dim, facts = case_b
    got = series.compare_symbols(dim, facts, " aaa, btc,,zer", t(4, 0, 0), t(7, 0, 0))
    assert rows(got.select("symbol", "value")) == [
        ("BTC", 100.0), ("BTC", 125.0), ("AAA", 100.0), ("AAA", 125.0), ("AAA", 150.0)]


def test_case_b_comparison_without_symbols_is_an_error(case_b):
    dim, facts = case_b
    with pytest.raises(ValueError):
        series.compare_symbols(dim, facts, " , ,")


@pytest.mark.parametrize("asset_type,symbol,frm,to,expected", [
    ("stock", "AAA", t(4, 0, 0), t(5, 0, 0), [None, 80.0]),
    ("stock", "AAA", t(6, 0, 0), t(7, 0, 0), [80.0, 100.0, 120.0]),
    ("stock", "AAA", t(1, 0, 0, month=6, year=2023), t(2, 0, 0, month=6, year=2023), [80.0, 100.0, 120.0]),
    ("crypto", "BTC", t(7, 0, 0), t(8, 0, 0), []),
    ("stock", "AAA", t(7, 0, 0), t(4, 0, 0), []),
])
def test_case_b_price_series(case_b, asset_type, symbol, frm, to, expected):
    dim, facts = case_b
    got = series.price_series(dim, facts, asset_type, symbol, frm, to)
    assert [r["close_price"] for r in got.collect()] == expected


def test_case_b_price_series_rejects_unknown_type(case_b):
    dim, facts = case_b
    with pytest.raises(ValueError):
        series.price_series(dim, facts, "forex", "AAA")


def test_mover_persistence_runs(spark):
    dim = spark.createDataFrame([(1, "crypto", "AAA", "A"), (2, "stock", "BBB", "B"),
                                 (3, "stock", "CCC", "C")], WAREHOUSE_ASSETS)
    d = lambda day: date(2024, 1, day)
    # Top two per day. AAA leads on the 1st, 2nd and 4th (the 3rd breaks its run), BBB
    # places on the 1st-3rd, CCC only once; NULL and NaN returns never rank.
    daily = spark.createDataFrame([
        (1, d(1), 1.0, 1.0, 1.0, 0.09), (2, d(1), 1.0, 1.0, 1.0, -0.05), (3, d(1), 1.0, 1.0, 1.0, 0.01),
        (1, d(2), 1.0, 1.0, 1.0, -0.08), (2, d(2), 1.0, 1.0, 1.0, 0.02), (3, d(2), 1.0, 1.0, 1.0, None),
        (1, d(3), 1.0, 1.0, 1.0, 0.001), (2, d(3), 1.0, 1.0, 1.0, 0.03), (3, d(3), 1.0, 1.0, 1.0, 0.04),
        (1, d(4), 1.0, 1.0, 1.0, 0.2), (2, d(4), 1.0, 1.0, 1.0, float("nan")),
    ], DAILY_FACT)
    got = sorted(rows(movers.mover_persistence(daily, dim, 2)))
    assert got == [
        ("crypto", "AAA", d(1), d(2), 2, 1),
        ("crypto", "AAA", d(4), d(4), 1, 1),
        ("stock", "BBB", d(1), d(3), 3, 2),
        ("stock", "CCC", d(3), d(3), 1, 1),
    ]


# C. Stock snapshot ------------------------------------------------------------------------
def test_case_c_stock_snapshot(spark, tmp_path):
    header = ",".join(f.name for f in STOCK_UNIVERSE_RAW.fields)
    lines = [header]
    caps = [("AAA", 500), ("BBB", 400), ("CCC", 300), ("DDD", 200), ("EEE", 100), ("FFF", None)]
    for sym, cap in caps:
        summary = '"Makes things, ""well"" and\nmore"' if sym == "AAA" else "plain"
        lines.append(f"NYX,{sym},{sym} Co,{sym} Company,Tech,Software,1.0,{'' if cap is None else cap},"
                     f"1.0,0.1,City,ST,Land,10.0,{summary},0.1")
    path = tmp_path / "universe.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    raw = read_universe_csv(spark, str(path))
    assert raw.count() == 6
    assert raw.filter("symbol = 'AAA'").first()["longbusinesssummary"] == 'Makes things, "well" and\nmore'
    loaded, quarantine = universe.load_universe(raw)
    chosen = universe.top_by_marketcap(loaded, 4)
    nan = float("nan")
    bars = spark.createDataFrame([
        (1, t(8, 15, 0), "AAA", t(8, 14, 45, 0, 250000), 1.0, 1.0, 1.0, 10.0, 10.0, 5.0),
        (1, t(8, 15, 0), "AAA", t(8, 14, 50), 1.0, 1.0, 1.0, nan, nan, 5.0),
        (1, t(8, 15, 0), "BBB", t(8, 14, 45), 2.0, 2.0, 2.0, 2.0, 2.0, 3.0),
        (1, t(8, 15, 0), "CCC", t(8, 14, 45), 3.0, 3.0, 3.0, None, 3.0, 3.0),
        (1, t(8, 15, 0), "EEE", t(8, 14, 45), 4.0, 4.0, 4.0, 4.0, 4.0, 4.0),
        (1, t(8, 15, 0), "FFF", t(8, 14, 45), 5.0, 5.0, 5.0, 5.0, 5.0, 5.0),
    ], STOCK_BARS)
    quotes = spark.createDataFrame([
        (1, t(8, 15, 1), "AAA", "11", "1000", "2.0"),
        (1, t(8, 15, 1), "CCC", "5", "5", "5"), (1, t(8, 15, 1), "DDD", "5", "5", "5"),
        (1, t(8, 15, 1), "EEE", "5", "5", "5"), (1, t(8, 15, 1), "FFF", "5", "5", "5"),
    ], STOCK_QUOTES)
    snap = {r["symbol"]: r for r in ingest.stock_snapshot(chosen, bars, quotes).collect()}
    assert sorted(snap) == ["AAA", "BBB"]
    assert snap["AAA"]["datetime"] == datetime(2024, 1, 8, 14, 45)
    assert (snap["AAA"]["close"], snap["AAA"]["volume_usd"], snap["AAA"]["return_24h"]) == (10.0, 11000.0, 0.02)
    assert (snap["BBB"]["volume_usd"], snap["BBB"]["return_24h"]) == (None, None)


def test_case_c_quote_text(spark):
    quotes = spark.createDataFrame([
        (1, t(8, 15, 1), "A", " 1.2e3 ", "n/a", "2.5%"),
        (1, t(8, 15, 2), "B", "", None, " -4 "),
        (1, t(8, 15, 3), "C", ".5", "10", "+1."),
    ], STOCK_QUOTES)
    got = {r["symbol"]: r for r in ingest.quotes_parse(quotes).collect()}
    assert (got["A"]["price"], got["A"]["volume"], got["A"]["return_24h"]) == (1200.0, None, None)
    assert (got["B"]["price"], got["B"]["return_24h"]) == (None, -0.04)
    assert (got["C"]["price"], got["C"]["volume_usd"], got["C"]["return_24h"]) == (0.5, 5.0, 0.01)


def test_case_c_bar_rollups(spark):
    nan = float("nan")
    # Made-up downloads: a bar fetched again with other values and a sub-second start, an exact repeat, a bar
    # still forming and one in the next hour.
    bars = spark.createDataFrame([
        (1, t(8, 14, 6), "AAA", t(8, 14, 0), 10.0, 12.0, 9.0, 11.0, 11.0, 100.0),
        (2, t(8, 14, 11), "AAA", t(8, 14, 0).replace(microsecond=250000), 10.0, 13.0, 9.0, 12.0, 12.0, 150.0),
        (2, t(8, 14, 11), "AAA", t(8, 14, 5), 5.0, 99.0, 1.0, nan, nan, 70.0),
        (3, t(8, 15, 6), "AAA", t(8, 14, 55), 12.0, 14.0, 8.0, 13.0, 13.0, 50.0),
        (3, t(8, 15, 6), "AAA", t(8, 14, 55), 12.0, 14.0, 8.0, 13.0, 13.0, 50.0),
        (3, t(8, 15, 6), "AAA", t(8, 15, 0), 13.0, 13.5, 12.5, 13.2, 13.2, 40.0),
    ], STOCK_BARS)
    assert sorted(rows(ingest.hourly_bars(bars))) == [
        ("AAA", datetime(2024, 1, 8, 14, 0), 10.0, 14.0, 8.0, 13.0, 200.0, 2),
        ("AAA", datetime(2024, 1, 8, 15, 0), 13.0, 13.5, 12.5, 13.2, 40.0, 1),
    ]
    assert rows(ingest.daily_bars(bars)) == [("AAA", date(2024, 1, 8), 10.0, 14.0, 8.0, 13.2, 240.0, 3)]


# D. Stored documents ----------------------------------------------------------------------
def test_case_d_payloads(spark):
    w = t(8, 15, 0)
    docs = spark.createDataFrame([
        ("asset:latest_batch:crypto", w, ""),
        ("asset:top_movers:crypto", w, "[{"),
        ("asset:top_movers:stock", w, '{"a": 1}'),
        ("asset:latest_batch:stock", w, '[{"datetime": 1704725400000}, {"datetime": "2024-01-08T09:50:00-05:00"}]'),
        ("asset:top_movers:all", w, '[{"asset_type": "stock", "return_1d": "0.05", "volume_usd": "10"}, '
                                    '{"asset_type": "stock", "return_1d": "n/a"}, 7]'),
        ("asset:top_movers:forex", w, "[]"),
    ], SNAPSHOT_PAYLOADS)
    latest = rows(snapshots.decode_latest(docs).select("key", "position", "datetime"))
    assert latest == [("asset:latest_batch:stock", 0, datetime(2024, 1, 8, 14, 50)),
                      ("asset:latest_batch:stock", 1, datetime(2024, 1, 8, 14, 50))]
    movers_rows = rows(snapshots.decode_movers(docs).select("position", "return_1d", "signed_return", "volume_usd"))
    assert movers_rows == [(0, 0.05, -0.05, 10.0), (1, None, None, None)]
    status = dict((r["key"], r["ok"]) for r in snapshots.snapshot_status(docs, w).collect())
    assert status == {"asset:latest_batch:crypto": False, "asset:latest_batch:stock": True,
                      "asset:top_movers:crypto": False, "asset:top_movers:stock": False,
                      "asset:top_movers:all": True}


def test_case_d_empty_array_is_usable(spark):
    w = t(8, 15, 0)
    docs = spark.createDataFrame([("asset:top_movers:all", w, "[]")], SNAPSHOT_PAYLOADS)
    assert snapshots.decode_movers(docs).count() == 0
    status = {r["key"]: (r["ok"], r["message"]) for r in snapshots.snapshot_status(docs, w).collect()}
    assert status["asset:top_movers:all"] == (True, None)
    assert status["asset:latest_batch:stock"] == (
        False, "Error loading stocks data from cache. Please wait a few minutes and refresh the dashboard.")


def test_case_d_what_counts_as_one_json_array(spark):
    w = t(8, 15, 0)
    good = ["[]", ' [{"a": 1, "a": 2}] ', "[1]"]
    bad = ['[{"symbol": "A"}] garbage', "[1] [2]", "[1],[2]", "[1]],[[2]", "1", "null", "", None, '{"a": []}']
    docs = spark.createDataFrame([(f"k{i}", w, p) for i, p in enumerate(good + bad)], SNAPSHOT_PAYLOADS)
    snapshots.snapshot_status(docs, w)
    found = {r["payload"]: r["ok"] for r in docs.select("payload", snapshots.is_usable("payload").alias("ok")).collect()}
    assert found == dict.fromkeys(good, True) | dict.fromkeys(bad, False)
    clock = spark.createDataFrame([("asset:latest_batch:stock", w, '[{"datetime": "12:30"}]')], SNAPSHOT_PAYLOADS)
    assert rows(snapshots.decode_latest(clock).select("datetime")) == [(None,)]


def test_a_range_means_the_same_in_every_time_zone(spark):
    from marketlens.operators.series import _in_range

    facts = spark.createDataFrame([(t(d, h, 0),) for d in (7, 8, 9) for h in (1, 12, 23)], "snapshot_ts timestamp")
    facts = facts.withColumn("snapshot_date", F.to_date("snapshot_ts"))
    frm, to = datetime(2024, 1, 7, 23, tzinfo=timezone.utc), datetime(2024, 1, 9, 1, tzinfo=timezone.utc)
    zones = [timezone.utc, timezone(timedelta(hours=9)), timezone(timedelta(hours=-5))]
    ranges = [(frm.astimezone(z), to.astimezone(z)) for z in zones] + [(frm.replace(tzinfo=None), to.replace(tzinfo=None))]
    assert [_in_range(facts, *r).count() for r in ranges] == [5] * 4


def test_a_stored_result_stays_readable_after_the_next_one(spark, tmp_path):
    from marketlens.plans.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path))
    wh.publish("numbers", "all", spark.range(3))
    before = wh.served("numbers", "all", "id long")
    wh.publish("numbers", "all", spark.range(5))
    assert (before.count(), wh.served("numbers", "all", "id long").count()) == (3, 5)
