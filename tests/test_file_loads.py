"""Company exports and vendor downloads loaded from files, with results worked out by hand. All companies are made up."""

from datetime import datetime, timezone

import pytest

from marketlens.plans import vendor
from marketlens.plans.refresh import served_latest
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import STOCK_BARS, STOCK_UNIVERSE_RAW, WAREHOUSE_ASSETS
from marketlens.sources.universe_csv import read_universe_csv, write_universe_csv
from marketlens.storage import new_root


def company(symbol, shortname, marketcap, exchange="NYX", summary=None):
    row = dict.fromkeys(STOCK_UNIVERSE_RAW.fieldNames())
    return tuple((row | {"exchange": exchange, "symbol": symbol, "shortname": shortname, "marketcap": marketcap, "longbusinesssummary": summary}).values())


ODD_TEXTS = [
    None, "", " ", "  outer blanks\t", "line\nbreak", "carriage\rreturn", "both\r\n", '"', '""', 'a "quoted" word', "a,b", ",", "\\", "\\\"", "back\\slash\\", "#hash",
    "NULL", "null", "\\N", "Ünïcödé 漢字 😀", "'", "\t", "\n", '"\n"', "a" * 5000,
]


@pytest.mark.parametrize("parts", [1, 4])
def test_every_value_survives_its_csv_file(spark, tmp_path, parts):
    rows = [company(a, b, n * 1.1, a, b) for n, a in enumerate(ODD_TEXTS) for b in ODD_TEXTS]
    rows += [company("X", "nan", float("nan")), company("Y", "inf", float("inf")), company("Z", "none", None, None)]
    table = spark.createDataFrame(rows, STOCK_UNIVERSE_RAW).repartition(parts)
    write_universe_csv(table, f"{tmp_path}/companies.csv")
    back = read_universe_csv(spark, f"{tmp_path}/companies.csv")
    assert back.count() == len(rows)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def universe_rows(df):
    return {r.symbol: (r.name, r.marketcap) for r in df.collect()}


def test_second_export_updates_what_the_first_created(spark, tmp_path):
    first = [company("AAA", "Aaa", 1.0), company("AAA", "Aaa refreshed", 2.0), company("BBB", "Bbb", 5.0), company(" AAA", "padded", 3.0), company(None, "nameless", 9.0)]
    second = [company("BBB", None, None), company("CCC", "", 7.0)]
    for name, rows in (("first", first), ("second", second)):
        write_universe_csv(spark.createDataFrame(rows, STOCK_UNIVERSE_RAW), f"{tmp_path}/{name}.csv")
    wh = Warehouse(spark, new_root(spark, "exports"))
    assert universe_rows(vendor.load_company_export(wh, f"{tmp_path}/first.csv")) == {"AAA": ("Aaa refreshed", 2.0), "BBB": ("Bbb", 5.0), " AAA": ("padded", 3.0)}
    want = {"AAA": ("Aaa refreshed", 2.0), "BBB": (None, None), " AAA": ("padded", 3.0), "CCC": ("", 7.0)}
    for _ in range(2):
        assert universe_rows(vendor.load_company_export(wh, f"{tmp_path}/second.csv")) == want
    assert spark.read.parquet(wh.path("quarantine", "stock_universe_raw")).select("shortname").collect() == [("nameless",)]


def at(hour, minute, micros=0, day=2):
    return datetime(2026, 11, day, hour, minute, 0, micros, tzinfo=timezone.utc)


@pytest.fixture
def files(spark, tmp_path):
    write_universe_csv(spark.createDataFrame([company("AAA", "Aaa", 10.0), company("BBB", None, 5.0), company("CCC", "no cap", None)], STOCK_UNIVERSE_RAW), f"{tmp_path}/companies.csv")
    nan = float("nan")
    bars = [
        (1, at(15, 0), "AAA", at(14, 50), 1.0, 2.0, 0.5, 1.5, 1.5, 100.0),
        (1, at(15, 0), "AAA", at(14, 55), 1.0, 2.0, 0.5, nan, 1.5, 100.0),  # still forming
        (1, at(15, 1), "CCC", at(14, 50), 1.0, 2.0, 0.5, 1.5, 1.5, 100.0),
        (2, at(15, 10), "AAA", at(14, 50, 7), 1.0, 2.0, 0.5, 1.7, 1.7, 120.0),  # the same bar, revised
        (2, at(15, 10), "BBB", at(15, 5), 3.0, 3.0, 3.0, 3.0, 3.0, 7.0),
    ]
    spark.createDataFrame(bars, STOCK_BARS).write.parquet(f"{tmp_path}/bars")
    (tmp_path / "quotes.json").write_text(
        '{"fetch_id": 1, "fetched_at": "2026-11-02T15:00:00.000001Z", "symbol": "AAA", "regular_market_price": "2", "regular_market_volume": "50", "regular_market_change_percent": "1 %"}\n'
        '{"fetch_id": 2, "fetched_at": "2026-11-02T16:10:00+01:00", "symbol": "AAA", "regular_market_price": "2", "regular_market_volume": "60", "regular_market_change_percent": "-3"}\n')
    return [f"{tmp_path}/{name}" for name in ("companies.csv", "bars", "quotes.json")]


def test_vendor_files_reach_the_served_results(spark, files):
    wh = Warehouse(spark, new_root(spark, "vendor"))
    wh.seed_dim(spark.createDataFrame([(41, "stock", "AAA", "old name")], WAREHOUSE_ASSETS))
    plain = [("AAA", "Aaa", at(14, 50).replace(tzinfo=None), 1.7, 120.0, 120.0, -0.03), ("BBB", None, at(15, 5).replace(tzinfo=None), 3.0, 7.0, None, None)]
    for _ in range(2):  # the second time changes nothing
        found = vendor.load_vendor_files(wh, *files)
        assert sorted(tuple(r) for r in found.collect()) == plain
        assert {r.symbol: r.asset_id for r in wh.dim().collect()} == {"AAA": 41, "BBB": 42}
        assert wh.stage("stock").count() == 3 and wh.facts().count() == 2
    assert {(r.symbol, r.ingestion_time.replace(tzinfo=timezone.utc)) for r in served_latest(wh, "stock").collect()} == {("AAA", at(15, 10)), ("BBB", at(15, 10))}


def test_only_the_largest_companies(spark, files):
    wh = Warehouse(spark, new_root(spark, "vendor"))
    assert {r.symbol for r in vendor.load_vendor_files(wh, *files, n=1).collect()} == {"AAA"}
