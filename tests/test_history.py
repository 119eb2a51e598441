"""Name history and sector moves, with results worked out by hand. All assets are made up."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from marketlens.operators import history
from marketlens.schemas import CRYPTO_TICKERS, DAILY_FACT, STOCK_OHLCV, STOCK_UNIVERSE_RAW, WAREHOUSE_ASSETS

START = datetime(2026, 11, 1, 22, tzinfo=timezone.utc)


@pytest.mark.parametrize("order", [1, 2])
def test_versions_of_names(spark, order):
    polls = [(0, "AAA", " Old\n"), (1, "AAA", "Old"), (1, "AAA", "Young"), (3, "AAA", "New"), (4, "AAA", "  "), (5, "AAA", None), (30, "AAA", "New"), (60, "AAX", "New"), (61, "AAA", "Old")]
    rows = [(START + timedelta(hours=h), "coin-a", s, n, 1, 1.0, 1.0, 1.0, 1.0) for h, s, n in polls]
    random.Random(order).shuffle(rows)
    stock = [(START, "AAA", "Stock", START, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 0.0)] * 2
    found = history.asset_name_history(spark.createDataFrame(rows, CRYPTO_TICKERS), spark.createDataFrame(stock, STOCK_OHLCV))
    got = [(r.asset_type, r.version, r.symbol, r.name, r.valid_from, r.valid_to) for r in found.orderBy("asset_type", "version").collect()]
    at = [(START + timedelta(hours=h)).replace(tzinfo=None) for h in (0, 3, 60, 61)]
    assert got == [
        ("crypto", 1, "AAA", "Old", at[0], at[1]), ("crypto", 2, "AAA", "New", at[1], at[2]), ("crypto", 3, "AAX", "New", at[2], at[3]),
        ("crypto", 4, "AAA", "Old", at[3], None), ("stock", 1, "AAA", "Stock", at[0], None)]


def test_sectors(spark):
    def company(symbol, sector, marketcap):
        return tuple((dict.fromkeys(STOCK_UNIVERSE_RAW.fieldNames()) | {"symbol": symbol, "sector": sector, "marketcap": marketcap}).values())

    day = date(2026, 11, 2)
    companies = [company("A", "Tech", 3.0), company("A", "Food", 1.0), company("B", "Tech", 1.0), company("C", "Tech", None), company("D", None, 5.0), company("E", "Food", -1.0)]
    assets = [(n, "stock", s, s) for n, s in enumerate("ABCDEF", 1)] + [(7, "crypto", "A", "coin")]
    moves = [(1, 0.1), (2, -0.1), (3, 0.3), (4, 0.0), (5, 0.2), (6, -0.5), (7, 0.9)]
    daily = [(n, day, 1.0, 1.0, 1.0, r) for n, r in moves] + [(1, day + timedelta(days=1), 1.0, 1.0, 1.0, float("nan"))]
    found = history.sector_performance(spark.createDataFrame(daily, DAILY_FACT), spark.createDataFrame(assets, WAREHOUSE_ASSETS), spark.createDataFrame(companies, STOCK_UNIVERSE_RAW))
    got = {r.sector: (r.stocks, r.advancers, r.decliners, r.mean_return, r.weighted_return) for r in found.collect()}
    assert got == {"Tech": (3, 2, 1, pytest.approx(0.1), pytest.approx(0.05)), "Unknown": (2, 0, 1, -0.25, 0.0), "Food": (1, 1, 0, 0.2, None)}
