"""Backtest, coin index, correlations, indicators, forecasts, peer groups, restatements and valuation. All assets and prices are made up."""

import random
from datetime import date, datetime, timedelta, timezone
from statistics import correlation, mean, pstdev

import pytest

from marketlens.operators import backtest, coin_index, correlations, forecast, indicators, peers, restatements, valuation
from marketlens.plans import jobs, reference_sql
from marketlens.schemas import CRYPTO_TICKERS, DAILY_FACT, STOCK_OHLCV, STOCK_UNIVERSE_RAW, WAREHOUSE_ASSETS
from tests.compare import duck

DAY = date(2026, 10, 1)
NAN, INF = float("nan"), float("inf")


def table(spark, schema, rows):
    return spark.createDataFrame([tuple((dict.fromkeys(schema.fieldNames()) | row).values()) for row in rows], schema)


def daily(spark, rows):
    """Rows of (asset_id, day number, close, return[, dollar volume])."""
    return table(spark, DAILY_FACT, [
        {"asset_id": a, "price_date": DAY + timedelta(days=d), "close_price": c, "return_1d": r, "volume_usd": rest[0] if rest else None} for a, d, c, r, *rest in rows])


def assets(spark, *kinds_and_symbols):
    return spark.createDataFrame([(n, kind, s, s) for n, (kind, s) in enumerate(kinds_and_symbols, 1)], WAREHOUSE_ASSETS)


def test_backtest_compounds_each_types_own_days(spark):
    dim = assets(spark, ("stock", "A"), ("stock", "B"), ("stock", "C"), ("crypto", "X"), ("crypto", "TWO"))
    # Stocks pause on days 1 and 2. B gains most on day 0 and loses everything but a tenth; C has no price on day 3.
    rows = [(1, 0, 10.0, 0.1), (2, 0, 10.0, 0.5), (3, 0, 10.0, 0.1), (1, 3, 20.0, 0.2), (2, 3, 1.0, -0.9), (3, 3, None, 0.9), (1, 4, 30.0, INF), (2, 4, 1.0, 0.0), (1, 5, 15.0, 0.1)]
    rows += [(4, 0, 1.0, None), (4, 1, 2.0, 1.0), (4, 2, 0.0, -1.0), (5, 0, 1.0, 0.1), (5, 9, 100.0, 0.1)]
    stage = table(spark, CRYPTO_TICKERS, [{"symbol": "TWO", "id": i} for i in ("one", "other")] + [{"symbol": "X", "id": "x"}] * 2)
    found = backtest.movers_backtest(daily(spark, rows), dim, stage, n=2).orderBy("asset_type", "price_date").collect()
    got = [(r.asset_type, (r.price_date - DAY).days, r.holdings, *(round(v, 9) for v in (r.day_return, r.value, r.market_value))) for r in found]
    assert got == [
        ("crypto", 1, 0, 0.0, 100.0, 200.0),
        ("crypto", 2, 1, 0.0, 100.0, 200.0),
        ("stock", 3, 2, 0.05, 105.0, round(100 * (1 + (1 - 0.9 + 0) / 3), 9)),
        ("stock", 4, 1, 0.5, 157.5, round(100 * (1 + 0.1 / 3) * 1.25, 9)),
        ("stock", 5, 0, 0.0, 157.5, round(100 * (1 + 0.1 / 3) * 1.25 * 0.75, 9)),
    ]


def test_a_total_loss_stays(spark):
    rows = spark.createDataFrame([(DAY + timedelta(days=n), r) for n, r in enumerate([0.5, -1.0, 2.0])], "price_date date, r double")
    assert [r.v for r in rows.select("price_date", backtest.compounded("r").alias("v")).orderBy("price_date").collect()] == [150.0, 0.0, 0.0]


def test_coins_that_enter_or_leave_do_not_move_the_index(spark):
    noon = datetime(2026, 10, 1, 12, tzinfo=timezone.utc)
    polls = [(0, "a", 1.0, 100.0), (0, "b", 1.0, 300.0), (1, "a", 2.0, 200.0), (1, "b", 1.0, 300.0), (1, "new", 5.0, 9000.0), (1, "bad", 1.0, INF), (2, "bad", NAN, 1.0),
             (3, "a", 3.0, 300.0), (3, "b", 0.5, 300.0), (9, "a", 1.0, 1.0)]
    stage = table(spark, CRYPTO_TICKERS, [{"ingestion_time": noon + timedelta(days=d), "id": i, "price_usd": p, "market_cap_usd": c} for d, i, p, c in polls]
                  + [{"ingestion_time": noon - timedelta(hours=1), "id": "a", "price_usd": 70.0, "market_cap_usd": 7000.0}])
    found = coin_index.crypto_market_index(stage, noon + timedelta(days=3)).orderBy("price_date").collect()
    got = [((r.price_date - DAY).days, r.coins, r.total_cap, r.day_return, r.value, r.top_id, r.top_share) for r in found]
    assert got == [(0, 2, 400.0, 0.0, 100.0, "b", 0.75), (1, 3, 9500.0, 0.25, 125.0, "new", pytest.approx(9000 / 9500)), (3, 2, 600.0, pytest.approx(-0.1), pytest.approx(112.5), "a", 0.5)]


def plain_indicators(closes):
    """The same indicators by a plain loop over one asset's closes."""
    rows, fast, slow, signal = [], closes[0], closes[0], 0.0
    changes = [b - a for a, b in zip(closes, closes[1:])]
    for n, close in enumerate(closes):
        fast, slow = fast + (close - fast) * 2 / 13, slow + (close - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        last, rsi = closes[max(0, n - 19):n + 1], None
        if n >= 14:
            gain, loss = (mean(max(s * c, 0) for c in changes[:14]) for s in (1, -1))
            for c in changes[14:n]:
                gain, loss = (13 * gain + max(c, 0)) / 14, (13 * loss + max(-c, 0)) / 14
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
        rows.append((mean(last) if n >= 19 else None, 2 * pstdev(last) if n >= 19 else None, fast - slow, signal, rsi))
    return rows


def test_indicators_against_a_plain_loop(spark):
    chance = random.Random(3)
    series = {1: [chance.uniform(50, 150) for _ in range(40)], 2: [7.0] * 25, 3: [5.0, 6.0], 4: [float(n + 1) for n in range(15)]}
    rows = [(a, d * 2, c, None) for a, closes in series.items() for d, c in enumerate(closes)] + [(1, 3, NAN, None), (1, 5, 0.0, None), (5, 0, None, None)]
    random.Random(4).shuffle(rows)
    found = indicators.technical_indicators(daily(spark, rows), assets(spark, *[("stock", str(n)) for n in range(1, 6)])).orderBy("symbol", "price_date").collect()
    want = [values for closes in series.values() for values in plain_indicators(closes)]
    assert len(found) == len(want)
    for r, values in zip(found, want):
        for got, value in zip((r.sma_20, r.band_width, r.macd, r.macd_signal, r.rsi_14), values):
            assert got == (None if value is None else pytest.approx(value, abs=1e-9))


def test_indicators_match_reference_sql(spark, data_root):
    folder = f"{data_root}/odd"
    want = {row[:3]: row[3:] for row in duck(folder).execute(reference_sql.TECHNICAL_INDICATORS_SQL).fetchall()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.technical_indicators(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, values in found.items():
        for got, value in zip(values, want[key]):
            assert got == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9 * values[0]))


@pytest.mark.parametrize("tile", [3, 100])
def test_correlations_against_plain_pairs(spark, tile):
    chance = random.Random(6)
    market = [chance.gauss(0, 0.02) for _ in range(12)]
    series = {a: {d: (a % 3 - 1) * market[d] + chance.gauss(0, 0.01) for d in range(12) if chance.random() < 0.9} for a in range(1, 8)}
    series[8] = dict.fromkeys(range(12), 0.1)  # constant
    series[9] = {d: 0.1 for d in range(11)} | {11: 1e200}  # constant but for one huge day
    series[10] = {d: 1e-9 * r for d, r in series[1].items()} | {11: 1e9}
    series[11] = dict(series[2])  # two assets alike, so there are ties
    series[12] = {d: 1.0 * d for d in range(3)}  # too short
    series[13] = {d: INF if d == 4 else r for d, r in series[3].items()}
    rows = [(a, d, 1.0, r) for a, days in series.items() for d, r in days.items()]
    names = [("crypto" if a % 2 else "stock", f"S{a}") for a in range(1, 14)]
    found = correlations.asset_correlations(daily(spark, rows), assets(spark, *names), n=4, min_days=5, tile=tile).collect()
    want = {}
    for a, left in series.items():
        pairs = []
        for b, right in series.items():
            common = [d for d in left if a != b and d in right and INF not in (left[d], right[d])]
            x, y = [left[d] for d in common], [right[d] for d in common]
            if len(common) >= 5 and len(set(x)) > 1 and len(set(y)) > 1:
                x, y = [v / max(map(abs, x)) for v in x], [v / max(map(abs, y)) for v in y]
                pairs.append((round(correlation(x, y), 6), *names[b - 1], len(common)))
        for side, sign in (("with", -1), ("against", 1)):
            for place, (value, *partner, days) in enumerate(sorted(pairs, key=lambda p: (sign * p[0], *p[1:3]))[:4], 1):
                want[*names[a - 1], side, place] = (*partner, days, pytest.approx(value, abs=1.1e-6))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == want and len(found) == len(want)


def test_forecasts_beat_the_last_move_and_know_no_later_day(spark):
    chance = random.Random(5)
    rows = [(a, d, 1.0, chance.gauss(0, 0.01 * a)) for a in range(1, 9) for d in range(80)] + [(9, 70, 1.0, 0.5), (9, 71, 1.0, NAN)]
    dim = assets(spark, *[("stock", str(n)) for n in range(1, 10)])
    test_from = DAY + timedelta(days=60)

    def forecasts(rows):
        found = forecast.move_forecast(daily(spark, rows), dim, test_from).collect()
        return {(r.symbol, (r.price_date - DAY).days): (r.move, r.next_move, r.forecast) for r in found}

    found = forecasts(rows)
    assert len(found) == 8 * 20 + 1 and all(f >= 0 for _, _, f in found.values()) and found["9", 70][1] is None
    known = [row for row in found.values() if row[1] is not None]
    assert mean(abs(f - after) for _, after, f in known) < 0.9 * mean(abs(move - after) for move, after, _ in known)
    changed = forecasts([(a, d, c, r if d <= 65 else 9.0) for a, d, c, r in rows])
    assert all(changed[key][2] == pytest.approx(found[key][2]) for key in found if key[1] <= 65)
    assert forecasts([(1, 70, 1.0, -0.5), (1, 71, 1.0, 0.25)]) == {("1", 70): (0.5, 0.25, 0.5), ("1", 71): (0.25, None, 0.375)}


def test_peers_share_a_group(spark):
    kinds = [(0.0, 0.01, 1e3), (0.3, 0.01, 1e9), (0.0, 0.5, 1e6)]
    rows = [(3 * copy + n + 1, d, 1.0, centre + (-1) ** d * spread * (1 + copy / 50), volume) for copy in range(5) for n, (centre, spread, volume) in enumerate(kinds) for d in range(6)]
    rows += [(16, 0, 1.0, 0.1, 1.0), (16, 1, 1.0, INF, 1.0), (16, 2, 1.0, 0.1, -1.0)]
    dim = assets(spark, *[("stock", f"{n:02}") for n in range(16)])
    found = {int(r.symbol): r for r in peers.asset_peer_groups(daily(spark, rows), dim, k=3).collect()}
    assert sorted(found) == list(range(15))
    assert len({(n % 3, r.peer_group) for n, r in found.items()}) == 3 == len({r.peer_group for r in found.values()})
    alike = peers.asset_peer_groups(daily(spark, [(a, d, 1.0, 0.1, 5.0) for a in (1, 2) for d in (0, 1)]), dim).collect()
    assert [r.peer_group for r in alike] == [0, 0] and alike[0].volatility == 0.0
    assert peers.asset_peer_groups(daily(spark, []), dim).collect() == []


def test_closes_that_changed_after_their_day(spark):
    def bar(symbol, hour, arrived, close, change=0.1):
        start = datetime(2026, 10, 1, tzinfo=timezone.utc)
        return {"symbol": symbol, "datetime": start + timedelta(hours=hour), "ingestion_time": start + timedelta(hours=arrived), "close_price": close, "return_24h": change}

    rows = [bar("SAME", 14, 15, 1.0), bar("SAME", 14, 30, 1.0), bar("SAME", 13, 40, 9.0), bar("LATE", 14, 24, 2.0), bar("NAN", 14, 15, NAN, None), bar("NAN", 14, 50, NAN, None),
            bar("BAR", 14, 15, 1.0), bar("BAR", 15, 26, 3.0, None), bar("BAR", 15, 25, 4.0), bar("NULL", 14, 15, None), bar("NULL", 14, 16, 5.0), bar("NULL", 14, 60, None)]
    found = {r.symbol: r for r in restatements.close_restatements(table(spark, STOCK_OHLCV, rows + rows)).collect()}
    assert {s: (r.reason, r.first_close, r.first_return, r.final_close, r.final_return, r.settled_at.day, r.settled_at.hour) for s, r in found.items()} == {
        "LATE": ("late", None, None, 2.0, 0.1, 2, 0), "BAR": ("revised", 1.0, 0.1, 3.0, None, 2, 2), "NULL": ("revised", 5.0, 0.1, None, 0.1, 3, 12)}


def test_companies_against_their_industry(spark):
    def company(symbol, marketcap, ebitda, price=None, industry=None):
        return {"symbol": symbol, "marketcap": marketcap, "ebitda": ebitda, "currentprice": price, "industry": industry}

    rows = [company("A", 100.0, 10.0, 5.0, "Ore"), company("A", 90.0, 1.0, 5.0, "Wood"), company("A", NAN, 1.0, 5.0, "Wood"), company("B", 300.0, 10.0, 0.0, "Ore"), company("C", 50.0, -1.0),
            company("D", INF, 1.0), company("E", 40.0, 10.0), company(None, 1.0, 1.0), company("F", 40.0, None)]
    prices = daily(spark, [(1, 0, 1.0, None), (1, 1, 10.0, None), (1, 2, NAN, None), (2, 0, 7.0, None), (3, 5, 99.0, None)])
    found = valuation.company_valuation(table(spark, STOCK_UNIVERSE_RAW, rows), prices, assets(spark, ("stock", "A"), ("stock", "B"), ("crypto", "A")))
    got = {r.symbol: tuple(r)[1:] for r in found.collect()}
    assert got == {"A": ("Ore", 10.0, 200.0, 20.0, 25.0, pytest.approx(-0.2)), "B": ("Ore", 7.0, 300.0, 30.0, 25.0, pytest.approx(0.2)), "E": ("Unknown", None, 40.0, 4.0, 4.0, 0.0)}
