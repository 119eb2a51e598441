"""Outliers, performance and move alerts, with results worked out by hand and against plain loops."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest

from marketlens.operators import alerts, performance, ticks
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import CRYPTO_TICKERS, DAILY_FACT, INTRADAY_FACT, STOCK_OHLCV, WAREHOUSE_ASSETS
from marketlens.storage import new_root
from marketlens.streaming import run_streaming_load

START = datetime(2026, 11, 1, 21, tzinfo=timezone.utc)


def dim(spark, *symbols):
    return spark.createDataFrame([(n, "stock", s, s.lower()) for n, s in enumerate(symbols, 1)], WAREHOUSE_ASSETS)


def facts(spark, closes, asset=1, returns=None):
    """A fact an hour, so that a few of them cross midnight."""
    returns = returns or [None] * len(closes)
    rows = [(asset, START + timedelta(hours=n), c, None, None, r) for n, (c, r) in enumerate(zip(closes, returns))]
    return spark.createDataFrame(rows, INTRADAY_FACT)


def hours(rows, column="snapshot_ts"):
    return [round((r[column].replace(tzinfo=timezone.utc) - START).total_seconds() / 3600) for r in rows]


def test_spikes_and_impossible_prices(spark):
    nan, inf = float("nan"), float("inf")
    closes = [500.0, 10.0, 10.0, 0.0, 13.0, None, 10.0, 10.0, 8.0, 10.0, 20.0, 20.0, nan, -1.0, inf, 20.0, 90.0]
    found = ticks.price_outliers(facts(spark, closes), dim(spark, "AAA")).orderBy("snapshot_ts").collect()
    assert [(h, r.reason) for h, r in zip(hours(found), found)] == [(3, "invalid"), (4, "spike"), (8, "spike"), (12, "invalid"), (13, "invalid"), (14, "invalid")]
    spike = found[1]
    assert (spike.symbol, spike.previous_close, spike.next_close) == ("AAA", 10.0, 10.0)
    assert found[0].previous_close is None and found[0].next_close is None


def test_a_jump_of_exactly_the_limit_is_none(spark):
    assert ticks.price_outliers(facts(spark, [10.0, 15.0, 10.0]), dim(spark, "AAA"), jump=0.5).count() == 0


def test_changes_and_worst_fall(spark):
    last = date(2026, 11, 30)
    prices = [(95, 50.0), (90, 100.0), (60, 200.0), (31, 200.0), (29, 50.0), (8, 50.0), (6, 150.0), (0, 100.0)]
    rows = [(1, last - timedelta(days=n), c, None, None, None) for n, c in prices]
    rows += [(1, last + timedelta(days=1), float("nan"), None, None, None), (1, last + timedelta(days=2), 0.0, None, None, None)]
    rows += [(2, last - timedelta(days=n), 10.0 - n, None, None, None) for n in range(3)] + [(3, last, None, None, None, None)]
    found = {r.symbol: r for r in performance.asset_performance(spark.createDataFrame(rows, DAILY_FACT), dim(spark, "AAA", "BBB", "CCC")).collect()}
    assert set(found) == {"AAA", "BBB"}
    a, b = found["AAA"], found["BBB"]
    assert (a.last_date, a.last_close, a.change_7d, a.change_30d, a.change_90d) == (last, 100.0, 1.0, -0.5, 0.0)
    assert (a.max_drawdown, a.peak_date, a.trough_date) == (-0.75, last - timedelta(days=60), last - timedelta(days=29))
    assert (b.change_7d, b.max_drawdown, b.peak_date, b.trough_date) == (None, 0.0, last - timedelta(days=2), last - timedelta(days=2))


def plain_alerts(moves, threshold=0.05):
    """Runs of (time, return) by a plain loop."""
    result, run = [], []
    counted = [(t, r) for t, r in sorted(moves) if r is not None and r == r]
    for n, (t, r) in enumerate(counted):
        if abs(r) >= threshold:
            run.append((t, r))
        if run and (abs(r) < threshold or n == len(counted) - 1):
            result.append((run[0][0], run[-1][0], len(run), max((abs(x), x) for _, x in run)[1], abs(r) >= threshold))
            run = []
    return result


def test_alerts_join_over_midnight_and_over_days_without_returns(spark):
    nan = float("nan")
    returns = [0.1, -0.2, 0.05, 0.2, -0.2, nan, 0.01, None, 0.06] + [None] * 30 + [-0.07, 0.02] + [None] * 30 + [0.0, 0.5]
    found = alerts.move_alerts(facts(spark, [1.0] * len(returns), returns=returns)).orderBy("started_at").collect()
    got = list(zip(hours(found, "started_at"), hours(found, "last_at"), [r.snapshots for r in found], [r.peak_return for r in found], [r.is_open for r in found]))
    assert got == plain_alerts(list(enumerate(returns))) == [(0, 4, 5, 0.2, False), (8, 39, 2, -0.07, False), (72, 72, 1, 0.5, True)]


@pytest.mark.parametrize("order", [1, 2])
def test_any_split_and_order_of_polls_gives_the_same_alerts(spark, tmp_path, order):
    chance = random.Random(7)
    bars = [(START + timedelta(hours=n), chance.choice([0.1, 0.1, -0.3, 0.01, None])) for n in range(60)]
    polls = [("AAA", n, t, r) for n, (t, r) in enumerate(bars)] + [("AAA", 99, bars[5][0], 0.2), ("BBB", 99, START, 0.4), ("AAA", 100, bars[30][0], 0.0)]
    random.Random(order).shuffle(polls)
    (tmp_path / "crypto").mkdir()
    spark.createDataFrame([], CRYPTO_TICKERS).write.mode("overwrite").parquet(f"{tmp_path}/crypto")
    wh = Warehouse(spark, new_root(spark, "alerts"), buckets=2)
    for part in range(3):  # each run starts anew from the checkpoint
        rows = [(START + timedelta(days=9, minutes=n), s, s, t, 1.0, 1.0, 1.0, 1.0, 1, 1.0, r) for s, n, t, r in polls[part::3]]
        spark.createDataFrame(rows, STOCK_OHLCV).coalesce(1).write.mode("append").parquet(f"{tmp_path}/stock")
        run_streaming_load(wh, f"{tmp_path}/crypto", f"{tmp_path}/stock", f"{tmp_path}/checkpoint", alert_from=0.05)
    final = dict(bars) | {bars[5][0]: 0.2, bars[30][0]: 0.0}
    names = {r.asset_id: r.symbol for r in wh.dim().collect()}
    found = {"AAA": [], "BBB": []}
    for r in wh.alerts().orderBy("started_at").collect():
        found[names[r.asset_id]].append((r.started_at.replace(tzinfo=timezone.utc), r.last_at.replace(tzinfo=timezone.utc), r.snapshots, r.peak_return, r.is_open))
    assert found == {"AAA": plain_alerts(list(final.items())), "BBB": [(START, START, 1, 0.4, True)]}
