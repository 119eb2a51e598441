"""Properties: merging micro-batches in any split equals one pick over all rows."""

from datetime import datetime, timedelta, timezone
from itertools import zip_longest

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.config import DEFAULT_AS_OF
from marketlens.operators import dimension, facts
from marketlens.schemas import CRYPTO_TICKERS, STOCK_OHLCV, WAREHOUSE_ASSETS

BASE = datetime(2026, 6, 1, 14, 0, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

stock_row = st.tuples(
    st.sampled_from(["AAA", "BBB", "AAA "]),          # a blank-padded symbol is another asset
    st.sampled_from([0, 5, 24 * 60]),                  # bar start, minutes after BASE
    st.integers(min_value=0, max_value=40),            # arrival, minutes after the bar
    st.sampled_from([None, 1.0, 2.0, float("nan")]),   # close
    st.sampled_from([None, "Aaa", "Bbb"]),             # name
)
coin_row = st.tuples(
    st.sampled_from(["BTC", "ETH"]),
    st.integers(min_value=0, max_value=3),             # poll, in ten-minute steps
    st.sampled_from(["btc", "btc-2", "eth"]),          # coin id; two ids can share a symbol
    st.sampled_from([None, 1, 2]),                     # rank
    st.sampled_from([None, 0.0, 5.0]),                 # price
)


def _stock_df(spark, rows):
    data = [(BASE + timedelta(minutes=b + a), s, n, BASE + timedelta(minutes=b), 1.0, 1.0, 1.0, c, 1, 1.0, 0.0)
            for s, b, a, c, n in rows]
    return spark.createDataFrame(data, STOCK_OHLCV)


def _coin_df(spark, rows):
    data = [(BASE + timedelta(minutes=10 * p), i, s, s.lower(), r, pr, 100.0, None, 1.0)
            for s, p, i, r, pr in rows]
    return spark.createDataFrame(data, CRYPTO_TICKERS)


def _chunks(rows, cuts):
    points = sorted({c % (len(rows) + 1) for c in cuts})
    bounds = [0, *points, len(rows)]
    return [rows[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]


def _dim(spark):
    return spark.createDataFrame([(1, "stock", "AAA", "x"), (2, "stock", "BBB", "y"), (3, "stock", "AAA ", "z"),
                                  (4, "crypto", "BTC", "b"), (5, "crypto", "ETH", "e")], WAREHOUSE_ASSETS)


def _rows(df):
    return sorted((tuple(str(x) for x in r) for r in df.collect()))


@SETTINGS
@given(stock=st.lists(stock_row, min_size=1, max_size=10), coins=st.lists(coin_row, min_size=1, max_size=8),
       cuts=st.lists(st.integers(min_value=0, max_value=20), max_size=3))
def test_fact_merges_commute(spark, stock, coins, cuts):
    dim = _dim(spark)

    def fact_rows(s_rows, c_rows):
        out = facts.with_partitions(
            facts.stock_fact_rows(_stock_df(spark, s_rows), dim, DEFAULT_AS_OF, None).unionByName(
                facts.crypto_fact_rows(_coin_df(spark, c_rows), dim, DEFAULT_AS_OF, None)), 4)
        return out.select(*facts.STORED)

    whole = fact_rows(stock, coins)
    merged = None
    for s_part, c_part in zip_longest(_chunks(stock, cuts), _chunks(coins, cuts), fillvalue=[]):
        part = fact_rows(s_part, c_part)
        merged = part if merged is None else facts.merge_facts(merged, part, "newest")
    assert _rows(facts.public(merged)) == _rows(facts.public(whole))


@SETTINGS
@given(stock=st.lists(stock_row, min_size=1, max_size=10), cuts=st.lists(st.integers(min_value=0, max_value=20),
                                                                          max_size=3))
def test_name_merges_commute(spark, stock, cuts):
    start = dimension.with_private_columns(spark.createDataFrame([], WAREHOUSE_ASSETS))
    whole = dimension.upsert_asset_dim(start, dimension.seen_assets(None, _stock_df(spark, stock)), "newest")
    acc = start
    for part in _chunks(stock, cuts):
        acc = dimension.upsert_asset_dim(acc, dimension.seen_assets(None, _stock_df(spark, part)), "newest")
    assert _names(acc) == _names(whole)


def _names(dim):
    return sorted((r["asset_type"], r["symbol"], str(r["name"])) for r in dim.collect())
