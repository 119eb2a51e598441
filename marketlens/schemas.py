"""Declared schemas of every input, warehouse table and result. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}

# Landing feeds, as the pollers deliver them.
CRYPTO_TICKERS = _schema(
    "ingestion_time timestamp, id string, symbol string, name string, rank int, "
    "price_usd double, volume_24h_usd double, market_cap_usd double, percent_change_24h double"
)
STOCK_OHLCV = _schema(
    "ingestion_time timestamp, symbol string, name string, datetime timestamp, "
    "open_price double, high_price double, low_price double, close_price double, "
    "volume bigint, volume_usd double, return_24h double"
)
# The company export: sixteen columns bound by position.
STOCK_UNIVERSE_RAW = _schema(
    "exchange string, symbol string, shortname string, longname string, sector string, "
    "industry string, currentprice double, marketcap double, ebitda double, "
    "revenuegrowth double, city string, state string, country string, "
    "fulltimeemployees double, longbusinesssummary string, weight double"
)
STOCK_BARS = _schema(
    "fetch_id bigint, fetched_at timestamp, symbol string, datetime timestamp, "
    "open double, high double, low double, close double, adj_close double, volume double"
)
STOCK_QUOTES = _schema(
    "fetch_id bigint, fetched_at timestamp, symbol string, regular_market_price string, "
    "regular_market_volume string, regular_market_change_percent string"
)
SNAPSHOT_PAYLOADS = _schema("key string, written_at timestamp, payload string")
WAREHOUSE_ASSETS = _schema("asset_id bigint, asset_type string, symbol string, name string")

INPUT_SCHEMAS = {
    "crypto_tickers": CRYPTO_TICKERS,
    "stock_ohlcv": STOCK_OHLCV,
    "stock_universe_raw": STOCK_UNIVERSE_RAW,
    "stock_bars": STOCK_BARS,
    "stock_quotes": STOCK_QUOTES,
    "snapshot_payloads": SNAPSHOT_PAYLOADS,
    "warehouse_assets": WAREHOUSE_ASSETS,
}

# Warehouse tables.
STOCK_UNIVERSE = _schema("symbol string, name string, marketcap double")
ASSET_DIM = WAREHOUSE_ASSETS
# Private columns kept beside the dimension so that a later load can tell whether its
# name is newer than the stored one: ingestion time, rank, coin id and bar time of the
# stage row that supplied the name.
ASSET_DIM_STORED = _schema(
    "asset_id bigint, asset_type string, symbol string, name string, "
    "_name_ingestion_time timestamp, _name_rank int, _name_coin_id string, _name_datetime timestamp"
)
INTRADAY_FACT = _schema(
    "asset_id bigint, snapshot_ts timestamp, close_price double, volume double, "
    "volume_usd double, return_24h double"
)
# The stored fact table adds the UTC date partition and the ordering keys of the stage
# row that supplied each fact, so that merges from any order of loads agree.
INTRADAY_FACT_STORED = _schema(
    "asset_id bigint, snapshot_ts timestamp, close_price double, volume double, "
    "volume_usd double, return_24h double, _feed string, _ingestion_time timestamp, "
    "_rank int, _coin_id string, snapshot_date date, asset_bucket int"
)
DAILY_FACT = _schema(
    "asset_id bigint, price_date date, close_price double, volume double, "
    "volume_usd double, return_1d double"
)
# The stored daily table also keeps the time of the day's last snapshot.
DAILY_FACT_STORED = _schema(
    "asset_id bigint, price_date date, close_price double, volume double, "
    "volume_usd double, return_1d double, last_snapshot_ts timestamp, asset_bucket int"
)

# Stage loads whose assets are in the dimension, by folder and mark.
DIM_LOADS = _schema("load string")

# Runs of large moves within one UTC date, and the alerts they make up.
DAILY_RUNS = _schema(
    "asset_id bigint, started_at timestamp, last_at timestamp, snapshots bigint, peak_return double, "
    "from_first boolean, to_last boolean, counted boolean, price_date date, asset_bucket int"
)
MOVE_ALERTS = _schema(
    "asset_id bigint, started_at timestamp, last_at timestamp, snapshots bigint, peak_return double, is_open boolean"
)

# Results.
MOVERS = _schema(
    "asset_type string, symbol string, name string, return_1d double, volume_usd double"
)
MOVERS_ALL = _schema(
    "asset_type string, symbol string, name string, return_1d double, volume_usd double, "
    "signed_return double"
)
STORED_MOVERS = _schema(
    "scope string, asset_type string, symbol string, name string, return_1d double, "
    "volume_usd double, signed_return double"
)
PRICE_SERIES = _schema(
    "asset_type string, symbol string, name string, snapshot_ts timestamp, "
    "close_price double, volume double, volume_usd double"
)
STOCK_RECORD = _schema(
    "fetch_id bigint, symbol string, name string, datetime string, open double, high double, "
    "low double, close double, volume bigint, volume_usd double, return_24h double"
)
