"""Reference SQL of the jobs, in DuckDB's dialect, over the landed tables as views.

Each constant states what a job in `marketlens.plans.jobs` returns, written independently
of the DataFrame plan so that tests can compare the two. The views carry the landed
tables' names: crypto_tickers, stock_ohlcv, stock_universe_raw, stock_bars, stock_quotes,
snapshot_payloads and warehouse_assets. Parameters are the jobs' defaults.
"""

from __future__ import annotations

# Default clock, load time and ranges, as SQL literals.
AS_OF = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"
LOAD_TIME = "TIMESTAMPTZ '2026-12-03 00:00:00+00'"
WEEK_BEFORE = "TIMESTAMPTZ '2026-11-24 00:00:00+00'"
WINDOW_START = "TIMESTAMPTZ '2026-11-30 23:50:00+00'"
WEEK = "INTERVAL '168 hours'"
SPACE = r"[ \t\n\x0B\f\r]"
NUMERIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _utc_date(ts: str) -> str:
    return f"CAST(({ts}) AT TIME ZONE 'UTC' AS DATE)"


def _real(col: str) -> str:
    # NaN is tested through its text form: DuckDB's Parquet filter pushdown misses NaN.
    return f"({col} IS NOT NULL AND lower(CAST({col} AS VARCHAR)) NOT IN ('nan', '-nan'))"


def _numeric(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({trimmed}, '{NUMERIC}') THEN CAST({trimmed} AS DOUBLE) END)"


STAGE = f"""
stage_crypto AS (
  SELECT COALESCE(ingestion_time, {LOAD_TIME}) AS ingestion_time, id, symbol, name, rank, price_usd,
         volume_24h_usd, market_cap_usd, percent_change_24h
  FROM crypto_tickers WHERE id IS NOT NULL AND symbol IS NOT NULL
),
stage_stock AS (
  SELECT COALESCE(ingestion_time, {LOAD_TIME}) AS ingestion_time, symbol, name, datetime, open_price,
         high_price, low_price, close_price, volume, volume_usd, return_24h
  FROM stock_ohlcv WHERE symbol IS NOT NULL AND datetime IS NOT NULL
)"""

DIM = STAGE + """,
seen AS (
  SELECT asset_type, symbol, name FROM (
    SELECT 'crypto' AS asset_type, symbol, name,
           row_number() OVER (PARTITION BY symbol ORDER BY ingestion_time DESC, rank ASC NULLS LAST,
                              id ASC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM stage_crypto
    UNION ALL
    SELECT 'stock' AS asset_type, symbol, name,
           row_number() OVER (PARTITION BY symbol ORDER BY ingestion_time DESC, datetime DESC NULLS LAST,
                              name ASC NULLS LAST) AS rn
    FROM stage_stock
  ) WHERE rn = 1
),
dim AS (
  SELECT w.asset_id, w.asset_type, w.symbol,
         CASE WHEN s.symbol IS NULL THEN w.name ELSE s.name END AS name
  FROM warehouse_assets w LEFT JOIN seen s ON s.asset_type = w.asset_type AND s.symbol = w.symbol
  UNION ALL
  SELECT (SELECT COALESCE(MAX(asset_id), 0) FROM warehouse_assets)
           + row_number() OVER (ORDER BY s.asset_type, s.symbol) AS asset_id,
         s.asset_type, s.symbol, s.name
  FROM seen s
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_assets w WHERE w.asset_type = s.asset_type AND w.symbol = s.symbol)
)"""

CRYPTO_FACTS = """
crypto_facts AS (
  SELECT asset_id, snapshot_ts, close_price, volume, volume_usd, return_24h FROM (
    SELECT d.asset_id, c.ingestion_time AS snapshot_ts, c.price_usd AS close_price,
           CASE WHEN c.price_usd IS NULL OR c.price_usd = 0 THEN NULL
                ELSE c.volume_24h_usd / c.price_usd END AS volume,
           c.volume_24h_usd AS volume_usd, c.percent_change_24h / 100.0 AS return_24h,
           row_number() OVER (PARTITION BY d.asset_id, c.ingestion_time
                              ORDER BY c.rank ASC NULLS LAST, c.id ASC NULLS LAST, c.price_usd DESC NULLS LAST,
                                       c.volume_24h_usd DESC NULLS LAST, c.percent_change_24h DESC NULLS LAST) AS rn
    FROM stage_crypto c JOIN dim d ON d.asset_type = 'crypto' AND d.symbol = c.symbol
  ) WHERE rn = 1
)"""

STOCK_FACTS = """
stock_facts AS (
  SELECT asset_id, snapshot_ts, close_price, volume, volume_usd, return_24h FROM (
    SELECT d.asset_id, s.datetime AS snapshot_ts, s.close_price, CAST(s.volume AS DOUBLE) AS volume,
           s.volume_usd, s.return_24h,
           row_number() OVER (PARTITION BY d.asset_id, s.datetime
                              ORDER BY s.ingestion_time DESC, s.close_price DESC NULLS LAST,
                                       s.volume DESC NULLS LAST, s.volume_usd DESC NULLS LAST,
                                       s.return_24h DESC NULLS LAST) AS rn
    FROM stage_stock s JOIN dim d ON d.asset_type = 'stock' AND d.symbol = s.symbol
  ) WHERE rn = 1
)"""

FACTS = DIM + "," + CRYPTO_FACTS + "," + STOCK_FACTS + """,
facts AS (SELECT * FROM crypto_facts UNION ALL SELECT * FROM stock_facts),
named AS (SELECT f.*, a.asset_type, a.symbol, a.name FROM facts f JOIN dim a USING (asset_id))"""


def _daily(source: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT asset_id, price_date, close_price, volume, volume_usd, return_24h AS return_1d FROM (
    SELECT *, {_utc_date('snapshot_ts')} AS price_date,
           row_number() OVER (PARTITION BY asset_id, {_utc_date('snapshot_ts')} ORDER BY snapshot_ts DESC) AS rn
    FROM {source}
  ) WHERE rn = 1
)"""


DAILY = FACTS + "," + _daily("facts", "daily") + "," + _daily(
    f"(SELECT * FROM facts WHERE snapshot_ts <= {AS_OF})", "daily_as_of") + """,
latest_daily AS (
  SELECT d.asset_id, a.asset_type, a.symbol, a.name, d.return_1d, d.volume_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY price_date DESC) AS rn FROM daily_as_of
  ) d JOIN dim a USING (asset_id)
  WHERE d.rn = 1 AND {real_return}
),
movers_crypto AS (
  SELECT asset_type, symbol, name, return_1d, volume_usd FROM latest_daily WHERE asset_type = 'crypto'
  ORDER BY abs(return_1d) DESC, symbol LIMIT 10
),
movers_stock AS (
  SELECT asset_type, symbol, name, return_1d, volume_usd FROM latest_daily WHERE asset_type = 'stock'
  ORDER BY abs(return_1d) DESC, symbol LIMIT 10
),
movers_all AS (
  SELECT asset_type, symbol, name, return_1d, volume_usd,
         CASE WHEN asset_type = 'crypto' THEN return_1d ELSE 0.0 - return_1d END AS signed_return
  FROM latest_daily ORDER BY abs(return_1d) DESC, asset_type, symbol LIMIT 10
),
scoped AS (
  SELECT 'crypto' AS scope, asset_type, symbol, name, return_1d, volume_usd,
         CAST(NULL AS DOUBLE) AS signed_return FROM movers_crypto
  UNION ALL
  SELECT 'stock', asset_type, symbol, name, return_1d, volume_usd, CAST(NULL AS DOUBLE) FROM movers_stock
  UNION ALL
  SELECT 'all', asset_type, symbol, name, return_1d, volume_usd, signed_return FROM movers_all
),
history AS (
  SELECT price_date, CAST(position AS INTEGER) AS position, asset_type, symbol, name, return_1d, volume_usd FROM (
    SELECT d.price_date, a.asset_type, a.symbol, a.name, d.return_1d, d.volume_usd,
           row_number() OVER (PARTITION BY d.price_date
                              ORDER BY abs(d.return_1d) DESC, a.asset_type, a.symbol) AS position
    FROM daily_as_of d JOIN dim a USING (asset_id)
    WHERE {real_return}
  ) WHERE position <= 10
),
bias AS (
  SELECT asset_type, count(*) AS n FROM scoped
  WHERE scope = 'all' AND return_1d > 0 AND {real_bias} GROUP BY asset_type
)""".format(real_return=_real("d.return_1d"), real_bias=_real("return_1d"))

SERIES = FACTS + f""",
stats AS (
  SELECT asset_id, asset_type, max(snapshot_ts) AS last_ts,
         bool_or(snapshot_ts BETWEEN {WEEK_BEFORE} AND {AS_OF}) AS hit
  FROM named GROUP BY asset_id, asset_type
),
bounds AS (
  SELECT asset_id, (NOT hit AND asset_type = 'stock') AS falls_back,
         CASE WHEN NOT hit AND asset_type = 'stock' THEN last_ts - {WEEK} ELSE {WEEK_BEFORE} END AS range_from,
         CASE WHEN NOT hit AND asset_type = 'stock' THEN last_ts ELSE {AS_OF} END AS range_to
  FROM stats
),
bulk AS (
  SELECT n.asset_id, n.asset_type, n.symbol, n.name, n.snapshot_ts, n.close_price, n.volume, n.volume_usd,
         b.falls_back, b.range_from, b.range_to
  FROM named n JOIN bounds b USING (asset_id)
  WHERE n.snapshot_ts BETWEEN b.range_from AND b.range_to
)"""

STAGE_ONLY = "WITH " + STAGE

ALL: dict[str, str] = {}


def _add(name: str, ctes: str, body: str) -> str:
    sql = f"WITH {ctes}\n{body}"
    ALL[name] = sql
    return sql


# Stage and landing tables --------------------------------------------------------------
STAGE_CRYPTO_APPEND_SQL = _add("stage_crypto_append", STAGE, "SELECT * FROM stage_crypto")
STAGE_STOCK_APPEND_SQL = _add("stage_stock_append", STAGE, "SELECT * FROM stage_stock")
STREAM_STAGE_CRYPTO_SQL = _add("stream_stage_crypto", STAGE, "SELECT * FROM stage_crypto")
STREAM_STAGE_STOCK_SQL = _add("stream_stage_stock", STAGE, "SELECT * FROM stage_stock")

STAGE_FRESHNESS_SQL = _add("stage_freshness", STAGE, f"""
SELECT feed, max(CASE WHEN ingestion_time <= {AS_OF} THEN ingestion_time END) AS latest_ingestion,
       count(*) FILTER (WHERE ingestion_time > {WINDOW_START} AND ingestion_time <= {AS_OF}) AS window_rows,
       count(*) FILTER (WHERE ingestion_time > {AS_OF}) AS future_rows,
       count(*) AS total_rows
FROM (SELECT 'crypto' AS feed, ingestion_time FROM stage_crypto
      UNION ALL SELECT 'stock', ingestion_time FROM stage_stock)
GROUP BY feed""")


def _dupes(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows")


STAGE_DUPLICATES_SQL = "SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (\n" + \
    "\nUNION ALL\n".join(_dupes(t) for t in ["crypto_tickers", "stock_ohlcv", "stock_universe_raw",
                                              "stock_bars", "stock_quotes", "snapshot_payloads"]) + "\n)"
ALL["stage_duplicates"] = STAGE_DUPLICATES_SQL

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'stock_universe_raw' AS table_name, 'symbol_not_null' AS constraint_name,
       (SELECT count(*) FROM stock_universe_raw WHERE symbol IS NULL) AS violations
UNION ALL SELECT 'stock_universe_raw', 'symbol_unique',
       (SELECT count(symbol) - count(DISTINCT symbol) FROM stock_universe_raw)
UNION ALL SELECT 'crypto_tickers', 'id_not_null', (SELECT count(*) FROM crypto_tickers WHERE id IS NULL)
UNION ALL SELECT 'crypto_tickers', 'symbol_not_null', (SELECT count(*) FROM crypto_tickers WHERE symbol IS NULL)
UNION ALL SELECT 'stock_ohlcv', 'symbol_not_null', (SELECT count(*) FROM stock_ohlcv WHERE symbol IS NULL)
UNION ALL SELECT 'stock_ohlcv', 'datetime_not_null', (SELECT count(*) FROM stock_ohlcv WHERE datetime IS NULL)
UNION ALL SELECT 'warehouse_assets', 'asset_id_not_null',
       (SELECT count(*) FROM warehouse_assets WHERE asset_id IS NULL)
UNION ALL SELECT 'warehouse_assets', 'asset_id_unique',
       (SELECT count(asset_id) - count(DISTINCT asset_id) FROM warehouse_assets)
UNION ALL SELECT 'warehouse_assets', 'asset_type_check',
       (SELECT count(*) FROM warehouse_assets WHERE asset_type IS NULL OR asset_type NOT IN ('crypto', 'stock'))
UNION ALL SELECT 'warehouse_assets', 'type_symbol_unique',
       (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT asset_type, symbol FROM warehouse_assets
                                                WHERE asset_type IS NOT NULL AND symbol IS NOT NULL))
        FROM warehouse_assets WHERE asset_type IS NOT NULL AND symbol IS NOT NULL)"""
ALL["constraint_violations"] = CONSTRAINT_VIOLATIONS_SQL

LATEST_CRYPTO_SQL = _add("latest_crypto", STAGE, f"""
SELECT * FROM stage_crypto
WHERE ingestion_time = (SELECT max(ingestion_time) FROM stage_crypto WHERE ingestion_time <= {AS_OF})""")
LATEST_STOCK_SQL = _add("latest_stock", STAGE, f"""
SELECT * FROM stage_stock
WHERE ingestion_time = (SELECT max(ingestion_time) FROM stage_stock WHERE ingestion_time <= {AS_OF})""")
STREAM_LATEST_BATCH_SQL = _add("stream_latest_batch", STAGE, f"""
SELECT 'crypto' AS feed, symbol, name, ingestion_time, price_usd AS price FROM stage_crypto
WHERE ingestion_time = (SELECT max(ingestion_time) FROM stage_crypto WHERE ingestion_time <= {AS_OF})
UNION ALL
SELECT 'stock', symbol, name, ingestion_time, close_price FROM stage_stock
WHERE ingestion_time = (SELECT max(ingestion_time) FROM stage_stock WHERE ingestion_time <= {AS_OF})""")

_CRYPTO_COLS = "ingestion_time, id, symbol, name, rank, price_usd, volume_24h_usd, market_cap_usd, percent_change_24h"
_STOCK_COLS = ("ingestion_time, symbol, name, datetime, open_price, high_price, low_price, close_price, volume, "
               "volume_usd, return_24h")


def _asc(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


LATEST_CRYPTO_PER_SYMBOL_SQL = _add("latest_crypto_per_symbol", STAGE, f"""
SELECT {_CRYPTO_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingestion_time DESC, rank ASC NULLS LAST,
                               id ASC NULLS LAST, {_asc(_CRYPTO_COLS)}) AS rn
  FROM stage_crypto WHERE ingestion_time <= {AS_OF}
) WHERE rn = 1""")
LATEST_STOCK_PER_SYMBOL_SQL = _add("latest_stock_per_symbol", STAGE, f"""
SELECT {_STOCK_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingestion_time DESC, datetime DESC NULLS LAST,
                               {_asc(_STOCK_COLS)}) AS rn
  FROM stage_stock WHERE ingestion_time <= {AS_OF}
) WHERE rn = 1""")

BAR_REVISION_STATS_SQL = _add("bar_revision_stats", STAGE, """
SELECT symbol, datetime, count(*) AS rows,
       count(DISTINCT (name, open_price, high_price, low_price, close_price, volume, volume_usd, return_24h))
         AS versions,
       min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion,
       first(close_price ORDER BY ingestion_time DESC, close_price DESC NULLS LAST) AS kept_close
FROM stage_stock GROUP BY symbol, datetime""")

LATE_BARS_SQL = _add("late_bars", STAGE, f"""
SELECT {_utc_date('ingestion_time')} AS ingest_date, count(*) AS late_rows,
       count(DISTINCT (symbol, datetime)) AS late_bars,
       max((epoch_us(ingestion_time) - epoch_us(datetime)) // 1000000) AS max_lag_seconds
FROM stage_stock WHERE epoch_us(ingestion_time) - epoch_us(datetime) > CAST(345600000000 AS BIGINT)
GROUP BY 1 ORDER BY 1""")

COIN_ID_COLLISIONS_SQL = _add("coin_id_collisions", STAGE, """
SELECT symbol, count(DISTINCT id) AS ids,
       (SELECT count(*) FROM (SELECT ingestion_time FROM stage_crypto c2 WHERE c2.symbol = c.symbol
                              GROUP BY ingestion_time HAVING count(DISTINCT id) >= 2)) AS shared_polls
FROM stage_crypto c GROUP BY symbol HAVING count(DISTINCT id) > 1""")

# Dimension, facts and daily closes -------------------------------------------------------
ASSET_DIM_UPSERT_SQL = _add("asset_dim_upsert", DIM, "SELECT asset_id, asset_type, symbol, name FROM dim")
ASSETS_CRYPTO_SQL = _add("assets_crypto", DIM,
                         "SELECT asset_type, symbol, name FROM dim WHERE asset_type = 'crypto' ORDER BY symbol")
ASSETS_STOCK_SQL = _add("assets_stock", DIM,
                        "SELECT asset_type, symbol, name FROM dim WHERE asset_type = 'stock' ORDER BY symbol")
ASSETS_ALL_SQL = _add("assets_all", DIM, "SELECT asset_type, symbol, name FROM dim ORDER BY asset_type, symbol")
SHARED_SYMBOLS_SQL = _add("shared_symbols", DIM, """
SELECT c.symbol, c.asset_id AS crypto_id, s.asset_id AS stock_id, c.name AS crypto_name, s.name AS stock_name
FROM dim c JOIN dim s ON c.symbol = s.symbol AND c.asset_type = 'crypto' AND s.asset_type = 'stock'""")
ASSET_NAME_CONFLICTS_SQL = _add("asset_name_conflicts", DIM, """
SELECT r.asset_type, r.symbol, count(DISTINCT {'n': r.name}) AS names, count(*) AS rows, d.name AS chosen_name
FROM (SELECT 'crypto' AS asset_type, symbol, name FROM stage_crypto
      UNION ALL SELECT 'stock', symbol, name FROM stage_stock) r
LEFT JOIN dim d ON d.asset_type = r.asset_type AND d.symbol = r.symbol
GROUP BY r.asset_type, r.symbol, d.name HAVING count(DISTINCT {'n': r.name}) > 1""")

CRYPTO_FACT_ROWS_SQL = _add("crypto_fact_rows", DIM + "," + CRYPTO_FACTS, "SELECT * FROM crypto_facts")
STOCK_FACT_ROWS_SQL = _add("stock_fact_rows", DIM + "," + STOCK_FACTS, "SELECT * FROM stock_facts")
INTRADAY_LOAD_SQL = _add("intraday_load", FACTS, "SELECT * FROM facts")
_BY_KEY = "SELECT asset_type, symbol, snapshot_ts, close_price, volume, volume_usd, return_24h FROM named"
INTRADAY_LOAD_STREAM_SQL = _add("intraday_load_stream", FACTS, _BY_KEY)
SPAN_START = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_REPLAY_STAGE = STAGE.replace(
    "FROM crypto_tickers WHERE", f"FROM crypto_tickers WHERE COALESCE(ingestion_time, {LOAD_TIME}) <= {LOAD_TIME} AND"
).replace(
    "FROM stock_ohlcv WHERE", f"FROM stock_ohlcv WHERE COALESCE(ingestion_time, {LOAD_TIME}) <= {LOAD_TIME} AND")
_REPLAY_FACTS = FACTS.replace(STAGE, _REPLAY_STAGE).replace(
    "FROM stage_crypto c JOIN dim d ON d.asset_type = 'crypto' AND d.symbol = c.symbol",
    f"FROM stage_crypto c JOIN dim d ON d.asset_type = 'crypto' AND d.symbol = c.symbol "
    f"WHERE c.ingestion_time > {SPAN_START}").replace(
    "FROM stage_stock s JOIN dim d ON d.asset_type = 'stock' AND d.symbol = s.symbol",
    f"FROM stage_stock s JOIN dim d ON d.asset_type = 'stock' AND d.symbol = s.symbol "
    f"WHERE s.ingestion_time > {SPAN_START}")
INTRADAY_LOAD_INCREMENTAL_SQL = _add("intraday_load_incremental", _REPLAY_FACTS, _BY_KEY)
DAILY_PRICE_FACT_SQL = _add("daily_price_fact", DAILY, "SELECT * FROM daily")
STREAM_DAILY_PRICE_FACT_SQL = _add("stream_daily_price_fact", DAILY, """
SELECT a.asset_type, a.symbol, d.price_date, d.close_price, d.volume, d.volume_usd, d.return_1d
FROM daily d JOIN dim a USING (asset_id)""")
WAREHOUSE_INTEGRITY_SQL = _add("warehouse_integrity", FACTS, """
SELECT 'asset_dim' AS table_name, 'asset_id_unique' AS check_name,
       (SELECT count(*) - count(DISTINCT asset_id) FROM dim) AS violations
UNION ALL SELECT 'asset_dim', 'type_symbol_unique',
       (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT asset_type, symbol FROM dim)) FROM dim)
UNION ALL SELECT 'asset_dim', 'asset_type_check',
       (SELECT count(*) FROM dim WHERE asset_type IS NULL OR asset_type NOT IN ('crypto', 'stock'))
UNION ALL SELECT 'intraday_price_fact', 'key_unique',
       (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT asset_id, snapshot_ts FROM facts)) FROM facts)
UNION ALL SELECT 'intraday_price_fact', 'key_not_null',
       (SELECT count(*) FROM facts WHERE asset_id IS NULL OR snapshot_ts IS NULL)
UNION ALL SELECT 'intraday_price_fact', 'orphan_facts',
       (SELECT count(*) FROM facts WHERE asset_id NOT IN (SELECT asset_id FROM dim))""")
ASSET_LAST_SEEN_SQL = _add("asset_last_seen", FACTS, f"""
SELECT d.asset_id, d.asset_type, d.symbol, max(f.snapshot_ts) AS last_snapshot_ts, count(f.asset_id) AS facts,
       COALESCE(bool_or(f.snapshot_ts BETWEEN {AS_OF} - {WEEK} AND {AS_OF}), false) AS in_last_7_days
FROM dim d LEFT JOIN facts f USING (asset_id) GROUP BY d.asset_id, d.asset_type, d.symbol""")

# Series and comparisons ------------------------------------------------------------------
_SERIES_COLS = "asset_type, symbol, name, snapshot_ts, close_price, volume, volume_usd"
PRICE_SERIES_BULK_SQL = _add("price_series_bulk", SERIES,
                             f"SELECT {_SERIES_COLS} FROM bulk ORDER BY asset_type, symbol, snapshot_ts")
PRICE_SERIES_SQL = _add("price_series", SERIES, f"""
SELECT {_SERIES_COLS} FROM bulk
WHERE asset_type = 'stock' AND symbol = (
  SELECT symbol FROM named WHERE asset_type = 'stock' GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
ORDER BY snapshot_ts""")
PRICE_SERIES_FALLBACK_SQL = _add("price_series_fallback", SERIES, f"""
SELECT {_SERIES_COLS}, range_from, range_to FROM bulk WHERE falls_back ORDER BY symbol, snapshot_ts""")
PRICE_SERIES_NESTED_SQL = _add("price_series_nested", SERIES, """
SELECT asset_type, symbol, name,
       list({'snapshot_ts': snapshot_ts, 'close_price': close_price, 'volume': volume, 'volume_usd': volume_usd}
            ORDER BY snapshot_ts) AS points
FROM bulk GROUP BY asset_type, symbol, name ORDER BY asset_type, symbol""")


def _rebased(asset_filter: str) -> str:
    return f"""
SELECT asset_type, symbol, name, snapshot_ts, (close_price / base) * 100.0 AS value
FROM (
  SELECT n.*, arg_min(n.close_price, n.snapshot_ts) OVER (PARTITION BY n.asset_id) AS base
  FROM named n
  WHERE n.snapshot_ts BETWEEN {WEEK_BEFORE} AND {AS_OF} AND n.close_price IS NOT NULL {asset_filter}
) WHERE base <> 0
ORDER BY asset_type, symbol, snapshot_ts"""


_WANTED = f"""
AND n.symbol IN (
  SELECT upper(regexp_replace(piece, '^{SPACE}+|{SPACE}+$', '', 'g')) FROM (
    SELECT unnest(string_split((SELECT string_agg(DISTINCT ' ' || lower(symbol) || ' ', ',') || ','
                                FROM warehouse_assets), ',')) AS piece)
  WHERE upper(regexp_replace(piece, '^{SPACE}+|{SPACE}+$', '', 'g')) <> '')"""
INDEXED_COMPARISON_SQL = _add("indexed_comparison", FACTS, _rebased(_WANTED))
INDEXED_COMPARISON_ALL_SQL = _add("indexed_comparison_all", FACTS, _rebased(""))

# Movers and panels -------------------------------------------------------------------------
TOP_MOVERS_CRYPTO_SQL = _add("top_movers_crypto", DAILY, "SELECT * FROM movers_crypto")
TOP_MOVERS_STOCK_SQL = _add("top_movers_stock", DAILY, "SELECT * FROM movers_stock")
TOP_MOVERS_ALL_SQL = _add("top_movers_all", DAILY, "SELECT * FROM movers_all")
TOP_MOVERS_GAINERS_SQL = _add("top_movers_gainers", DAILY, """
SELECT asset_type, symbol, name, return_1d, volume_usd FROM latest_daily WHERE return_1d > 0
ORDER BY return_1d DESC, asset_type, symbol LIMIT 10""")
TOP_MOVERS_LOSERS_SQL = _add("top_movers_losers", DAILY, """
SELECT asset_type, symbol, name, return_1d, volume_usd FROM latest_daily WHERE return_1d < 0
ORDER BY return_1d ASC, asset_type, symbol LIMIT 10""")
TOP_MOVERS_HISTORY_SQL = _add("top_movers_history", DAILY, "SELECT * FROM history ORDER BY price_date, position")
MOVER_PERSISTENCE_SQL = _add("mover_persistence", DAILY, """
SELECT asset_type, symbol, min(price_date) AS first_day, max(price_date) AS last_day, count(*) AS days,
       min(position) AS best_position
FROM (SELECT *, price_date - CAST(row_number() OVER (PARTITION BY asset_type, symbol ORDER BY price_date) AS INTEGER)
                AS run
      FROM history)
GROUP BY asset_type, symbol, run""")
ASSET_VOLATILITY_SQL = _add("asset_volatility", DAILY, f"""
SELECT a.asset_type, a.symbol, count(*) AS days, avg(d.return_1d) AS mean_return,
       stddev_samp(d.return_1d) AS volatility
FROM daily d JOIN dim a USING (asset_id)
WHERE d.price_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
  AND {_real("d.return_1d")}
GROUP BY a.asset_id, a.asset_type, a.symbol""")
SNAPSHOT_REFRESH_SQL = _add("snapshot_refresh", DAILY, "SELECT * FROM scoped")
STREAM_SNAPSHOT_REFRESH_SQL = _add("stream_snapshot_refresh", DAILY, "SELECT * FROM scoped")
MOVERS_LEADERBOARD_SQL = _add("movers_leaderboard", DAILY, """
SELECT scope, CAST(row_number() OVER (PARTITION BY scope ORDER BY return_1d DESC, asset_type, symbol) AS INTEGER)
         AS position,
       symbol, return_1d, CASE WHEN return_1d < 0 THEN 'down' ELSE 'up' END AS direction
FROM scoped ORDER BY scope, position""")
LIQUIDITY_MOMENTUM_SQL = _add("liquidity_momentum", DAILY, """
SELECT scope, symbol, return_1d, volume_usd FROM scoped WHERE scope IN ('crypto', 'stock')""")
VOLUME_WEIGHTS_SQL = _add("volume_weights", DAILY, """
SELECT scope, symbol, volume_usd,
       CASE WHEN sum(volume_usd) OVER (PARTITION BY scope) IS NULL
              OR sum(volume_usd) OVER (PARTITION BY scope) = 0 THEN NULL
            ELSE volume_usd / sum(volume_usd) OVER (PARTITION BY scope) END AS share
FROM (SELECT scope, symbol, sum(volume_usd) AS volume_usd FROM scoped
      WHERE scope IN ('crypto', 'stock') GROUP BY scope, symbol)""")
TYPE_BREAKDOWN_SQL = _add("type_breakdown", DAILY, """
SELECT asset_type, count(symbol) AS n FROM scoped WHERE scope = 'all' GROUP BY asset_type""")
MARKET_BIAS_SQL = _add("market_bias", DAILY, "SELECT asset_type, n FROM bias")
MARKET_BIAS_WIDE_SQL = _add("market_bias_wide", DAILY, """
SELECT (SELECT n FROM bias WHERE asset_type = 'crypto') AS crypto,
       (SELECT n FROM bias WHERE asset_type = 'stock') AS stock""")
MARKET_BIAS_DAILY_SQL = _add("market_bias_daily", DAILY, """
SELECT price_date, asset_type, count(*) AS n FROM history WHERE return_1d > 0
GROUP BY price_date, asset_type ORDER BY price_date, asset_type""")

# Universe and vendor downloads ---------------------------------------------------------------
UNIVERSE = """
universe AS (
  SELECT symbol, name, marketcap FROM (
    SELECT symbol, shortname AS name, marketcap,
           row_number() OVER (PARTITION BY symbol ORDER BY marketcap DESC NULLS LAST, shortname ASC NULLS LAST) AS rn
    FROM stock_universe_raw WHERE symbol IS NOT NULL
  ) WHERE rn = 1
)"""


def _top(n: int) -> str:
    return f"""
top_{n} AS (
  SELECT symbol, name, marketcap,
         CAST(row_number() OVER (ORDER BY marketcap DESC, symbol) AS INTEGER) AS rank
  FROM universe WHERE marketcap IS NOT NULL ORDER BY marketcap DESC, symbol LIMIT {n}
)"""


UNIVERSE_LOAD_SQL = _add("universe_load", UNIVERSE, "SELECT * FROM universe")
UNIVERSE_TOP_N_SQL = _add("universe_top_n", UNIVERSE + "," + _top(10), "SELECT symbol, name, rank FROM top_10")
UNIVERSE_COVERAGE_SQL = _add("universe_coverage", FACTS + "," + UNIVERSE + "," + _top(100), """
SELECT t.symbol, t.rank, t.marketcap, count(f.asset_id) AS facts, max(f.snapshot_ts) AS last_snapshot_ts
FROM top_100 t
LEFT JOIN dim d ON d.asset_type = 'stock' AND d.symbol = t.symbol
LEFT JOIN facts f ON f.asset_id = d.asset_id
GROUP BY t.symbol, t.rank, t.marketcap ORDER BY t.rank""")

QUOTES = f"""
quotes AS (
  SELECT fetch_id, symbol, fetched_at, {_numeric('regular_market_price')} AS price,
         {_numeric('regular_market_volume')} AS volume,
         {_numeric('regular_market_price')} * {_numeric('regular_market_volume')} AS volume_usd,
         {_numeric('regular_market_change_percent')} / 100.0 AS return_24h
  FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, symbol
                                 ORDER BY fetched_at DESC, regular_market_price ASC NULLS LAST,
                                          regular_market_volume ASC NULLS LAST,
                                          regular_market_change_percent ASC NULLS LAST) AS rn
    FROM stock_quotes
  ) WHERE rn = 1
)"""
BARS = """
last_bar AS (
  SELECT fetch_id, symbol, to_timestamp(floor(epoch_us(datetime) / 1000000)) AS datetime,
         open, high, low, close, CAST(trunc(volume) AS BIGINT) AS volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, symbol ORDER BY datetime DESC, close DESC, volume DESC) AS rn
    FROM stock_bars
    WHERE {complete}
  ) WHERE rn = 1
)""".replace("{complete}", " AND ".join(_real(c) for c in ["open", "high", "low", "close", "adj_close", "volume"]))
QUOTES_PARSE_SQL = _add("quotes_parse", QUOTES, "SELECT * FROM quotes")
LAST_COMPLETE_BAR_SQL = _add("last_complete_bar", BARS, "SELECT * FROM last_bar")
SNAPSHOT = UNIVERSE + "," + _top(10) + "," + QUOTES + "," + BARS + """,
snapshot AS (
  SELECT b.fetch_id, b.symbol, t.name, b.datetime, b.open, b.high, b.low, b.close, b.volume,
         q.volume_usd, q.return_24h
  FROM last_bar b JOIN top_10 t ON t.symbol = b.symbol
  LEFT JOIN quotes q ON q.fetch_id = b.fetch_id AND q.symbol = b.symbol
)"""
STOCK_SNAPSHOT_SQL = _add("stock_snapshot", SNAPSHOT, "SELECT * FROM snapshot")
STOCK_RECORDS_STAGE_SQL = _add("stock_records_stage", SNAPSHOT, f"""
SELECT {LOAD_TIME} AS ingestion_time, symbol, name, datetime, open AS open_price, high AS high_price,
       low AS low_price, close AS close_price, volume, volume_usd, return_24h
FROM snapshot""")

# Stored documents ------------------------------------------------------------------------------
_DOCS = """
docs AS (SELECT DISTINCT key, written_at, payload FROM snapshot_payloads WHERE key IN ({keys})),
elems AS (
  SELECT key, written_at, CAST(i - 1 AS INTEGER) AS position, json_extract(payload, '$[' || (i - 1) || ']') AS e
  FROM (SELECT *, generate_subscripts(CAST(json_extract(payload, '$[*]') AS JSON[]), 1) AS i
        FROM docs WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END)
  WHERE json_type(json_extract(payload, '$[' || (i - 1) || ']')) = 'OBJECT'
)"""


def _text(field: str) -> str:
    return f"(CASE WHEN json_type(e, '$.{field}') = 'VARCHAR' THEN json_extract_string(e, '$.{field}') END)"


def _num(field: str) -> str:
    return (f"(CASE WHEN json_type(e, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(e, '$.{field}') AS DOUBLE) "
            f"WHEN json_type(e, '$.{field}') = 'VARCHAR' THEN {_numeric(_text(field))} END)")


def _time(field: str, epoch_ms: bool) -> str:
    text = f"WHEN json_type(e, '$.{field}') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.{field}') AS TIMESTAMPTZ)"
    num = (f"WHEN json_type(e, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
           f"THEN epoch_ms(CAST(trunc(CAST(json_extract(e, '$.{field}') AS DOUBLE)) AS BIGINT)) AT TIME ZONE 'UTC' ") if epoch_ms else ""
    return f"(CASE {num}{text} END)"


SNAPSHOT_DECODE_LATEST_SQL = _add(
    "snapshot_decode_latest",
    _DOCS.format(keys="'asset:latest_batch:crypto', 'asset:latest_batch:stock'"), f"""
SELECT key, written_at, position, {_text('symbol')} AS symbol, {_text('name')} AS name,
       {_time('ingestion_time', False)} AS ingestion_time,
       CASE WHEN key = 'asset:latest_batch:stock' THEN {_time('datetime', True)} END AS datetime,
       CASE WHEN key = 'asset:latest_batch:stock' THEN {_num('close_price')} ELSE {_num('price_usd')} END AS price,
       CASE WHEN key = 'asset:latest_batch:stock' THEN {_num('volume_usd')} ELSE {_num('volume_24h_usd')} END
         AS volume_usd,
       CASE WHEN key = 'asset:latest_batch:stock' THEN {_num('return_24h')} ELSE {_num('percent_change_24h')} END
         AS change
FROM elems""")
SNAPSHOT_DECODE_MOVERS_SQL = _add(
    "snapshot_decode_movers",
    _DOCS.format(keys="'asset:top_movers:crypto', 'asset:top_movers:stock', 'asset:top_movers:all'"), f"""
SELECT key, written_at, position, scope, asset_type, symbol, name, return_1d, volume_usd,
       CASE WHEN scope = 'all' THEN CASE WHEN asset_type = 'crypto' THEN return_1d ELSE 0.0 - return_1d END END
         AS signed_return
FROM (SELECT key, written_at, position, split_part(key, ':', 3) AS scope, {_text('asset_type')} AS asset_type,
             {_text('symbol')} AS symbol, {_text('name')} AS name, {_num('return_1d')} AS return_1d,
             {_num('volume_usd')} AS volume_usd
      FROM elems)""")
SNAPSHOT_CURRENT_PAYLOADS_SQL = f"""
SELECT key, written_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at DESC, payload ASC NULLS LAST) AS rn
  FROM snapshot_payloads WHERE written_at <= {AS_OF}
) WHERE rn = 1"""
ALL["snapshot_current_payloads"] = SNAPSHOT_CURRENT_PAYLOADS_SQL
_WAIT = " Please wait a few minutes and refresh the dashboard."
SNAPSHOT_STATUS_SQL = f"""
WITH expected(key, message) AS (VALUES
  ('asset:latest_batch:crypto', 'Error loading crypto data from cache.{_WAIT}'),
  ('asset:latest_batch:stock', 'Error loading stocks data from cache.{_WAIT}'),
  ('asset:top_movers:crypto', 'Error loading crypto top movers from cache.{_WAIT}'),
  ('asset:top_movers:stock', 'Error loading stock top movers from cache.{_WAIT}'),
  ('asset:top_movers:all', 'Error loading all top movers from cache.{_WAIT}')),
current AS (
  SELECT key, bool_or(CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END) AS ok
  FROM snapshot_payloads p
  WHERE written_at <= {AS_OF}
    AND written_at = (SELECT max(written_at) FROM snapshot_payloads q WHERE q.key = p.key AND q.written_at <= {AS_OF})
  GROUP BY key
)
SELECT e.key, COALESCE(c.ok, false) AS ok, CASE WHEN COALESCE(c.ok, false) THEN NULL ELSE e.message END AS message
FROM expected e LEFT JOIN current c USING (key)"""
ALL["snapshot_status"] = SNAPSHOT_STATUS_SQL

UNIQUE_BARS = f"""
WITH unique_bars AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date_trunc('second', datetime)
                                 ORDER BY fetched_at DESC, close DESC, volume DESC) AS rn
    FROM stock_bars WHERE {" AND ".join(_real(c) for c in ["open", "high", "low", "close", "adj_close", "volume"])}
  ) WHERE rn = 1
)"""
OHLC = """arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low, arg_max(close, datetime) AS close,
       sum(volume) AS volume, count(*) AS bars"""
DAILY_BARS_SQL = f"""{UNIQUE_BARS}
SELECT symbol, {_utc_date('datetime')} AS price_date, {OHLC}
FROM unique_bars GROUP BY symbol, {_utc_date('datetime')}"""
ALL["daily_bars"] = DAILY_BARS_SQL
HOURLY_BARS_SQL = f"""{UNIQUE_BARS}
SELECT symbol, to_timestamp(floor(epoch(datetime) / 3600) * 3600) AS hour, {OHLC}
FROM unique_bars GROUP BY symbol, floor(epoch(datetime) / 3600)"""
ALL["hourly_bars"] = HOURLY_BARS_SQL

ROLLING_VOLATILITY_SQL = _add("rolling_volatility", DAILY, f"""
SELECT a.asset_type, a.symbol, r.price_date, r.days, CASE WHEN r.days >= 2 THEN r.volatility END AS volatility
FROM (
  SELECT asset_id, price_date,
         count(*) OVER w AS days, stddev_samp(return_1d) OVER w AS volatility
  FROM daily_as_of WHERE {_real("return_1d")}
  WINDOW w AS (PARTITION BY asset_id ORDER BY price_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
) r JOIN dim a USING (asset_id)""")

# Ticks, performance and alerts -------------------------------------------------------------
_PRICE = "(close_price > 0 AND lower(CAST(close_price AS VARCHAR)) NOT IN ('nan', 'inf', 'infinity'))"
PRICE_OUTLIERS_SQL = _add("price_outliers", FACTS, f"""
, ticks AS (SELECT asset_id, asset_type, symbol, snapshot_ts, close_price, {_PRICE} AS valid FROM named WHERE close_price IS NOT NULL),
around AS (
  SELECT *, lag(close_price) OVER in_time AS previous_close, lead(close_price) OVER in_time AS next_close
  FROM ticks WHERE valid WINDOW in_time AS (PARTITION BY asset_id ORDER BY snapshot_ts)
)
SELECT asset_type, symbol, snapshot_ts, close_price, 'invalid' AS reason,
       CAST(NULL AS DOUBLE) AS previous_close, CAST(NULL AS DOUBLE) AS next_close FROM ticks WHERE NOT valid
UNION ALL
SELECT asset_type, symbol, snapshot_ts, close_price, 'spike', previous_close, next_close FROM around
WHERE previous_close IS NOT NULL AND next_close IS NOT NULL
  AND (close_price > CAST(1.2 AS DOUBLE) * greatest(previous_close, next_close)
       OR CAST(1.2 AS DOUBLE) * close_price < least(previous_close, next_close))""")

ASSET_PERFORMANCE_SQL = _add("asset_performance", DAILY, f"""
, prices AS (SELECT asset_id, price_date, close_price AS close FROM daily_as_of WHERE {_PRICE}),
last_dates AS (SELECT asset_id, max(price_date) AS last_date FROM prices GROUP BY asset_id),
spans AS (
  SELECT asset_id, last_date, arg_max(close, price_date) AS last_close,
         arg_max(close, price_date) FILTER (WHERE price_date <= last_date - 7) AS c7,
         arg_max(close, price_date) FILTER (WHERE price_date <= last_date - 30) AS c30,
         arg_max(close, price_date) FILTER (WHERE price_date <= last_date - 90) AS c90
  FROM prices JOIN last_dates USING (asset_id) GROUP BY asset_id, last_date
),
falls AS (SELECT *, max(close) OVER (PARTITION BY asset_id ORDER BY price_date) AS peak FROM prices),
worst AS (SELECT asset_id, min(close / peak - 1) AS fall FROM falls GROUP BY asset_id),
troughs AS (
  SELECT asset_id, fall, min(price_date) AS trough_date, arg_min(peak, price_date) AS peak
  FROM falls JOIN worst USING (asset_id) WHERE close / peak - 1 = fall GROUP BY asset_id, fall
),
peaks AS (
  SELECT t.asset_id, t.fall, t.trough_date, min(p.price_date) AS peak_date
  FROM troughs t JOIN prices p ON p.asset_id = t.asset_id AND p.close = t.peak AND p.price_date <= t.trough_date GROUP BY ALL
)
SELECT a.asset_type, a.symbol, a.name, s.last_date, s.last_close, s.last_close / c7 - 1 AS change_7d,
       s.last_close / c30 - 1 AS change_30d, s.last_close / c90 - 1 AS change_90d, p.fall AS max_drawdown, p.peak_date, p.trough_date
FROM spans s JOIN peaks p USING (asset_id) JOIN dim a USING (asset_id)""")

STREAM_MOVE_ALERTS_SQL = _add("stream_move_alerts", FACTS, f"""
, moves AS (
  SELECT asset_id, asset_type, symbol, snapshot_ts, return_24h AS r, abs(return_24h) >= 0.05 AS large,
         row_number() OVER (PARTITION BY asset_id ORDER BY snapshot_ts) AS place, count(*) OVER (PARTITION BY asset_id) AS n,
         row_number() OVER (PARTITION BY asset_id, abs(return_24h) >= 0.05 ORDER BY snapshot_ts) AS place_alike
  FROM named WHERE {_real('return_24h')}
)
SELECT asset_type, symbol, min(snapshot_ts) AS started_at, max(snapshot_ts) AS last_at, count(*) AS snapshots,
       CASE WHEN max(r) >= -min(r) THEN max(r) ELSE min(r) END AS peak_return, max(place) = max(n) AS is_open
FROM moves WHERE large GROUP BY asset_id, asset_type, symbol, place - place_alike""")

STAGE_ARCHIVE_SQL = _add("stage_archive", STAGE, f"""
, arrived AS (
  SELECT 'crypto' AS feed, {_utc_date('ingestion_time')} AS ingest_date, count(*) AS stage_rows FROM stage_crypto GROUP BY ALL
  UNION ALL SELECT 'stock', {_utc_date('ingestion_time')}, count(*) FROM stage_stock GROUP BY ALL
),
archived AS (
  SELECT 'crypto' AS feed, {_utc_date('ingestion_time')} AS ingest_date, count(*) AS archived_rows FROM (SELECT DISTINCT * FROM stage_crypto) GROUP BY ALL
  UNION ALL SELECT 'stock', {_utc_date('ingestion_time')}, count(*) FROM (SELECT DISTINCT * FROM stage_stock) GROUP BY ALL
),
loaded AS (
  SELECT 'crypto' AS feed, {_utc_date('ingestion_time')} AS ingest_date, count(*) AS facts
  FROM (SELECT DISTINCT symbol, ingestion_time FROM stage_crypto) GROUP BY ALL
  UNION ALL
  SELECT 'stock', {_utc_date('ingestion_time')}, count(*)
  FROM (SELECT symbol, datetime, max(ingestion_time) AS ingestion_time FROM stage_stock GROUP BY ALL) GROUP BY ALL
)
SELECT feed, ingest_date, stage_rows, archived_rows, COALESCE(facts, 0) AS facts
FROM arrived JOIN archived USING (feed, ingest_date) LEFT JOIN loaded USING (feed, ingest_date)""")

ASSET_NAME_HISTORY_SQL = _add("asset_name_history", STAGE, r"""
, named AS (
  SELECT 'crypto' AS asset_type, id AS source_id, ingestion_time, symbol, trim(name, e' \t\r\n') AS name FROM stage_crypto
  UNION ALL SELECT 'stock', symbol, ingestion_time, symbol, trim(name, e' \t\r\n') FROM stage_stock
),
polls AS (
  SELECT * FROM named WHERE name <> ''
  QUALIFY row_number() OVER (PARTITION BY asset_type, source_id, ingestion_time ORDER BY name, symbol) = 1
),
changes AS (
  SELECT * FROM polls WINDOW w AS (PARTITION BY asset_type, source_id ORDER BY ingestion_time)
  QUALIFY lag(name) OVER w IS DISTINCT FROM name OR lag(symbol) OVER w IS DISTINCT FROM symbol
)
SELECT asset_type, source_id, row_number() OVER w AS version, symbol, name, ingestion_time AS valid_from, lead(ingestion_time) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY asset_type, source_id ORDER BY ingestion_time)""")

SECTOR_PERFORMANCE_SQL = _add("sector_performance", DAILY, f"""
, companies AS (
  SELECT symbol, sector, marketcap FROM stock_universe_raw WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY marketcap DESC NULLS LAST, shortname NULLS LAST, sector NULLS LAST) = 1
)
SELECT price_date, COALESCE(sector, 'Unknown') AS sector, count(*) AS stocks, count(*) FILTER (WHERE return_1d > 0) AS advancers,
       count(*) FILTER (WHERE return_1d < 0) AS decliners, avg(return_1d) AS mean_return,
       sum(marketcap * return_1d) FILTER (WHERE marketcap > 0) / sum(marketcap) FILTER (WHERE marketcap > 0) AS weighted_return
FROM daily JOIN dim USING (asset_id) LEFT JOIN companies USING (symbol)
WHERE asset_type = 'stock' AND {_real('return_1d')} GROUP BY ALL""")


# Analysis of daily closes ------------------------------------------------------------------------
def _above_0(col: str) -> str:
    return f"({col} > 0 AND lower(CAST({col} AS VARCHAR)) NOT IN ('nan', 'inf', 'infinity'))"


MOVERS_BACKTEST_SQL = _add("movers_backtest", DAILY, f"""
, rows AS (
  SELECT a.asset_type, a.symbol, d.price_date, d.close_price, d.return_1d, {_PRICE} AS valid FROM daily_as_of d JOIN dim a USING (asset_id)
  WHERE a.asset_type <> 'crypto' OR a.symbol NOT IN (SELECT symbol FROM stage_crypto GROUP BY symbol HAVING count(DISTINCT id) > 1)
),
days AS (SELECT asset_type, price_date, lead(price_date) OVER (PARTITION BY asset_type ORDER BY price_date) AS next_date
         FROM (SELECT DISTINCT asset_type, price_date FROM rows)),
held AS (
  SELECT r.asset_type, c.next_date, r.symbol, CASE WHEN e.valid THEN e.close_price / r.close_price - 1 ELSE 0 END AS earned,
         CASE WHEN {_above_0('r.return_1d')} THEN r.return_1d END AS gain
  FROM rows r JOIN days c ON c.asset_type = r.asset_type AND c.price_date = r.price_date
  LEFT JOIN rows e ON e.asset_type = r.asset_type AND e.symbol = r.symbol AND e.price_date = c.next_date
  WHERE r.valid AND c.next_date IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asset_type, next_date ORDER BY gain DESC NULLS LAST, symbol) AS place FROM held),
results AS (
  SELECT d.asset_type, d.next_date AS price_date, count(*) FILTER (WHERE place <= 10 AND gain IS NOT NULL) AS holdings,
         COALESCE(avg(earned) FILTER (WHERE place <= 10 AND gain IS NOT NULL), 0) AS day_return, COALESCE(avg(earned), 0) AS market_return
  FROM days d LEFT JOIN ranked r ON r.asset_type = d.asset_type AND r.next_date = d.next_date WHERE d.next_date IS NOT NULL GROUP BY ALL
)
SELECT asset_type, price_date, holdings, day_return, 100 * product(1 + day_return) OVER w AS value, 100 * product(1 + market_return) OVER w AS market_value
FROM results WINDOW w AS (PARTITION BY asset_type ORDER BY price_date)""")

CRYPTO_MARKET_INDEX_SQL = _add("crypto_market_index", STAGE, f"""
, coins AS (
  SELECT id, {_utc_date('ingestion_time')} AS price_date, market_cap_usd AS cap, price_usd AS price FROM stage_crypto
  WHERE ingestion_time <= {AS_OF} AND {_above_0('price_usd')} AND {_above_0('market_cap_usd')}
  QUALIFY row_number() OVER (PARTITION BY id, price_date ORDER BY ingestion_time DESC, cap DESC, price DESC) = 1
),
days AS (
  SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS previous, count(*) AS coins, sum(cap) AS total_cap
  FROM coins GROUP BY price_date
),
moves AS (
  SELECT n.price_date, sum(o.cap * n.price / o.price) / sum(o.cap) - 1 AS move
  FROM coins n JOIN days d USING (price_date) JOIN coins o ON o.id = n.id AND o.price_date = d.previous GROUP BY n.price_date
),
tops AS (SELECT price_date, id, cap FROM coins QUALIFY row_number() OVER (PARTITION BY price_date ORDER BY cap DESC, id) = 1)
SELECT price_date, coins, total_cap, COALESCE(move, 0) AS day_return, 100 * product(1 + COALESCE(move, 0)) OVER (ORDER BY price_date) AS value,
       id AS top_id, cap / total_cap AS top_share
FROM days LEFT JOIN moves USING (price_date) JOIN tops USING (price_date)""")

CLOSE_RESTATEMENTS_SQL = _add("close_restatements", STAGE, f"""
, bars AS (
  SELECT *, {_utc_date('datetime')} AS price_date, {_utc_date('ingestion_time')} <= {_utc_date('datetime')} AS known,
         row_number() OVER (PARTITION BY symbol, {_utc_date('datetime')}
                            ORDER BY datetime DESC, ingestion_time DESC, close_price DESC NULLS LAST, volume DESC NULLS LAST,
                                     volume_usd DESC NULLS LAST, return_24h DESC NULLS LAST) AS place
  FROM stage_stock
),
final AS (SELECT * FROM bars WHERE place = 1),
first AS (SELECT * FROM bars WHERE known QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY place) = 1)
SELECT n.symbol, n.price_date, CASE WHEN o.symbol IS NULL THEN 'late' ELSE 'revised' END AS reason, o.close_price AS first_close,
       o.return_24h AS first_return, n.close_price AS final_close, n.return_24h AS final_return, n.ingestion_time AS settled_at
FROM final n LEFT JOIN first o ON o.symbol = n.symbol AND o.price_date = n.price_date
WHERE o.symbol IS NULL OR o.close_price IS DISTINCT FROM n.close_price OR o.return_24h IS DISTINCT FROM n.return_24h""")

COMPANY_VALUATION_SQL = _add("company_valuation", DAILY, f"""
, companies AS (
  SELECT * FROM stock_universe_raw WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY CASE WHEN {_real('marketcap')} THEN marketcap END DESC NULLS LAST, CASE WHEN {_real('ebitda')} THEN ebitda END DESC NULLS LAST,
                                 CASE WHEN {_real('currentprice')} THEN currentprice END DESC NULLS LAST, industry NULLS LAST) = 1
),
closes AS (SELECT symbol, arg_max(close_price, price_date) AS last_close FROM daily_as_of JOIN dim USING (asset_id)
           WHERE asset_type = 'stock' AND {_PRICE} GROUP BY symbol),
valued AS (
  SELECT symbol, COALESCE(industry, 'Unknown') AS industry, last_close, ebitda,
         CASE WHEN last_close IS NOT NULL AND {_above_0('currentprice')} THEN marketcap * last_close / currentprice ELSE marketcap END AS value_now
  FROM companies LEFT JOIN closes USING (symbol) WHERE {_above_0('marketcap')} AND {_above_0('ebitda')}
)
SELECT symbol, industry, last_close, value_now, value_now / ebitda AS multiple, median(value_now / ebitda) OVER (PARTITION BY industry) AS industry_median,
       value_now / ebitda / median(value_now / ebitda) OVER (PARTITION BY industry) - 1 AS premium
FROM valued""")

ASSET_CORRELATIONS_SQL = _add("asset_correlations", DAILY, """, returns AS (
  SELECT asset_type, symbol, price_date, return_1d AS r FROM daily_as_of JOIN dim USING (asset_id) WHERE return_1d IS NOT NULL AND isfinite(return_1d)
),
pairs AS (
  SELECT a.asset_type, a.symbol, b.asset_type AS partner_type, b.symbol AS partner_symbol, count(*) AS days, round(corr(a.r, b.r), 6) + 0 AS correlation
  FROM returns a JOIN returns b ON a.price_date = b.price_date AND (a.asset_type, a.symbol) <> (b.asset_type, b.symbol)
  GROUP BY ALL HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
),
sides AS (
  SELECT *, 'with' AS side, -correlation AS place FROM pairs UNION ALL SELECT *, 'against', correlation FROM pairs
)
SELECT asset_type, symbol, side, row_number() OVER (PARTITION BY asset_type, symbol, side ORDER BY place, partner_type, partner_symbol) AS position,
       partner_type, partner_symbol, days, correlation
FROM sides QUALIFY position <= 5""")

# Not in ALL: MACD is a small difference of large averages, so only a comparison with a tolerance makes sense.
TECHNICAL_INDICATORS_SQL = f"""WITH RECURSIVE {DAILY}
, closes AS (
  SELECT asset_id, price_date, close_price AS close, row_number() OVER w AS place, close_price - lag(close_price) OVER w AS change,
         avg(close_price) OVER span AS sma, 2 * stddev_pop(close_price) OVER span AS band
  FROM daily_as_of WHERE {_PRICE}
  WINDOW w AS (PARTITION BY asset_id ORDER BY price_date), span AS (PARTITION BY asset_id ORDER BY price_date ROWS 19 PRECEDING)
),
steps AS (
  SELECT *, CAST(close AS DOUBLE) AS fast, CAST(close AS DOUBLE) AS slow, CAST(0 AS DOUBLE) AS signal, CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l
  FROM closes WHERE place = 1
  UNION ALL
  SELECT c.*, s.fast + (c.close - s.fast) * 2 / 13, s.slow + (c.close - s.slow) * 2 / 27,
         s.signal + (s.fast + (c.close - s.fast) * 2 / 13 - s.slow - (c.close - s.slow) * 2 / 27 - s.signal) * 2 / 10,
         CASE WHEN c.place <= 15 THEN s.g + greatest(c.change, 0) / 14 ELSE (13 * s.g + greatest(c.change, 0)) / 14 END,
         CASE WHEN c.place <= 15 THEN s.l + greatest(-c.change, 0) / 14 ELSE (13 * s.l + greatest(-c.change, 0)) / 14 END
  FROM steps s JOIN closes c ON c.asset_id = s.asset_id AND c.place = s.place + 1
)
SELECT asset_type, symbol, price_date, close AS close_price, CASE WHEN place >= 20 THEN sma END AS sma_20, CASE WHEN place >= 20 THEN band END AS band_width,
       fast - slow AS macd, signal AS macd_signal, CASE WHEN place >= 15 THEN CASE WHEN g + l = 0 THEN 50 ELSE 100 * g / (g + l) END END AS rsi_14
FROM steps JOIN dim USING (asset_id)"""
