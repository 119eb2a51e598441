"""Data-quality reports over the landing tables, the stages and the loaded warehouse.

Parquet enforces no keys, so the warehouse's NOT NULL, CHECK, unique and foreign-key
rules become counting jobs. All rules about single rows of a table are counted in one
scan; each unique key needs a grouping of its own.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import ASSET_TYPES, DEFAULT_LOOKBACK
from marketlens.functions import as_utc, utc_date
from marketlens.operators.keyed import extra_rows


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def _broken(df: DataFrame, table: str, label: str, rows: dict[str, Column],
            keys: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its violations: `rows` are conditions of a broken row, counted together."""
    counted = df.agg(*[_count_if(broken).alias(name) for name, broken in rows.items()])
    out = counted.unpivot([], list(rows), label, "violations")
    for name, extra in keys.items():
        out = out.unionByName(extra.select(F.lit(name).alias(label), F.col("extra").cast("long").alias("violations")))
    return out.select(F.lit(table).alias("table_name"), label, "violations")


def _unique(df: DataFrame, cols: list[str]) -> DataFrame:
    return extra_rows(df.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))), cols)


def _unknown_type() -> Column:
    return ~F.coalesce(F.col("asset_type").isin(*ASSET_TYPES), F.lit(False))


def constraint_violations(
    universe_raw: DataFrame, crypto: DataFrame, stock: DataFrame, assets: DataFrame
) -> DataFrame:
    """Ten rows, one per rule of the landing tables and the asset dimension, zeros included."""
    def broken(df: DataFrame, table: str, needed: list[str], rows=None, keys=None) -> DataFrame:
        nulls = {f"{c}_not_null": F.col(c).isNull() for c in needed}
        return _broken(df, table, "constraint_name", nulls | (rows or {}), keys or {})

    return (
        broken(universe_raw, "stock_universe_raw", ["symbol"], keys={"symbol_unique": _unique(universe_raw, ["symbol"])})
        .unionByName(broken(crypto, "crypto_tickers", ["id", "symbol"]))
        .unionByName(broken(stock, "stock_ohlcv", ["symbol", "datetime"]))
        .unionByName(broken(assets, "warehouse_assets", ["asset_id"], {"asset_type_check": _unknown_type()}, {
            "asset_id_unique": _unique(assets, ["asset_id"]),
            "type_symbol_unique": _unique(assets, ["asset_type", "symbol"])}))
    )


def orphan_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose asset_id is not in the dimension."""
    return facts.join(dim.select("asset_id"), "asset_id", "left_anti")


def warehouse_integrity(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Six rows: dimension keys and type check, fact key uniqueness and nulls, orphan facts."""
    orphans = orphan_facts(facts, dim).agg(F.count(F.lit(1)).alias("extra"))
    return _broken(dim, "asset_dim", "check_name", {"asset_type_check": _unknown_type()}, {
        "asset_id_unique": extra_rows(dim, ["asset_id"]),
        "type_symbol_unique": extra_rows(dim, ["asset_type", "symbol"]),
    }).unionByName(_broken(facts, "intraday_price_fact", "check_name", {
        "key_not_null": F.col("asset_id").isNull() | F.col("snapshot_ts").isNull()}, {
        "key_unique": extra_rows(facts, ["asset_id", "snapshot_ts"]),
        "orphan_facts": orphans,
    }))


def duplicate_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows over all columns (NULL equals NULL), and repeated rows."""
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_row.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        )
        parts.append(stats.select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_freshness(
    stages: dict[str, DataFrame], as_of: datetime, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Per feed: newest ingestion at or before as_of, rows a load would pick up, future rows, total."""
    parts = []
    ts = F.col("ingestion_time")
    start, end = F.lit(as_utc(as_of) - lookback), F.lit(as_utc(as_of))
    for feed, stage in stages.items():
        parts.append(stage.agg(
            F.max(F.when(ts <= end, ts)).alias("latest_ingestion"),
            _count_if((ts > start) & (ts <= end)).alias("window_rows"),
            _count_if(ts > end).alias("future_rows"),
            F.count(F.lit(1)).cast("long").alias("total_rows"),
        ).select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REVISION_FIELDS = ["name", "open_price", "high_price", "low_price", "close_price", "volume",
                   "volume_usd", "return_24h"]


def bar_revision_stats(stage: DataFrame) -> DataFrame:
    """Per stock bar: rows, distinct versions, first and last arrival, and the close that is kept."""
    versions = stage.groupBy("symbol", "datetime", *REVISION_FIELDS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingestion_time").alias("_first"),
        F.max("ingestion_time").alias("_last"),
        F.max(F.struct("ingestion_time", "close_price")).alias("_kept"),
    )
    return versions.groupBy("symbol", "datetime").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min("_first").alias("first_ingestion"),
        F.max("_last").alias("last_ingestion"),
        F.max("_kept").alias("_kept"),
    ).select("symbol", "datetime", "rows", "versions", "first_ingestion", "last_ingestion",
             F.col("_kept.close_price").alias("kept_close"))


def late_bars(stage: DataFrame, lag: timedelta = timedelta(days=4)) -> DataFrame:
    """Per UTC arrival date: late rows, distinct late bars and the largest lag in whole seconds."""
    lag_us = F.unix_micros("ingestion_time") - F.unix_micros("datetime")
    limit_us = int(lag.total_seconds() * 1_000_000)
    late = stage.filter(lag_us > F.lit(limit_us)).select(
        utc_date("ingestion_time").alias("ingest_date"), "symbol", "datetime",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )
    per_bar = late.groupBy("ingest_date", "symbol", "datetime").agg(
        F.count(F.lit(1)).alias("_n"), F.max("lag_seconds").alias("_lag"))
    return per_bar.groupBy("ingest_date").agg(
        F.sum("_n").cast("long").alias("late_rows"),
        F.count(F.lit(1)).cast("long").alias("late_bars"),
        F.max("_lag").cast("long").alias("max_lag_seconds"),
    ).orderBy("ingest_date")


def asset_name_conflicts(stage_crypto: DataFrame, stage_stock: DataFrame, dim: DataFrame) -> DataFrame:
    """Assets whose stage rows carry more than one exact name (NULL counts as one)."""
    rows = stage_crypto.select(F.lit("crypto").alias("asset_type"), "symbol", "name").unionByName(
        stage_stock.select(F.lit("stock").alias("asset_type"), "symbol", "name"))
    per_name = rows.groupBy("asset_type", "symbol", "name").agg(F.count(F.lit(1)).alias("_n"))
    per_asset = per_name.groupBy("asset_type", "symbol").agg(
        F.count(F.lit(1)).cast("long").alias("names"), F.sum("_n").cast("long").alias("rows"))
    conflicts = per_asset.filter(F.col("names") > 1)
    return conflicts.join(
        dim.select("asset_type", "symbol", F.col("name").alias("chosen_name")),
        ["asset_type", "symbol"], "left",
    ).select("asset_type", "symbol", "names", "rows", "chosen_name")


def coin_id_collisions(stage_crypto: DataFrame) -> DataFrame:
    """Coin symbols carried by several ids, and the polls in which two or more ids share them."""
    triples = stage_crypto.select("symbol", "ingestion_time", "id").distinct()
    per_poll = triples.groupBy("symbol", "ingestion_time").agg(F.count(F.lit(1)).alias("_ids"))
    shared = per_poll.groupBy("symbol").agg(_count_if(F.col("_ids") >= 2).alias("shared_polls"))
    ids = triples.select("symbol", "id").distinct().groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("ids"))
    return ids.filter(F.col("ids") > 1).join(shared, "symbol").select("symbol", "ids", "shared_polls")


def asset_last_seen(dim: DataFrame, facts: DataFrame, as_of: datetime,
                    span: timedelta = timedelta(days=7)) -> DataFrame:
    """Per dimension asset: latest snapshot of all time, fact count, and a fact in the last span."""
    in_window = F.col("snapshot_ts").between(F.lit(as_utc(as_of) - span), F.lit(as_utc(as_of)))
    per_asset = facts.groupBy("asset_id").agg(
        F.max("snapshot_ts").alias("last_snapshot_ts"),
        F.count(F.lit(1)).alias("facts"),
        F.max(in_window.cast("int")).alias("_recent"),
    )
    return dim.join(per_asset, "asset_id", "left").select(
        F.col("asset_id").cast("long"), "asset_type", "symbol", "last_snapshot_ts",
        F.coalesce(F.col("facts"), F.lit(0)).cast("long").alias("facts"),
        F.coalesce(F.col("_recent") == 1, F.lit(False)).alias("in_last_7_days"),
    )
