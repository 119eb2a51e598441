"""Price histories and base-100 comparisons over the star schema.

A price series is an asset's facts in an inclusive time range. When a stock's range is
empty, it moves to end at the stock's latest snapshot of all time, keeping its length;
coins never move. The comparison rebases each asset's closes to 100 at its first
non-NULL close in range.

All operators work on many assets at once: per-asset figures (latest snapshot, range
flags, bases) are aggregates with map-side combining, joined back on asset_id, so a hot
asset never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_AS_OF, DEFAULT_SERIES_SPAN
from marketlens.functions import as_utc, parse_symbols, utc_date
from marketlens.operators.catalog import check_asset_type
from marketlens.operators.keyed import broadcast_if_small

SERIES_COLUMNS = ["asset_type", "symbol", "name", "snapshot_ts", "close_price", "volume", "volume_usd"]


def resolve_range(
    date_from: datetime | None, date_to: datetime | None, as_of: datetime = DEFAULT_AS_OF,
    span: timedelta = DEFAULT_SERIES_SPAN,
) -> tuple[datetime, datetime]:
    """Inclusive bounds: `date_to` defaults to as_of and `date_from` to date_to - span."""
    to = date_to if date_to is not None else as_of
    frm = date_from if date_from is not None else to - span
    return as_utc(frm), as_utc(to)


def _in_range(facts: DataFrame, frm: datetime, to: datetime) -> DataFrame:
    """Facts with frm <= snapshot_ts <= to, pruning date partitions outside the range."""
    frm, to = as_utc(frm), as_utc(to)
    out = facts.filter(F.col("snapshot_ts").between(F.lit(frm), F.lit(to)))
    if "snapshot_date" in facts.columns:
        out = out.filter(F.col("snapshot_date").between(F.lit(frm.date()), F.lit(to.date())))
    return out


def select_assets(
    dim: DataFrame, asset_type: str | None = None, symbols: DataFrame | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Assets by exact type, exact symbol, or membership in a one-column `symbol` table."""
    out = dim
    if asset_type is not None:
        out = out.filter(F.col("asset_type") == asset_type)
    if symbol is not None:
        out = out.filter(F.col("symbol") == symbol)
    if symbols is not None:
        out = out.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return out


def series_bounds(facts: DataFrame, assets: DataFrame, frm: datetime, to: datetime,
                  last_seen: DataFrame | None = None) -> DataFrame:
    """Per asset: its latest snapshot of all time, whether the range holds a fact, and bounds.

    A stock with facts but none in range gets [last - (to - frm), last]; every other
    asset keeps [frm, to]. `last_seen` (asset_id, last_ts), when given, supplies the
    latest snapshots, for example from the daily table, so that only the requested range
    of facts is scanned; otherwise they are aggregated from all facts.
    """
    frm, to = as_utc(frm), as_utc(to)
    ids = broadcast_if_small(assets.select("asset_id", "asset_type"))
    if last_seen is None:
        stats = (
            facts.join(ids, "asset_id", "left_semi")
            .groupBy("asset_id")
            .agg(
                F.max("snapshot_ts").alias("last_ts"),
                F.max(F.col("snapshot_ts").between(F.lit(frm), F.lit(to)).cast("int")).alias("_hit"),
            )
            .join(ids, "asset_id")
        )
    else:
        hits = _in_range(facts, frm, to).join(ids, "asset_id", "left_semi").groupBy("asset_id").agg(
            F.lit(1).alias("_hit"))
        stats = (
            last_seen.select("asset_id", "last_ts").join(ids, "asset_id")
            .join(hits, "asset_id", "left")
            .withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(0)))
        )
    falls_back = (F.col("_hit") == 0) & (F.col("asset_type") == "stock")
    span = F.lit(to - frm)
    return stats.select(
        "asset_id",
        "asset_type",
        "last_ts",
        falls_back.alias("falls_back"),
        F.when(falls_back, F.col("last_ts") - span).otherwise(F.lit(frm)).alias("range_from"),
        F.when(falls_back, F.col("last_ts")).otherwise(F.lit(to)).alias("range_to"),
    )


def fallback_rows(facts: DataFrame, bounds: DataFrame) -> DataFrame:
    """Facts of the assets whose range moved, within their moved range.

    The moved ranges, one row per asset, are computed once. Only the dates that they hold are read,
    so an asset that has been silent for years adds its own last days to the scan and none in between.
    """
    moved = bounds.filter("falls_back").select("asset_id", "range_from", "range_to").checkpoint(eager=True)
    scan = facts
    if "snapshot_date" in facts.columns:
        held = F.explode(F.sequence(utc_date("range_from"), utc_date("range_to")))
        # Dates of the warehouse's history, however many assets there are.
        scan = facts.filter(F.col("snapshot_date").isin([r[0] for r in moved.select(held).distinct().collect()]))
    return scan.join(broadcast_if_small(moved), "asset_id").filter(
        F.col("snapshot_ts").between(F.col("range_from"), F.col("range_to"))
    )


def price_series_rows(
    dim: DataFrame, facts: DataFrame, assets: DataFrame, frm: datetime, to: datetime,
    last_seen: DataFrame | None = None,
) -> DataFrame:
    """Series rows of `assets` with the stock fallback, ordered by type, symbol and time."""
    if frm > to:
        return _empty_series(dim, facts)
    ids = broadcast_if_small(assets.select("asset_id"))
    bounds = series_bounds(facts, assets, frm, to, last_seen)
    direct = _in_range(facts, frm, to).join(ids, "asset_id")
    moved = fallback_rows(facts, bounds).drop("range_from", "range_to")
    cols = ["asset_id", "snapshot_ts", "close_price", "volume", "volume_usd"]
    rows = direct.select(*cols).unionByName(moved.select(*cols))
    names = broadcast_if_small(dim.select("asset_id", "asset_type", "symbol", "name"))
    return rows.join(names, "asset_id").select(*SERIES_COLUMNS).orderBy(
        "asset_type", "symbol", "snapshot_ts"
    )


def _empty_series(dim: DataFrame, facts: DataFrame) -> DataFrame:
    names = dim.select("asset_id", "asset_type", "symbol", "name")
    return facts.limit(0).join(names, "asset_id").select(*SERIES_COLUMNS)


def price_series(
    dim: DataFrame, facts: DataFrame, asset_type: str, symbol: str,
    date_from: datetime | None = None, date_to: datetime | None = None,
    as_of: datetime = DEFAULT_AS_OF, last_seen: DataFrame | None = None,
) -> DataFrame:
    """One asset's prices in range, moved to its last data when a stock's range is empty."""
    check_asset_type(asset_type)
    frm, to = resolve_range(date_from, date_to, as_of)
    assets = select_assets(dim, asset_type=asset_type, symbol=symbol)
    return price_series_rows(dim, facts, assets, frm, to, last_seen)


def price_series_bulk(
    dim: DataFrame, facts: DataFrame, date_from: datetime | None = None,
    date_to: datetime | None = None, as_of: datetime = DEFAULT_AS_OF,
    last_seen: DataFrame | None = None,
) -> DataFrame:
    """Every asset's price series in one plan, each with its own stock fallback."""
    frm, to = resolve_range(date_from, date_to, as_of)
    return price_series_rows(dim, facts, dim, frm, to, last_seen)


def price_series_fallback(
    dim: DataFrame, facts: DataFrame, date_from: datetime | None = None,
    date_to: datetime | None = None, as_of: datetime = DEFAULT_AS_OF,
    last_seen: DataFrame | None = None,
) -> DataFrame:
    """Stocks whose range is empty, with their moved range and its facts."""
    frm, to = resolve_range(date_from, date_to, as_of)
    out_cols = SERIES_COLUMNS + ["range_from", "range_to"]
    names = broadcast_if_small(dim.select("asset_id", "asset_type", "symbol", "name"))
    if frm > to:
        return facts.limit(0).join(names, "asset_id").select(
            *SERIES_COLUMNS, F.lit(None).cast("timestamp").alias("range_from"),
            F.lit(None).cast("timestamp").alias("range_to"))
    bounds = series_bounds(facts, dim.filter(F.col("asset_type") == "stock"), frm, to, last_seen)
    return (
        fallback_rows(facts, bounds)
        .join(names, "asset_id")
        .select(*out_cols)
        .orderBy("symbol", "snapshot_ts")
    )


def nest_points(series: DataFrame) -> DataFrame:
    """Folds series rows into one row per asset with points in time order.

    The list holds one asset's range, so its size is bounded by the requested span.
    """
    point = F.struct("snapshot_ts", "close_price", "volume", "volume_usd")
    return (
        series.groupBy("asset_type", "symbol", "name")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .orderBy("asset_type", "symbol")
    )


def wanted_symbols(texts: DataFrame, column: str = "symbols") -> DataFrame:
    """One row per symbol piece of the texts in `column`: split, trimmed, upper-cased, non-empty."""
    return texts.select(F.explode(parse_symbols(column)).alias("symbol")).distinct()


def rebase(rows: DataFrame) -> DataFrame:
    """Rebases each asset's non-NULL closes to 100 at its first non-NULL close.

    An asset without a base, or with a base of zero, gives no rows.
    """
    priced = rows.filter(F.col("close_price").isNotNull())
    bases = priced.groupBy("asset_id").agg(F.min_by("close_price", "snapshot_ts").alias("base"))
    usable = bases.filter(F.col("base") != F.lit(0.0))
    return priced.join(usable, "asset_id").withColumn(
        "value", (F.col("close_price") / F.col("base")) * F.lit(100.0)
    )


def indexed_comparison(
    dim: DataFrame, facts: DataFrame, symbols: DataFrame | None,
    date_from: datetime | None = None, date_to: datetime | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Base-100 closes of the assets, of either type, whose symbol is in `symbols`.

    `symbols` is a one-column `symbol` table (see `wanted_symbols`); None compares every
    asset. There is no fallback and no time alignment.
    """
    frm, to = resolve_range(date_from, date_to, as_of)
    assets = dim if symbols is None else select_assets(dim, symbols=symbols)
    names = broadcast_if_small(assets.select("asset_id", "asset_type", "symbol", "name"))
    if frm > to:
        rows = _in_range(facts, frm, to).limit(0)
    else:
        rows = _in_range(facts, frm, to)
    rows = rows.join(names.select("asset_id"), "asset_id", "left_semi")
    return (
        rebase(rows)
        .join(names, "asset_id")
        .select("asset_type", "symbol", "name", "snapshot_ts", "value")
        .orderBy("asset_type", "symbol", "snapshot_ts")
    )


def compare_symbols(
    dim: DataFrame, facts: DataFrame, symbols_text: str,
    date_from: datetime | None = None, date_to: datetime | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """`indexed_comparison` for one comma-separated symbol text, such as ' btc, eth,,aapl'."""
    spark = dim.sparkSession
    pieces = [p.strip().upper() for p in symbols_text.split(",")]
    if not any(pieces):
        raise ValueError("no symbols given")
    texts = spark.createDataFrame([(symbols_text,)], "symbols string")
    return indexed_comparison(dim, facts, wanted_symbols(texts), date_from, date_to, as_of)
