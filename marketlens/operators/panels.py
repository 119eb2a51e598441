"""The movers dashboard panels, derived from the three mover scopes.

Input is a `scoped movers` table: one row per mover with `scope` ('crypto', 'stock' or
'all'), asset_type, symbol, name, return_1d, volume_usd and signed_return (NULL outside
scope 'all'). Every panel is at most a few rows per scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import MOVER_SCOPES
from marketlens.functions import direction

SINGLE_TYPE_SCOPES = ("crypto", "stock")


def scoped_movers(crypto: DataFrame, stock: DataFrame, all_: DataFrame) -> DataFrame:
    """Stacks the three scopes' movers into one table with a `scope` column."""
    def tag(df: DataFrame, scope: str) -> DataFrame:
        signed = F.col("signed_return") if "signed_return" in df.columns else F.lit(None).cast("double")
        return df.select(
            F.lit(scope).alias("scope"), "asset_type", "symbol", "name", "return_1d", "volume_usd",
            signed.alias("signed_return"),
        )
    return tag(crypto, "crypto").unionByName(tag(stock, "stock")).unionByName(tag(all_, "all"))


def leaderboard(movers: DataFrame) -> DataFrame:
    """Each scope's movers by return, descending, with position and an up or down direction."""
    w = Window.partitionBy("scope").orderBy(
        F.col("return_1d").desc(), F.col("asset_type").asc(), F.col("symbol").asc()
    )
    return (
        movers.withColumn("position", F.row_number().over(w).cast("int"))
        .select("scope", "position", "symbol", "return_1d", direction("return_1d").alias("direction"))
        .orderBy("scope", "position")
    )


def liquidity_momentum(movers: DataFrame) -> DataFrame:
    """Return against dollar volume for the coin and stock scopes."""
    return movers.filter(F.col("scope").isin(*SINGLE_TYPE_SCOPES)).select(
        "scope", "symbol", "return_1d", "volume_usd"
    )


def volume_weights(movers: DataFrame) -> DataFrame:
    """Each symbol's share of its scope's summed dollar volume, for coins and for stocks."""
    per_symbol = (
        movers.filter(F.col("scope").isin(*SINGLE_TYPE_SCOPES))
        .groupBy("scope", "symbol")
        .agg(F.sum("volume_usd").alias("volume_usd"))
    )
    total = F.sum("volume_usd").over(Window.partitionBy("scope"))
    return per_symbol.withColumn(
        "share",
        F.when((total.isNull()) | (total == F.lit(0.0)), F.lit(None).cast("double")).otherwise(
            F.col("volume_usd") / total
        ),
    ).select("scope", "symbol", "volume_usd", "share")


def type_breakdown(movers: DataFrame) -> DataFrame:
    """Number of combined-scope movers per asset type."""
    return (
        movers.filter(F.col("scope") == "all")
        .groupBy("asset_type")
        .agg(F.count("symbol").cast("long").alias("n"))
    )


def bullish(df: DataFrame) -> DataFrame:
    """Rows with return_1d > 0; zero, NULL and NaN are not bullish."""
    r = F.col("return_1d")
    return df.filter((r > F.lit(0.0)) & ~F.isnan(r))


def market_bias(movers: DataFrame) -> DataFrame:
    """Number of bullish combined-scope movers per asset type; a type with none has no row."""
    return (
        bullish(movers.filter(F.col("scope") == "all"))
        .groupBy("asset_type")
        .agg(F.count("symbol").cast("long").alias("n"))
    )


def rows_to_fields(df: DataFrame, name: str, value: str, names: list[str]) -> DataFrame:
    """Pivots (name, value) rows into one row with a column per listed name (NULL when absent)."""
    return df.groupBy().pivot(name, names).agg(F.first(value))


def last_not_null(df: DataFrame, order: str | None = None) -> DataFrame:
    """Reduces every column to its last non-NULL value (by `order` when given)."""
    if order is None:
        return df.agg(*[F.last(c, ignorenulls=True).alias(c) for c in df.columns])
    return df.agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
        for c in df.columns if c != order
    ])


def market_bias_wide(bias: DataFrame) -> DataFrame:
    """The bullish counts of both types side by side in one row; a missing type is NULL."""
    wide = rows_to_fields(bias, "asset_type", "n", ["crypto", "stock"])
    return last_not_null(wide).select(
        F.col("crypto").cast("long").alias("crypto"), F.col("stock").cast("long").alias("stock")
    )


def market_bias_daily(history: DataFrame) -> DataFrame:
    """Bullish rows among every day's largest movers, per (price_date, asset_type)."""
    return (
        bullish(history)
        .groupBy("price_date", "asset_type")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy("price_date", "asset_type")
    )


PANEL_COLUMNS = (
    "panel string, scope string, position int, asset_type string, symbol string, "
    "return_1d double, volume_usd double, share double, n bigint, direction string"
)


def dashboard_panels(movers: DataFrame) -> DataFrame:
    """All nine dashboard panels in one long table, from one computation of the movers.

    Panels: leaderboards of the three scopes, liquidity against momentum for coins and
    stocks, volume weights for coins and stocks, the type breakdown and the market bias.
    """
    cols = [f.split(" ")[0] for f in PANEL_COLUMNS.split(", ")]
    types = dict(f.split(" ") for f in PANEL_COLUMNS.split(", "))

    def shape(df: DataFrame, panel) -> DataFrame:
        present = set(df.columns)
        return df.select(*[
            (panel.alias("panel") if c == "panel" else
             (F.col(c) if c in present else F.lit(None)).cast(types[c]).alias(c))
            for c in cols
        ])

    board = leaderboard(movers)
    liq = liquidity_momentum(movers)
    weights = volume_weights(movers)
    breakdown = type_breakdown(movers).withColumn("scope", F.lit("all"))
    bias = market_bias(movers).withColumn("scope", F.lit("all"))
    parts = [
        shape(board, F.concat(F.lit("leaderboard_"), F.col("scope"))),
        shape(liq, F.concat(F.lit("liquidity_momentum_"), F.col("scope"))),
        shape(weights, F.concat(F.lit("volume_weights_"), F.col("scope"))),
        shape(breakdown, F.lit("type_breakdown")),
        shape(bias, F.lit("market_bias")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "MOVER_SCOPES", "bullish", "dashboard_panels", "last_not_null", "leaderboard",
    "liquidity_momentum", "market_bias", "market_bias_daily", "market_bias_wide",
    "rows_to_fields", "scoped_movers", "type_breakdown", "volume_weights",
]
