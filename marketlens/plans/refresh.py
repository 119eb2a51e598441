"""Recomputing and storing the five served results after a load.

The results are the latest batch of each feed and the top movers of the three scopes.
Each is written to its own folder and replaces the previous version entirely, so an
empty result is stored as empty.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_AS_OF, DEFAULT_TOP_N
from marketlens.operators import latest, movers, panels
from marketlens.operators.daily import daily_price_fact, facts_as_of
from marketlens.schemas import CRYPTO_TICKERS, STOCK_OHLCV, STORED_MOVERS


def refresh_snapshots(wh, as_of: datetime = DEFAULT_AS_OF, n: int = DEFAULT_TOP_N,
                      daily: DataFrame | None = None) -> DataFrame:
    """Stores the five served results of warehouse `wh` and returns the three mover scopes read back.

    `daily` may supply daily closes already limited to as_of; by default they are built
    from the facts at or before as_of.
    """
    wh.publish("latest_batch", "crypto", latest.latest_batch(wh.stage_around("crypto", as_of), as_of))
    wh.publish("latest_batch", "stock", latest.latest_batch(wh.stage_around("stock", as_of), as_of))
    if daily is None:
        daily = daily_price_fact(facts_as_of(wh.facts(), as_of))
    dim = wh.dim()
    scoped = panels.scoped_movers(
        movers.top_movers(daily, dim, "crypto", n), movers.top_movers(daily, dim, "stock", n),
        movers.top_movers(daily, dim, "all", n))
    for scope in ("crypto", "stock", "all"):
        wh.publish("top_movers", scope, scoped.filter(F.col("scope") == scope))
    return served_movers(wh)


def served_movers(wh) -> DataFrame:
    """The three stored top-movers results, one row per mover with its scope."""
    out = None
    for scope in ("crypto", "stock", "all"):
        part = wh.served("top_movers", scope, STORED_MOVERS)
        out = part if out is None else out.unionByName(part)
    return out


def served_latest(wh, feed: str) -> DataFrame:
    """The stored latest batch of a feed."""
    schema = CRYPTO_TICKERS if feed == "crypto" else STOCK_OHLCV
    return wh.served("latest_batch", feed, schema)
