"""marketlens: a Spark-native warehouse and analytics library for crypto and stock market data.

The library lands polled ticker and bar feeds into a Parquet star schema (an asset
dimension and an intraday price fact table partitioned by UTC date), derives daily
closes, and answers the market questions a movers dashboard asks: catalogues, latest
batches, price histories with a stale-stock fallback, base-100 comparisons, top movers,
leaderboards, volume weights and market bias. Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain; only `sources`,
`plans.warehouse` and `streaming` touch storage.
"""

__version__ = "0.1.0"
