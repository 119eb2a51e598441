"""Daily closes of stocks that changed after their day was over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import utc_date


def close_restatements(stage_stock: DataFrame) -> DataFrame:
    """Stocks and UTC dates whose close or return differs from what was known when the date ended.

    A date's close comes from its last bar, and among revisions of that bar from the one that arrived last (then from
    that with the largest values). `reason` is 'late' where no bar had arrived by then, else 'revised'. `settled_at` tells
    when the row behind the final close arrived.
    """
    # The largest row in this order is the one that the daily closes are taken from. Each task sends one per stock and date.
    row = F.struct("datetime", "ingestion_time", "close_price", "volume", "volume_usd", "return_24h")
    day = utc_date("datetime")
    in_time = F.unix_micros("ingestion_time") < (F.unix_date(day).cast("long") + 1) * 86_400_000_000
    days = stage_stock.groupBy("symbol", day.alias("price_date")).agg(
        F.max(row).alias("final"), F.max(F.when(in_time, row)).alias("first"))
    same = F.col("first.close_price").eqNullSafe(F.col("final.close_price")) & F.col("first.return_24h").eqNullSafe(F.col("final.return_24h"))
    return days.filter(F.col("first").isNull() | ~same).select(
        "symbol", "price_date", F.when(F.col("first").isNull(), "late").otherwise("revised").alias("reason"),
        F.col("first.close_price").alias("first_close"), F.col("first.return_24h").alias("first_return"),
        F.col("final.close_price").alias("final_close"), F.col("final.return_24h").alias("final_return"),
        F.col("final.ingestion_time").alias("settled_at"))
