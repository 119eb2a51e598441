"""Vendor bar downloads in wide form: one column group per ticker, turned into long rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
# One nullable struct type for every ticker's group, so a missing value in one ticker's
# group is never filled in from another's type.
BAR_GROUP = T.StructType([T.StructField(f, T.DoubleType(), True) for f in BAR_FIELDS])


def unpivot_bars(wide: DataFrame, id_columns: Sequence[str], tickers: Sequence[str] | None = None) -> DataFrame:
    """One row per (id columns, ticker) whose bar group is present.

    `wide` has the id columns (such as fetch_id and datetime) and the tickers' groups of the six bar
    fields: one struct column per ticker, or one map column from ticker to group, which suits
    many downloads of different tickers. A NULL group means the download had no bar for that
    ticker at that time. Either form runs as a generator inside one stage.
    """
    ids = list(id_columns)
    names = list(tickers) if tickers is not None else [c for c in wide.columns if c not in ids]
    if len(names) == 1 and isinstance(wide.schema[names[0]].dataType, T.MapType):
        long = wide.select(*ids, F.explode(F.col(f"`{names[0]}`").cast(T.MapType(T.StringType(), BAR_GROUP))).alias("symbol", "bar"))
    else:
        groups = wide.select(*ids, *[F.col(f"`{t}`").cast(BAR_GROUP).alias(t) for t in names])
        long = groups.unpivot(ids, names, "symbol", "bar")
    return long.filter(F.col("bar").isNotNull()).select(*ids, "symbol", *[F.col(f"bar.{f}") for f in BAR_FIELDS])


def read_bars(spark, path: str, day=None) -> DataFrame:
    """Landed long-form bar downloads, optionally only bars starting on one UTC `day`."""
    from marketlens.functions import utc_date
    from marketlens.schemas import STOCK_BARS

    bars = spark.read.schema(STOCK_BARS).parquet(path)
    return bars if day is None else bars.filter(utc_date("datetime") == F.lit(day))
