"""Stock records as JSON lines: the hand-off between the vendor download and the stock stage.

Records keep NULL fields and non-ASCII text, and give the bar time as ISO 8601 text with
a UTC offset. Reading them back restores the same instants and numbers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_LOAD_TIME
from marketlens.functions import as_utc, iso_utc
from marketlens.schemas import STOCK_RECORD


def write_records_json(snapshot: DataFrame, path: str) -> None:
    """Writes stock snapshot rows as JSON lines, NULL fields included, to `path` (replaced)."""
    out = snapshot.withColumn("datetime", iso_utc("datetime"))
    out.select(*[f.name for f in STOCK_RECORD.fields]).write.mode("overwrite").option(
        "ignoreNullFields", False).json(path)


def read_records_json(spark: SparkSession, path: str) -> DataFrame:
    """Reads stock records back with the declared record schema."""
    return spark.read.schema(STOCK_RECORD).json(path)


def records_to_stage(recs: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Stock records in stock stage form: prices renamed, time parsed, stamped with load_time."""
    return recs.select(
        F.lit(as_utc(load_time)).alias("ingestion_time"),
        "symbol",
        "name",
        F.try_to_timestamp("datetime").alias("datetime"),
        F.col("open").alias("open_price"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        "volume",
        "volume_usd",
        "return_24h",
    )
