"""Landed vendor quote documents (JSON lines, one lookup per line), read with a declared schema.

Values stay text here; `operators.ingest.quotes_parse` turns them into numbers leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import STOCK_QUOTES


def read_quotes_json(spark: SparkSession, path: str) -> DataFrame:
    """Quote documents with fetch_id, fetched_at, symbol and the three value texts."""
    return spark.read.schema(STOCK_QUOTES).option("mode", "PERMISSIVE").json(path)
