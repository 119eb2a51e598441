"""Scans of landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads Parquet at `path` with a declared schema; columns not in the schema are not read."""
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the landed table `name` from `folder/<name>.parquet` with its declared schema."""
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", INPUT_SCHEMAS[name])
