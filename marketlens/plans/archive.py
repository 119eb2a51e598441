"""An archive of the stage feeds by the UTC date on which rows arrived.

The stage only ever grows, and most loads need its last arrivals. The archive keeps each distinct row once in a
partition for its date, so a load of chosen dates reads those partitions and no others.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import storage
from marketlens.functions import utc_date
from marketlens.sources.stage import STAGE_SCHEMAS


class StageArchive:
    """Archived rows of both feeds under `root`, in `<feed>/ingest_date=<date>/`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Timestamps as TIMESTAMP_MICROS keep Parquet statistics usable for pushdown.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    def rows(self, feed: str, days: Iterable[date] | None = None) -> DataFrame:
        """Archived rows of `feed` in stage form plus `ingest_date`: all, or those that arrived on the given UTC dates."""
        schema = T.StructType([*STAGE_SCHEMAS[feed].fields, T.StructField("ingest_date", T.DateType())])
        found = storage.read_or_empty(self.spark, f"{self.root}/{feed}", schema)
        return found if days is None else found.filter(F.col("ingest_date").isin(sorted(set(days))))

    def add(self, feed: str, stage: DataFrame) -> list[date]:
        """Archives stage rows, each distinct one once, and returns the dates on which they arrived.

        Only those dates' partitions are rewritten. Archiving the same rows again changes nothing.
        """
        columns = STAGE_SCHEMAS[feed].fieldNames()
        dated = stage.select(*columns, utc_date("ingestion_time").alias("ingest_date"))
        days = [row[0] for row in dated.select("ingest_date").distinct().collect()]  # as many as days, not as rows
        # Checkpointed, since the partitions that are read are then replaced.
        merged = dated.unionByName(self.rows(feed, days)).distinct().checkpoint(eager=True)
        (
            merged.hint("rebalance", "ingest_date")
            .sortWithinPartitions("ingest_date", "ingestion_time", "symbol")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingest_date")
            .parquet(f"{self.root}/{feed}")
        )
        return days


def archive_profile(stages: dict[str, DataFrame], archive: StageArchive, facts: DataFrame) -> DataFrame:
    """Rows in the stage, rows in the archive and facts, per feed and UTC date of arrival.

    `facts` are in stored form, which tells when the row behind each fact arrived; a date whose rows were all
    replaced by later arrivals has 0.
    """
    loaded = facts.groupBy(F.col("_feed").alias("feed"), utc_date("_ingestion_time").alias("ingest_date")).agg(F.count("*").alias("facts"))
    counts = None
    for feed, stage in stages.items():
        staged = stage.groupBy(utc_date("ingestion_time").alias("ingest_date")).agg(F.count("*").alias("stage_rows"))
        kept = archive.rows(feed).groupBy("ingest_date").agg(F.count("*").alias("archived_rows"))
        one = staged.join(kept, "ingest_date").select(F.lit(feed).alias("feed"), "ingest_date", "stage_rows", "archived_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts.join(loaded, ["feed", "ingest_date"], "left").na.fill(0, ["facts"])
