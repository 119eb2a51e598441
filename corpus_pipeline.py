"""A training corpus from raw documents, in stages that each write their result and read it back.

Each stage takes (spark, docs, folder of landed tables) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, mixing, quality, shards, simhash
from marketlens.llm.jobs import table
from marketlens.llm.storage import discarding, stored

SHARDS = 24


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    return docs.where(quality.score(F.col("text"), model) >= (quality.THRESHOLD if model else 0.0))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontamination.decontaminate(docs, table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach the mix's shares."""
    whole = docs.select(F.struct("*").alias("document"), "source", mixing.count_words().alias("words"))
    return mixing.repeat(mixing.mix(whole, size=F.col("words"))).select("document.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return shards.shard(docs, SHARDS)


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded corpus made from the folder's documents, the only table that stays in the checkpoint folder."""
    docs = table(spark, folder, "documents")
    with discarding(spark):
        for n, (name, stage) in enumerate(STAGES, 1):
            with discarding(spark):
                docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), outlive=2 if n == len(STAGES) else 1)
    return docs
