"""Contiguous shards of near-equal size, cut from global prefix sums of the documents' bytes.

Documents get a fixed order (by a hash of their content), which falls into buckets. The byte totals of
the buckets give every bucket its global offset, a running sum within the bucket gives every document its
own, and the shards are cut at equal distances along that line. No bucket, text or source can grow hot:
the hash takes in the whole row, so even copies of one text spread over all buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import row_hash, set_aside

BUCKETS = 1 << 14


def document_bytes(text: str = "text", overhead: int = 8) -> Column:
    """The UTF-8 bytes of a text (null: none) plus a fixed overhead per document."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + F.lit(overhead)).cast("long")


def shard(documents: DataFrame, shards: int, size: Column | None = None, buckets: int = BUCKETS) -> DataFrame:
    """`documents` plus `size`, `shard` (0 to `shards` - 1) and `slot` (0, 1, ... within the shard).

    A document goes to the shard that holds its middle byte, so no cut is off by more than half a document.
    Reruns give the same shards; fully equal rows are interchangeable. An empty table gives an empty
    result. Columns of the input that are called `size`, `shard` or `slot` get an underscore after their name.
    """
    size = document_bytes() if size is None else size
    kept = set_aside(documents, ("size", "shard", "slot"))
    place = row_hash(documents)  # the order needs every column: copies of a text differ in their other columns

    rows = documents.select(
        F.struct(*kept).alias("row"), size.alias("size"), place.alias("place"), F.pmod(place, F.lit(buckets)).alias("bucket")
    )
    totals = rows.groupBy("bucket").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    # One row per bucket at most, so this window is small whatever the corpus holds.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("bytes").over(everything), F.lit(1)).alias("total"),
    )

    def placed(rows: DataFrame) -> DataFrame:
        upto = Window.partitionBy("bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
        middle = F.col("bytes_before") + F.sum("size").over(upto) - F.col("size") / 2
        return (
            rows.join(F.broadcast(offsets), "bucket")  # `buckets` rows at most
            .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
            .withColumn("index", F.col("rows_before") + F.count("*").over(upto) - 1)
        )

    first = placed(rows.select("size", "place", "bucket")).groupBy("shard").agg(F.min("index").alias("first"))
    return (
        placed(rows)
        .join(F.broadcast(first), "shard")  # one row per shard
        .select("row.*", "size", "shard", (F.col("index") - F.col("first")).cast("long").alias("slot"))
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Writes one subfolder per shard, its documents in slot order."""
    (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(folder)
    )
