"""Feed files read as streams, and the streaming stage append.

Each micro-batch is validated like a batch append and written under a load id made of
the stream's tag and the batch id. The file source's offsets live in the checkpoint, so
a restart resumes after the last committed batch, and a batch replayed after a failure
rewrites its own folders instead of adding rows: every input row lands exactly once in
the stage or the quarantine.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlens import storage
from marketlens.config import DEFAULT_LOAD_TIME
from marketlens.sources.stage import STAGE_SCHEMAS


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file source accepts: a folder as is, a single file as a one-file glob."""
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def feed_stream(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed's landed Parquet files as a stream with the declared stage schema."""
    reader = spark.readStream.schema(STAGE_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, path))


def stream_tag(checkpoint: str) -> str:
    """A stable tag for the load ids of one stream, derived from its checkpoint location."""
    return "s" + hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def run_stage_stream(
    wh, feed: str, source: str, checkpoint: str, load_time: datetime = DEFAULT_LOAD_TIME,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Appends a feed stream to the stage of warehouse `wh`, quarantining invalid rows.

    With `available_now` the stream processes what has landed and stops; otherwise the
    running query is returned.
    """
    tag = stream_tag(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        wh.append_stage(feed, batch, load_time, f"{tag}-{batch_id:09d}")

    writer = (
        feed_stream(wh.spark, source, feed, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
