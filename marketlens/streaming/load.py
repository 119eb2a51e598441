"""The continuous warehouse load: both feeds as one stream, loaded in every micro-batch.

Each micro-batch appends its valid rows to the stage (quarantining the rest), upserts the
dimension, then upserts the facts of the dates it touches. There is no watermark: a bar
of any age is accepted. Merges keep the fact from the newest stage row and the name
from the newest stage row, using ordering keys stored beside the rows, so any split of
the input into micro-batches and any stop and restart give the table a single backfill
load gives (asset ids aside, which follow arrival order).

Optional work after each micro-batch:
* `keep_daily`: recompute the stored daily closes of the touched dates only;
* `track_latest`: keep each feed's latest poll batch at or before as_of;
* `refresh`: recompute and store the five served results;
* `alert_from`: keep the alerts of moves of at least this size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import storage
from marketlens.config import DEFAULT_AS_OF, DEFAULT_LOAD_TIME, DEFAULT_TOP_N
from marketlens.functions import as_utc
from marketlens.operators import dimension, facts
from marketlens.plans.refresh import refresh_snapshots
from marketlens.sources.stage import STAGE_SCHEMAS
from marketlens.streaming.feeds import feed_stream, stream_tag

FEEDS = ("crypto", "stock")


def _envelope(df: DataFrame, feed: str) -> DataFrame:
    """Wraps a feed's rows as (feed, crypto, stock) so both feeds can share one stream."""
    cols = {}
    for f in FEEDS:
        struct_type = STAGE_SCHEMAS[f]
        cols[f] = F.struct(*[F.col(c.name) for c in struct_type.fields]) if f == feed else \
            F.lit(None).cast(struct_type)
    return df.select(F.lit(feed).alias("feed"), cols["crypto"].alias("crypto"), cols["stock"].alias("stock"))


class StreamingLoad:
    """Micro-batch handler loading a warehouse; pass `process` to `foreachBatch`."""

    def __init__(self, wh, checkpoint: str, as_of: datetime = DEFAULT_AS_OF,
                 load_time: datetime = DEFAULT_LOAD_TIME, n: int = DEFAULT_TOP_N,
                 keep_daily: bool = True, track_latest: bool = False, refresh: bool = False,
                 alert_from: float | None = None):
        self.wh = wh
        self.as_of = as_utc(as_of)
        self.load_time = load_time
        self.n = n
        self.keep_daily = keep_daily
        self.track_latest = track_latest
        self.refresh = refresh
        self.alert_from = alert_from
        self.tag = stream_tag(checkpoint)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        load_id = f"{self.tag}-{batch_id:09d}"
        # Not persisted: reading the landed files again costs less than a copy of the whole batch.
        for feed in FEEDS:
            rows = batch.filter(F.col("feed") == feed).select(f"{feed}.*")
            wh.append_stage(feed, rows, self.load_time, load_id)
        stage_c = self.stage_load("crypto", load_id)
        stage_s = self.stage_load("stock", load_id)
        seen = dimension.seen_assets(stage_c, stage_s).checkpoint(eager=True)
        dim = wh.upsert_dim(seen, "newest")
        incoming = wh.with_partitions(
            facts.crypto_fact_rows(stage_c, dim, self.as_of, None, revisions=True).unionByName(
                facts.stock_fact_rows(stage_s, dim, self.as_of, None, revisions=True)))
        touched = wh.upsert_facts(incoming, "newest")
        if self.keep_daily:
            wh.refresh_daily(touched)
        if self.alert_from is not None:
            # The assets of the batch are known already; its facts need not be built again for them.
            wh.refresh_alerts(touched, dim.join(seen, dimension.KEY, "left_semi"), self.alert_from)
        if self.track_latest:
            for feed, stage in (("crypto", stage_c), ("stock", stage_s)):
                self.update_latest(feed, stage, batch_id)
        if self.refresh:
            refresh_snapshots(wh, self.as_of, self.n, wh.daily_as_of(self.as_of) if self.keep_daily else None)

    def stage_load(self, feed: str, load_id: str) -> DataFrame:
        schema = STAGE_SCHEMAS[feed]
        return storage.read_or_empty(self.wh.spark, f"{self.wh.stage_root}/stage/{feed}/load={load_id}", schema)

    # Latest poll batch, one version per micro-batch ------------------------------------
    def _versions(self, feed: str) -> str:
        return self.wh.path("served", "latest_batch_versions", feed)

    def latest_version(self, feed: str, before: int | None = None) -> DataFrame:
        """The stored latest batch of `feed` after the last micro-batch (before `before`)."""
        names = [n for n in storage.child_names(self.wh.spark, self._versions(feed)) if n.startswith("v=")]
        ids = sorted(int(n[2:]) for n in names)
        if before is not None:
            ids = [i for i in ids if i < before]
        schema = STAGE_SCHEMAS[feed]
        if not ids:
            return self.wh.spark.createDataFrame([], schema)
        return storage.read_or_empty(self.wh.spark, f"{self._versions(feed)}/v={ids[-1]:09d}", schema)

    def update_latest(self, feed: str, stage: DataFrame, batch_id: int) -> None:
        prev = self.latest_version(feed, before=batch_id)
        candidates = prev.unionByName(stage.filter(F.col("ingestion_time") <= F.lit(self.as_of)))
        newest = candidates.agg(F.max("ingestion_time").alias("_newest"))
        # A single-row aggregate: broadcasting it has a fixed size.
        current = candidates.join(F.broadcast(newest), F.col("ingestion_time") == F.col("_newest")).drop(
            "_newest")
        current.write.mode("overwrite").parquet(f"{self._versions(feed)}/v={batch_id:09d}")


def run_streaming_load(
    wh, crypto_source: str, stock_source: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, **options,
) -> StreamingLoad:
    """Runs the streaming load of both feeds into `wh` until the landed files are processed.

    Returns the handler, whose warehouse holds the result. With available_now=False the
    query keeps running; it is reachable as `handler.query`.
    """
    spark = wh.spark
    handler = StreamingLoad(wh, checkpoint, **options)
    stream = _envelope(feed_stream(spark, crypto_source, "crypto", max_files_per_trigger), "crypto").unionByName(
        _envelope(feed_stream(spark, stock_source, "stock", max_files_per_trigger), "stock"))
    writer = stream.writeStream.foreachBatch(handler.process).option("checkpointLocation", checkpoint)
    if available_now:
        handler.query = writer.trigger(availableNow=True).start()
        handler.query.awaitTermination()
    else:
        handler.query = writer.start()
    return handler
