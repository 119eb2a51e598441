"""The warehouse: stage feeds, quarantine, the asset dimension, intraday facts and served results.

Layout under one root folder:

    stage/<feed>/load=<id>/        valid feed rows, one folder per append (no key)
    quarantine/<feed>/load=<id>/   rows that broke a NOT NULL rule, as received
    config/stock_universe/         one row per symbol
    dwh/asset_dim/                 asset dimension, with the ordering keys of its names
    dwh/dim_loads/                 stage loads whose assets the dimension holds already
    dwh/intraday_price_fact/       facts partitioned by snapshot_date (UTC) and asset_bucket
    dwh/daily_price_fact/          daily closes partitioned by price_date and asset_bucket
    dwh/daily_runs/                runs of large moves within a date, partitioned like the daily closes
    dwh/move_alerts/               alerts made up of those runs
    served/<name>/<scope>/         stored results, replaced as a whole

Appends are keyed by a load id, so writing the same load again replaces it instead of
adding rows. Each load's folder is marked with the times at which its rows arrived, so that later
reads of recent arrivals skip the loads that hold none. The intraday load writes the dimension first and then only the fact
partitions it touches, one (date, asset bucket) pair each, so a late bar rewrites a slice
of its day rather than the whole day; a rerun with the same input leaves the table as it
was. The bucket count is fixed for the life of a table; it comes from the session setting
`spark.marketlens.factBuckets` (default 1) unless given.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import storage
from marketlens.config import DEFAULT_LOAD_TIME
from marketlens.functions import as_utc
from marketlens.operators import alerts, dimension, facts, universe
from marketlens.operators.daily import daily_price_fact
from marketlens.operators.keyed import first_per_key, forget_sizes
from marketlens.schemas import (
    ASSET_DIM_STORED,
    DAILY_FACT,
    DAILY_FACT_STORED,
    DAILY_RUNS,
    DIM_LOADS,
    INTRADAY_FACT_STORED,
    MOVE_ALERTS,
    STOCK_UNIVERSE,
)
from marketlens.sources.stage import STAGE_SCHEMAS, quarantine_rows, stage_rows

FEEDS = ("crypto", "stock")
# A stored result stays readable for this long after a newer one took its place.
KEEP_VERSIONS = timedelta(hours=1)
ARRIVED = "_arrived"


class StageLoad(NamedTuple):
    """One append to the stage: its folder, a name that changes whenever it is written, and its rows' first and last arrival.

    The name is None, and the times say nothing, for a load whose writer stopped before marking it.
    """

    folder: str
    written: str | None
    first: int | None
    last: int | None


def _micros(time: datetime) -> int:
    return (as_utc(time) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


class Warehouse:
    """Tables of one warehouse under `root`. Every method returns lazy DataFrames."""

    def __init__(self, spark: SparkSession, root: str, stage_from: "Warehouse | None" = None,
                 buckets: int | None = None):
        """`stage_from` lets this warehouse read (and append to) another warehouse's stage."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.marketlens.factBuckets", "1"))
        self.stage_root = stage_from.stage_root if stage_from is not None else self.root
        self._served: dict[tuple[str, str], list[tuple[datetime, str]]] = {}
        # Timestamps as TIMESTAMP_MICROS keep Parquet statistics usable for pushdown.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    # Paths -----------------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # Stage -----------------------------------------------------------------------------
    def append_stage(
        self, feed: str, raw: DataFrame, load_time: datetime = DEFAULT_LOAD_TIME,
        load_id: str | None = None,
    ) -> str:
        """Validates `raw` feed rows and appends them to the stage and quarantine of `feed`.

        The rows land under `load=<load_id>`; writing one load id again replaces it.
        Returns the load id.
        """
        load_id = load_id or uuid.uuid4().hex
        for kind, rows in (("stage", stage_rows(raw, feed, load_time)),
                           ("quarantine", quarantine_rows(raw, feed))):
            rows.write.mode("overwrite").parquet(f"{self.stage_root}/{kind}/{feed}/load={load_id}")
        folder = f"{self.stage_root}/stage/{feed}/load={load_id}"
        arrived = F.unix_micros("ingestion_time")
        first, last = self.spark.read.schema(STAGE_SCHEMAS[feed]).parquet(folder).agg(F.min(arrived), F.max(arrived)).first()
        storage.mark(self.spark, f"{folder}/{ARRIVED}.{first}.{last}.{uuid.uuid4().hex}")
        forget_sizes()
        return load_id

    def _read_loads(self, kind: str, feed: str) -> DataFrame:
        schema = STAGE_SCHEMAS[feed]
        df = storage.read_or_empty(self.spark, f"{self.stage_root}/{kind}/{feed}", schema)
        return df.select(*[c.name for c in schema.fields])

    def stage(self, feed: str) -> DataFrame:
        """All stage rows of `feed`."""
        return self._read_loads("stage", feed)

    def stage_loads(self, feed: str) -> list[StageLoad]:
        """Every load of `feed`, from the names of its files alone."""
        root = f"{self.stage_root}/stage/{feed}"
        marks = storage.marks(self.spark, root, ARRIVED)
        loads = []
        for name in storage.child_names(self.spark, root):
            _, first, last, _ = marks[name].split(".") if name in marks else [None] * 4
            times = (None if t in (None, "None") else int(t) for t in (first, last))
            loads.append(StageLoad(f"{root}/{name}", f"{name}/{marks[name]}" if name in marks else None, *times))
        return loads

    def rows_of(self, feed: str, loads: Iterable[StageLoad]) -> DataFrame:
        """Stage rows of these loads."""
        folders = [load.folder for load in loads]
        schema = STAGE_SCHEMAS[feed]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def stage_since(self, feed: str, since: datetime | None) -> DataFrame:
        """Stage rows of the loads that hold any arrival after `since`, which are few when that is recent; None reads all."""
        if since is None:
            return self.stage(feed)
        bound = _micros(since)
        return self.rows_of(feed, [x for x in self.stage_loads(feed) if x.written is None or (x.last is not None and x.last > bound)])

    def stage_around(self, feed: str, as_of: datetime) -> DataFrame:
        """Stage rows of the loads that can hold the last arrival at or before `as_of`."""
        loads, bound = self.stage_loads(feed), _micros(as_of)
        # No load that ended before this one did can hold it.
        reached = max((x.last for x in loads if x.last is not None and x.last <= bound), default=None)
        return self.rows_of(feed, [
            x for x in loads if x.written is None or (x.first is not None and x.first <= bound and (reached is None or x.last >= reached))])

    def quarantine(self, feed: str) -> DataFrame:
        """All quarantined rows of `feed`."""
        return self._read_loads("quarantine", feed)

    # Universe --------------------------------------------------------------------------
    def write_universe(self, universe: DataFrame) -> None:
        universe.select("symbol", "name", "marketcap").write.mode("overwrite").parquet(
            self.path("config", "stock_universe"))

    def upsert_universe(self, listed: DataFrame) -> None:
        """Upserts companies (one row per symbol) into the stored universe."""
        # Checkpointed first, since the result is computed from the table that it replaces.
        self.write_universe(universe.upsert_universe(self.universe(), listed).checkpoint(eager=True))

    def universe(self) -> DataFrame:
        return storage.read_or_empty(self.spark, self.path("config", "stock_universe"), STOCK_UNIVERSE)

    # Dimension -------------------------------------------------------------------------
    def dim_stored(self) -> DataFrame:
        return storage.read_or_empty(self.spark, self.path("dwh", "asset_dim"), ASSET_DIM_STORED)

    def dim(self) -> DataFrame:
        """The asset dimension: asset_id, asset_type, symbol, name."""
        return dimension.public(self.dim_stored())

    def write_dim(self, dim_stored: DataFrame) -> None:
        """Replaces the dimension. The new rows are checkpointed first, since they may be
        computed from the stored dimension that is about to be overwritten."""
        stable = dim_stored.select(*[f.name for f in ASSET_DIM_STORED.fields]).checkpoint(eager=True)
        stable.orderBy("asset_type", "symbol").write.mode("overwrite").parquet(self.path("dwh", "asset_dim"))
        forget_sizes()

    def seed_dim(self, assets: DataFrame) -> None:
        """Starts the dimension from an existing asset table (asset_id, asset_type, symbol, name)."""
        self._note_loads([])
        self.write_dim(dimension.with_private_columns(assets))

    def _note_loads(self, written: Iterable[str]) -> None:
        rows = self.spark.createDataFrame([(name,) for name in written], DIM_LOADS)
        rows.coalesce(1).write.mode("overwrite").parquet(self.path("dwh", "dim_loads"))

    def upsert_new_assets(self) -> DataFrame:
        """Upserts the assets of every stage load that the dimension doesn't hold yet. Returns the new dimension.

        Names keep the time of their stage row, so the result is that of reading the whole stage again.
        """
        loads = {feed: self.stage_loads(feed) for feed in FEEDS}
        # One name per load, not per row.
        known = {row[0] for row in storage.read_or_empty(self.spark, self.path("dwh", "dim_loads"), DIM_LOADS).collect()}

        def key(feed: str, load: StageLoad) -> str:
            return f"{self.stage_root}/{feed}/{load.written}"

        new = {feed: [x for x in loads[feed] if x.written is None or key(feed, x) not in known] for feed in FEEDS}
        if any(new.values()):
            self.upsert_dim(dimension.seen_assets(*[self.rows_of(feed, new[feed]) for feed in FEEDS]), "newest")
            # Noted last: a load that stops before this is merged again, which changes nothing.
            self._note_loads(key(feed, x) for feed in FEEDS for x in loads[feed] if x.written is not None)
        return self.dim()

    def upsert_dim(self, seen: DataFrame, keep: str = "incoming") -> DataFrame:
        """Upserts seen assets into the stored dimension and writes it. Returns the new dimension.

        `seen` (one row per asset) is checkpointed first, so the stage is scanned once.
        """
        seen = seen.checkpoint(eager=True)
        self.write_dim(dimension.upsert_asset_dim(self.dim_stored(), seen, keep))
        return self.dim()

    # Facts -----------------------------------------------------------------------------
    def facts_stored(self) -> DataFrame:
        return storage.read_or_empty(
            self.spark, self.path("dwh", "intraday_price_fact"), INTRADAY_FACT_STORED)

    def facts(self) -> DataFrame:
        """Intraday facts with their snapshot_date partition column (public measures only)."""
        return self.facts_stored().select(*facts.PUBLIC, "snapshot_date")

    def with_partitions(self, fact_rows: DataFrame) -> DataFrame:
        """Fact rows with this table's partition columns."""
        return facts.with_partitions(fact_rows, self.buckets)

    def _pairs(self, df: DataFrame, date_col: str) -> list[tuple]:
        # Bounded by days times buckets, not by rows.
        return [(r[0], r[1]) for r in df.select(date_col, "asset_bucket").distinct().collect()]

    def _restrict(self, df: DataFrame, date_col: str, pairs: list[tuple]) -> DataFrame:
        """Rows of the given (date, bucket) partitions, pruned by date and then matched exactly."""
        wanted = self.spark.createDataFrame(pairs, f"{date_col} date, asset_bucket int")
        dates = sorted({d for d, _ in pairs})
        return df.filter(F.col(date_col).isin(dates)).join(
            F.broadcast(wanted), [date_col, "asset_bucket"], "left_semi")

    def upsert_facts(self, incoming: DataFrame, keep: str = "incoming") -> list[tuple]:
        """Merges incoming stored-form facts into the (date, bucket) partitions they touch.

        `incoming` may hold several revisions of a fact. Returns the touched pairs.
        """
        rows = incoming.select(*facts.STORED)
        path = self.path("dwh", "intraday_price_fact")
        if not storage.exists(self.spark, path):
            # First load: every partition is new, so nothing needs merging. Rows in ranges of the table's own order are
            # moved and sorted once, both to choose among revisions and to be written; a large day takes several ranges.
            ranges = rows.repartitionByRange(*facts.PARTITIONS, *facts.KEY)
            self._write_sorted(facts.newest_facts(ranges), path, "snapshot_date", ["asset_id", "snapshot_ts"])
            return self._pairs(self.facts_stored(), "snapshot_date")
        rows = facts.newest_facts(rows).checkpoint(eager=True)
        touched = self._pairs(rows, "snapshot_date")
        if not touched:
            return []
        existing = self._restrict(self.facts_stored(), "snapshot_date", touched)
        merged = facts.merge_facts(existing, rows, keep).checkpoint(eager=True)
        self._write_dated(merged, path, "snapshot_date", ["asset_id", "snapshot_ts"])
        return touched

    def _write_dated(self, df: DataFrame, path: str, date_col: str, order: list[str]) -> None:
        # Rebalancing on the partition columns sends each (date, bucket) to one task, so
        # files stay few and large; adaptive execution splits an oversized partition (a
        # hot asset's day) across tasks and merges small ones. No sampling pass is needed.
        self._write_sorted(df.hint("rebalance", date_col, "asset_bucket"), path, date_col, order)

    def _write_sorted(self, df: DataFrame, path: str, date_col: str, order: list[str]) -> None:
        (
            df.sortWithinPartitions(date_col, "asset_bucket", *order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(date_col, "asset_bucket")
            .parquet(path)
        )
        forget_sizes()

    # Daily table kept by streaming loads -------------------------------------------------
    def daily_stored(self) -> DataFrame:
        df = storage.read_or_empty(self.spark, self.path("dwh", "daily_price_fact"), DAILY_FACT_STORED)
        return df.select(*[f.name for f in DAILY_FACT.fields])

    def refresh_daily(self, pairs: list[tuple]) -> None:
        """Recomputes the stored daily closes of the given (date, bucket) partitions."""
        if not pairs:
            return
        day = daily_price_fact(self._restrict(self.facts_stored(), "snapshot_date", pairs), with_time=True)
        day = day.withColumn("asset_bucket", facts.asset_bucket("asset_id", self.buckets))
        self._write_dated(day, self.path("dwh", "daily_price_fact"), "price_date", ["asset_id"])

    def last_seen(self) -> DataFrame:
        """Each asset's latest snapshot of all time, from the daily table (one row per asset)."""
        daily = storage.read_or_empty(self.spark, self.path("dwh", "daily_price_fact"), DAILY_FACT_STORED)
        return daily.groupBy("asset_id").agg(F.max("last_snapshot_ts").alias("last_ts"))

    # Alerts kept by streaming loads -------------------------------------------------------
    def alerts(self) -> DataFrame:
        return storage.read_or_empty(self.spark, self.path("dwh", "move_alerts"), MOVE_ALERTS)

    def refresh_alerts(self, pairs: list[tuple], assets: DataFrame, threshold: float) -> None:
        """Brings the stored alerts up to date after a load that touched these (date, bucket) partitions and `assets`.

        Facts are read for those partitions only; the assets' other dates are known by their stored runs.
        """
        if not pairs:
            return
        runs = alerts.daily_runs(self._restrict(self.facts_stored(), "snapshot_date", pairs), threshold)
        runs = runs.withColumn("asset_bucket", facts.asset_bucket("asset_id", self.buckets))
        path = self.path("dwh", "daily_runs")
        self._write_dated(runs, path, "price_date", ["asset_id", "started_at"])
        touched = assets.select("asset_id").distinct().checkpoint(eager=True)
        stored = storage.read_or_empty(self.spark, path, DAILY_RUNS)
        renewed = alerts.join_runs(stored.join(touched, "asset_id", "left_semi"))
        kept = self.alerts().join(touched, "asset_id", "left_anti")
        current = kept.unionByName(renewed).checkpoint(eager=True)
        current.write.mode("overwrite").parquet(self.path("dwh", "move_alerts"))

    # Served results --------------------------------------------------------------------
    def publish(self, name: str, scope: str, df: DataFrame) -> None:
        """Replaces the stored result `name`/`scope` entirely; an empty result stays empty.

        Each version gets a folder of its own, and readers take the newest complete one, so a DataFrame
        over an older version stays readable. Versions that this object wrote are removed
        KEEP_VERSIONS after a newer one took their place.
        """
        now = datetime.now(timezone.utc)
        version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(self.path("served", name, scope, version))
        written = self._served.setdefault((name, scope), [])
        written.append((now, version))
        while len(written) > 1 and now - written[1][0] > KEEP_VERSIONS:
            storage.remove(self.spark, self.path("served", name, scope, written.pop(0)[1]))
        forget_sizes()

    def served(self, name: str, scope: str, schema) -> DataFrame:
        folder = self.path("served", name, scope)
        complete = [v for v in storage.child_names(self.spark, folder) if storage.exists(self.spark, f"{folder}/{v}/_SUCCESS")]
        return storage.read_or_empty(self.spark, f"{folder}/{max(complete, default='none')}", schema)

    # The load --------------------------------------------------------------------------
    def load_intraday(
        self, as_of: datetime, lookback: timedelta | None = None, keep: str = "incoming"
    ) -> None:
        """One intraday load: every asset of the stage into the dimension, then fresh facts of both feeds.

        With `lookback`, only stage rows with ingestion_time > as_of - lookback become
        facts (no upper bound); None loads all rows. Loads of the stage that hold neither new assets nor fresh rows
        are not read.
        """
        dim = self.upsert_new_assets()
        since = None if lookback is None else as_utc(as_of) - lookback
        self._load_facts(dim, self.stage_since("crypto", since), self.stage_since("stock", since), as_of, lookback, keep)
        self.refresh_served(as_of)

    def load_rows(
        self, crypto: DataFrame, stock: DataFrame, as_of: datetime, lookback: timedelta | None = None, keep: str = "newest"
    ) -> None:
        """Loads these stage rows, such as those of chosen days, into the dimension, the facts and the daily closes.

        With keep='newest', rows of any age can be loaded again without replacing what arrived after them.
        """
        dim = self.upsert_dim(dimension.seen_assets(crypto, stock), keep)
        self._load_facts(dim, crypto, stock, as_of, lookback, keep)

    def _load_facts(self, dim: DataFrame, crypto: DataFrame, stock: DataFrame, as_of: datetime, lookback: timedelta | None, keep: str) -> None:
        incoming = self.with_partitions(
            facts.crypto_fact_rows(crypto, dim, as_of, lookback, revisions=True).unionByName(
                facts.stock_fact_rows(stock, dim, as_of, lookback, revisions=True)))
        self.refresh_daily(self.upsert_facts(incoming, keep))

    def refresh_served(self, as_of: datetime) -> None:
        """Recomputes the stored results, so that readers see what was just loaded."""
        from marketlens.plans.refresh import refresh_snapshots

        refresh_snapshots(self, as_of, daily=self.daily_as_of(as_of))

    def replay_loads(self, start: datetime, end: datetime, step: timedelta) -> None:
        """The outcome of running the load every `step` from start + step to `end`.

        Run k has as_of = start + k * step, sees only stage rows with ingestion_time <=
        its as_of, and loads those with ingestion_time in (as_of - step, as_of]; a later
        run replaces what an earlier one loaded for the same key. The runs are folded
        into one plan: each stage row is tagged with its run, and per key the latest run
        wins, then the newest arrival. The dimension ends as the last run leaves it.
        """
        start, end = as_utc(start), as_utc(end)
        stage_c = self.stage("crypto").filter(F.col("ingestion_time") <= F.lit(end))
        stage_s = self.stage("stock").filter(F.col("ingestion_time") <= F.lit(end))
        dim = self.upsert_dim(dimension.seen_assets(stage_c, stage_s), "incoming")
        step_us = int(step.total_seconds() * 1_000_000)

        def in_runs(stage: DataFrame) -> DataFrame:
            since = F.unix_micros("ingestion_time") - F.lit(int(start.timestamp() * 1_000_000))
            return stage.filter(F.col("ingestion_time") > F.lit(start)).withColumn(
                "_run", F.ceil(since / F.lit(step_us)))

        c_rows = facts.crypto_fact_rows(in_runs(stage_c), dim, end, None)
        s_in = in_runs(stage_s).join(
            dim.filter(F.col("asset_type") == "stock").select("asset_id", "symbol"), "symbol")
        s_best = first_per_key(s_in, ["asset_id", "datetime"], [F.col("_run").desc()] + facts.stock_row_order())
        s_rows = facts.stock_fact_rows(s_best.drop("asset_id", "_run"), dim, end, None)
        incoming = self.with_partitions(c_rows.unionByName(s_rows))
        self.refresh_daily(self.upsert_facts(incoming, "incoming"))
        self.refresh_served(end)

    # SQL -------------------------------------------------------------------------------
    def register_views(self) -> None:
        """Makes asset_dim, intraday_price_fact and daily_price_fact queryable by SQL name."""
        self.dim().createOrReplaceTempView("asset_dim")
        self.facts().createOrReplaceTempView("intraday_price_fact")
        self.daily_stored().createOrReplaceTempView("daily_price_fact")

    def daily_as_of(self, as_of: datetime) -> DataFrame:
        """Daily closes built only from facts at or before as_of.

        Stored days before as_of's UTC date are used as they are; that date itself is
        rebuilt from its facts at or before as_of.
        """
        from marketlens.operators.daily import facts_as_of

        as_of = as_utc(as_of)
        day = as_of.date()
        before = self.daily_stored().filter(F.col("price_date") < F.lit(day))
        today = daily_price_fact(
            facts_as_of(self.facts(), as_of).filter(F.col("snapshot_date") == F.lit(day)))
        return before.unionByName(today)
