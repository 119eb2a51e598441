"""Alerts: runs of an asset's snapshots during which its daily move stays large.

Runs are found one UTC date at a time, and a second step joins those that go on over midnight. A late bar then
changes the runs of its own date only, whatever its age, and an asset's alerts follow from a few rows per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import is_real, utc_date

DEFAULT_THRESHOLD = 0.05


def daily_runs(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Runs of facts whose return is at least `threshold` up or down, for every asset and UTC date.

    Facts without a real return don't count. `from_first` and `to_last` tell whether a run holds the first or the
    last counted fact of its date. A date without a run has one row with a NULL `started_at`, and
    `counted` tells whether it has counted facts, which part the runs around it.
    """
    if "snapshot_date" not in facts.columns:
        facts = facts.withColumn("snapshot_date", utc_date("snapshot_ts"))
    day = ["asset_id", "snapshot_date"]
    in_time = Window.partitionBy(*day).orderBy("snapshot_ts")
    counted = facts.filter(is_real("return_24h")).withColumn("_large", F.abs("return_24h") >= F.lit(threshold))
    numbered = counted.withColumn("_at", F.row_number().over(in_time)).withColumn("_calm", F.sum(F.when(F.col("_large"), 0).otherwise(1)).over(in_time))
    runs = numbered.filter("_large").groupBy(*day, "_calm").agg(
        F.min("snapshot_ts").alias("started_at"), F.max("snapshot_ts").alias("last_at"), F.count("*").alias("snapshots"),
        F.max(F.struct(F.abs("return_24h").alias("size"), F.col("return_24h").alias("value"))).alias("peak"),
        (F.min("_at") == 1).alias("from_first"), F.max("_at").alias("_to"))
    days = facts.groupBy(*day).agg(F.count(F.when(is_real("return_24h"), 1)).alias("_counted"))
    return days.join(runs, day, "left").select(
        "asset_id", F.col("snapshot_date").alias("price_date"), "started_at", "last_at", "snapshots", F.col("peak.value").alias("peak_return"),
        F.coalesce("from_first", F.lit(False)).alias("from_first"), F.coalesce(F.col("_to") == F.col("_counted"), F.lit(False)).alias("to_last"),
        (F.col("_counted") > 0).alias("counted"))


def join_runs(runs: DataFrame) -> DataFrame:
    """Alerts per asset: the runs of single dates, joined where one goes on as the next counted date begins."""
    in_time = Window.partitionBy("asset_id").orderBy("price_date", "started_at")
    backwards = Window.partitionBy("asset_id").orderBy(F.desc("price_date"), F.desc("started_at"))
    goes_on = F.col("from_first") & F.coalesce(F.lag("to_last").over(in_time), F.lit(False))
    linked = runs.filter("counted").withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_latest", F.row_number().over(backwards) == 1)
    peak = F.max(F.struct(F.abs("peak_return").alias("size"), F.col("peak_return").alias("value")))
    return (
        linked.withColumn("_run", F.sum("_new").over(in_time))
        .filter(F.col("started_at").isNotNull())
        .groupBy("asset_id", "_run")
        .agg(
            F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"), F.sum("snapshots").alias("snapshots"),
            peak.alias("peak"), F.max(F.col("_latest") & F.col("to_last")).alias("is_open"))
        .select("asset_id", "started_at", "last_at", "snapshots", F.col("peak.value").alias("peak_return"), "is_open")
    )


def move_alerts(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All alerts of a fact table."""
    return join_runs(daily_runs(facts, threshold))
