"""Groups of assets that behave alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import is_finite

MEASURES = ["mean_return", "volatility", "log_volume"]


def behaviour(daily: DataFrame) -> DataFrame:
    """Mean and deviation of the daily returns and the logarithm of the mean volume, per asset with two usable days."""
    usable = daily.filter(is_finite("return_1d") & is_finite("volume_usd") & (F.col("volume_usd") >= 0))
    return usable.groupBy("asset_id").agg(
        F.count("*").alias("_days"), F.avg("return_1d").alias("mean_return"), F.stddev_samp("return_1d").alias("volatility"),
        F.log1p(F.avg("volume_usd")).alias("log_volume")).filter("_days >= 2").drop("_days")


def scaled(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Adds `_<measure>`, scaled over all rows to mean 0 and standard deviation 1; 0 where the measure is constant."""
    stats = rows.agg(*[f(m).alias(f"{name}_{m}") for m in measures for name, f in (("mean", F.avg), ("sd", F.stddev_samp), ("low", F.min), ("high", F.max))]).first()
    return rows.withColumns({
        f"_{m}": F.lit(0.0) if stats[f"low_{m}"] == stats[f"high_{m}"] else (F.col(m) - stats[f"mean_{m}"]) / stats[f"sd_{m}"] for m in measures})


def asset_peer_groups(daily: DataFrame, dim: DataFrame, k: int = 8, starts: int = 6) -> DataFrame:
    """Every asset with its measures and one of up to k groups of assets that are near to each other in them.

    The groups come from k-means over the scaled measures: the best of `starts` runs, each until no group moves. The
    numbers of the groups mean nothing. Assets without two days of finite returns and volumes are left out.
    """
    rows = behaviour(daily).join(dim.select("asset_id", "asset_type", "symbol"), "asset_id")
    # One row per asset, stored once for all passes of all runs.
    rows = rows.select("asset_type", "symbol", *MEASURES).checkpoint(eager=True)
    if rows.isEmpty():
        return rows.withColumn("peer_group", F.lit(None).cast("int"))
    points = VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_point").transform(scaled(rows, MEASURES))
    # Random starting points among distinct ones are distinct groups, which k-means needs. Weights stand for the repeats.
    distinct = points.groupBy("_point").agg(F.count("*").alias("_weight")).checkpoint(eager=True)
    k = min(k, distinct.limit(k).count())
    if k < 2:
        return rows.withColumn("peer_group", F.lit(0))
    means = KMeans(k=k, initMode="random", maxIter=200, tol=0.0, featuresCol="_point", predictionCol="peer_group", weightCol="_weight")
    models = [means.setSeed(seed).fit(distinct) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("asset_type", "symbol", *MEASURES, "peer_group")
