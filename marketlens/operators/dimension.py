"""The asset dimension: one row per (asset_type, symbol) with a stable surrogate `asset_id`.

Every asset seen anywhere in a stage feed is upserted: existing keys keep their id, new
keys get the next ids in (asset_type, symbol) binary order, and the name comes from the
newest stage row of the asset. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.keyed import broadcast_if_small, first_per_key, number_rows

KEY = ["asset_type", "symbol"]
PRIVATE = ["_name_ingestion_time", "_name_rank", "_name_coin_id", "_name_datetime"]
# Which stage row names an asset: the newest arrival; then the best coin rank, the
# smallest coin id, the newest bar and the smallest name.
def name_order() -> list:
    return [
        F.col("_name_ingestion_time").desc_nulls_last(),
        F.col("_name_rank").asc_nulls_last(),
        F.col("_name_coin_id").asc_nulls_last(),
        F.col("_name_datetime").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]


def seen_assets(stage_crypto: DataFrame | None, stage_stock: DataFrame | None) -> DataFrame:
    """One row per asset found in the stages, with the name of its newest stage row."""
    parts = []
    if stage_crypto is not None:
        parts.append(
            stage_crypto.select(
                F.lit("crypto").alias("asset_type"),
                "symbol",
                "name",
                F.col("ingestion_time").alias("_name_ingestion_time"),
                F.col("rank").alias("_name_rank"),
                F.col("id").alias("_name_coin_id"),
                F.lit(None).cast("timestamp").alias("_name_datetime"),
            )
        )
    if stage_stock is not None:
        parts.append(
            stage_stock.select(
                F.lit("stock").alias("asset_type"),
                "symbol",
                "name",
                F.col("ingestion_time").alias("_name_ingestion_time"),
                F.lit(None).cast("int").alias("_name_rank"),
                F.lit(None).cast("string").alias("_name_coin_id"),
                F.col("datetime").alias("_name_datetime"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Only the newest arrivals of an asset can name it. Finding their time first leaves few rows to sort.
    newest = rows.groupBy(*KEY).agg(F.max("_name_ingestion_time").alias("_newest"))
    newest = broadcast_if_small(newest.withColumnsRenamed({c: f"_of_{c}" for c in KEY}))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in KEY] + [F.col("_name_ingestion_time").eqNullSafe(F.col("_newest"))]
    return first_per_key(rows.join(newest, same, "left_semi"), KEY, name_order())


def with_private_columns(dim: DataFrame) -> DataFrame:
    """Adds empty name-ordering columns to a dimension that lacks them."""
    out = dim
    types = {"_name_ingestion_time": "timestamp", "_name_rank": "int", "_name_coin_id": "string",
             "_name_datetime": "timestamp"}
    for c in PRIVATE:
        if c not in dim.columns:
            out = out.withColumn(c, F.lit(None).cast(types[c]))
    return out.select("asset_id", *KEY, "name", *PRIVATE)


def upsert_asset_dim(current: DataFrame, seen: DataFrame, keep: str = "incoming") -> DataFrame:
    """Upserts `seen` assets into the `current` dimension on (asset_type, symbol).

    keep='incoming' lets a seen asset's name overwrite the stored one, even with NULL, as
    a load over the whole stage does. keep='newest' keeps whichever name came from the
    newer stage row, so that loads in any order and any split agree.
    Returns the stored form, private ordering columns included.
    """
    cur = with_private_columns(current)
    incoming = seen.select(*KEY, "name", *PRIVATE)
    if keep == "incoming":
        candidates = cur.drop("asset_id").withColumn("_prio", F.lit(1)).unionByName(
            incoming.withColumn("_prio", F.lit(0))
        )
        named = first_per_key(candidates, KEY, [F.col("_prio").asc()]).drop("_prio")
    elif keep == "newest":
        named = first_per_key(cur.drop("asset_id").unionByName(incoming), KEY, name_order())
    else:
        raise ValueError(f"keep must be 'incoming' or 'newest', not {keep!r}")
    with_ids = named.join(cur.select("asset_id", *KEY), KEY, "left")
    existing = with_ids.filter(F.col("asset_id").isNotNull())
    new = with_ids.filter(F.col("asset_id").isNull()).drop("asset_id")
    start = current.agg(F.max("asset_id")).first()[0] or 0
    numbered = number_rows(new, KEY, "asset_id", int(start))
    return existing.unionByName(numbered).select("asset_id", *KEY, "name", *PRIVATE)


def public(dim: DataFrame) -> DataFrame:
    """The dimension's public columns."""
    return dim.select(F.col("asset_id").cast("long"), "asset_type", "symbol", "name")
