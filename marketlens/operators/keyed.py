"""Keyed building blocks shared by the operators.

* `first_per_key` keeps the first row of every key under a total order. It is written as
  `row_number() == 1`, which Spark plans as a partial `WindowGroupLimit` before the
  shuffle and a final one after it, so a hot key sends at most one row per map task
  across the network.
* `number_rows` gives consecutive integers in a sort order without moving all rows to
  one task.
* `broadcast_if_small` broadcasts a side only after checking its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import BROADCAST_MAX_ROWS


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under `order`. `order` must break all ties that matter."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rn", F.row_number().over(w)).filter(F.col("_first_rn") == 1).drop(
        "_first_rn"
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], n: int, position: str
) -> DataFrame:
    """The first `n` rows of every key under `order`, numbered from 1 in column `position`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


_SMALL: dict[tuple, bool] = {}


def forget_sizes() -> None:
    """Drops remembered size checks; called whenever a stored table is rewritten."""
    _SMALL.clear()


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether `df` has at most `max_rows` rows. Reads at most max_rows + 1 rows, and
    remembers the answer per plan until a stored table changes."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _SMALL:
        _SMALL[key] = df.limit(max_rows + 1).count() <= max_rows
    return _SMALL[key]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks `df` for broadcast when it has at most `max_rows` rows; otherwise leaves it to shuffle.

    Use it on stored or already-reduced inputs, such as the dimension.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def number_rows(df: DataFrame, order: Sequence[str], column: str, start: Column | int = 0,
                small_rows: int = 100_000) -> DataFrame:
    """Adds `column` = start + 1, start + 2, ... in `order`.

    Up to `small_rows` rows are numbered by one ordered window (a checked, bounded size).
    Beyond that the rows are range-partitioned and sorted, each task numbers its own rows,
    and the per-partition counts (one row per partition) give each partition its offset;
    the sorted rows are checkpointed first so that both passes see the same partitions.
    """
    start_col = F.lit(start) if isinstance(start, int) else start
    if is_small(df, small_rows):
        w = Window.orderBy(*order)
        return df.withColumn(column, (start_col + F.row_number().over(w)).cast("long"))
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One offset row per partition: a size bound that does not grow with the data.
    numbered = sorted_rows.join(F.broadcast(offsets), "_part")
    index_in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return numbered.withColumn(
        column, (start_col + F.col("_offset") + index_in_part + F.lit(1)).cast("long")
    ).drop("_part", "_mono", "_offset")


def extra_rows(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """One row, one column `extra`: rows minus distinct values of `cols` (NULL equals NULL)."""
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n") - F.count(F.lit(1)), F.lit(0)).cast("long").alias("extra")
    )
