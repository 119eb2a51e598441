"""Cutting the lineage of corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketlens.storage import new_root, remove

_discarded: ContextVar[tuple[list[str], ...]] = ContextVar("discarded", default=())


def stored(df: DataFrame, label: str, outlive: int = 0) -> DataFrame:
    """`df` written once as Parquet in the session's shared checkpoint folder, and read back.

    Later steps read the files instead of computing `df` again, also after an executor is lost,
    and Spark knows the table's real size when it plans their joins. Within `discarding` the table is
    removed at the end; it can `outlive` that block, and more around it.
    """
    path = new_root(df.sparkSession, label)
    around = _discarded.get()
    if len(around) > outlive:
        around[-1 - outlive].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def discarding(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that `stored` writes within the block when the block ends."""
    made: list[str] = []
    before = _discarded.set((*_discarded.get(), made))
    try:
        yield
    finally:
        _discarded.reset(before)
        for path in made:
            remove(spark, path)
