"""Whole rows of tables whose columns aren't known: hashes of them, and names that none of their columns has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def column(name: str) -> Column:
    """The column of exactly this name, also if it holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _hashable(kind: DataType) -> bool:
    if isinstance(kind, ArrayType):
        return _hashable(kind.elementType)
    if isinstance(kind, StructType):
        return all(_hashable(field.dataType) for field in kind)
    return not isinstance(kind, (MapType, VariantType))


def _parts(value: Column, kind: DataType) -> list[Column]:
    if not _hashable(kind):
        value = F.to_json(F.struct(value.alias("value")))
    elif isinstance(kind, StructType):
        return [value.isNull(), *(part for field in kind for part in _parts(value.getField(field.name), field.dataType))]
    return [value, value.isNull()]


def row_hash(table: DataFrame, *salt: str) -> Column:
    """A 64-bit hash of all columns, of any type. Maps count as equal if their entries also have one order."""
    return F.xxhash64(*map(F.lit, salt), *(part for field in table.schema for part in _parts(column(field.name), field.dataType)))


def free_name(table: DataFrame, name: str) -> str:
    """`name`, with as many underscores after it as it takes to differ from every column's name."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_aside(table: DataFrame, names: Sequence[str]) -> list[Column]:
    """All columns of the table; those that are called like one of `names` get underscores after their names."""
    result = []
    for c in table.columns:
        result.append(column(c).alias(free_name(table, c + "_")) if c.lower() in names else column(c))
    return result
