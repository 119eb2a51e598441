"""The company export as CSV: sixteen columns bound by position, header skipped.

Summaries may hold commas, doubled quotes and line breaks inside quotes, so the reader
parses multi-line quoted fields; a malformed file fails instead of loading shifted columns.
An empty field is NULL and a quoted empty one is an empty text, as databases export them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import STOCK_UNIVERSE_RAW

# Blanks around values belong to them, and a quote within quotes is doubled.
_FORM = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for an empty field while the reader parses, so that it differs from a quoted one.
_NO_VALUE = "\u0001no value\u0001"


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the export at `path` with the declared 16-column schema."""
    return spark.read.csv(
        path, schema=STOCK_UNIVERSE_RAW, multiLine=True, mode="FAILFAST", enforceSchema=True,
        nullValue=_NO_VALUE, emptyValue="", **_FORM,
    )


def write_universe_csv(companies: DataFrame, path: str) -> None:
    """Writes companies as an export that `read_universe_csv` reads back unchanged."""
    columns = [f.name for f in STOCK_UNIVERSE_RAW.fields]
    companies.select(*columns).write.csv(path, mode="overwrite", **_FORM)
