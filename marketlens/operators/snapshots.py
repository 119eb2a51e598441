"""Stored result documents: decoding, status and the current document per key.

A stored result is a JSON array of objects under a fixed key. A document is usable when
it parses as JSON and is an array (`[]` included); anything else yields no rows and an
error status. Fields are read by name with Spark's variant functions, so a lone object
is never mistaken for an array and numeric text is told apart from numbers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import ERROR_MESSAGES, LATEST_BATCH_KEYS, SERVED_KEYS, TOP_MOVERS_KEYS
from marketlens.functions import as_utc, epoch_ms_to_ts, numeric_text, signed_return
from marketlens.operators.keyed import first_per_key

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


# Follows a document while it is parsed; no document holds it.
_END = "end of document 5d0c2a"


def parsed(payload: Column | str) -> Column:
    """The document as a variant; NULL when it is not one valid JSON value.

    The parser stops after a first value, so the document is parsed as one element of an array that ends in a
    mark: text after it, or a second value, then puts something else than the mark in the second place.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), "$", "array<variant>")
    ends = F.try_variant_get(F.get(whole, F.lit(1)), "$", "string") == _END
    return F.when((F.size(whole) == 2) & ends, F.get(whole, F.lit(0)))


def _read_repeated_keys(payloads: DataFrame) -> None:
    """Objects that repeat a key are valid JSON; the last value counts."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_usable(payload: Column | str) -> Column:
    """True when the document parses as JSON and is an array."""
    kind = F.schema_of_variant(parsed(payload))
    return F.coalesce(kind.startswith("ARRAY"), F.lit(False))


def _field(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "variant")


def text_field(element: Column, name: str) -> Column:
    """A string field; NULL when missing or not a string."""
    v = _field(element, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def number_field(element: Column, name: str) -> Column:
    """A JSON number as is, or a string holding a decimal number; anything else NULL."""
    v = _field(element, name)
    kind = F.schema_of_variant(v)
    return (
        F.when(kind.rlike(_NUMERIC_KINDS), F.try_variant_get(v, "$", "double"))
        .when(kind == "STRING", numeric_text(F.try_variant_get(v, "$", "string")))
    )


def time_field(element: Column, name: str, epoch_ms: bool = False) -> Column:
    """ISO 8601 text as an instant; with `epoch_ms`, a number counts as epoch milliseconds."""
    v = _field(element, name)
    kind = F.schema_of_variant(v)
    said = F.try_variant_get(v, "$", "string")
    # A clock time alone would be taken for today's.
    text = F.when((kind == "STRING") & said.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(said))
    if not epoch_ms:
        return text
    return F.when(kind.rlike(_NUMERIC_KINDS), epoch_ms_to_ts(F.try_variant_get(v, "$", "bigint"))) \
        .otherwise(text)


def elements(payloads: DataFrame, keys: list[str]) -> DataFrame:
    """One row per object element of the usable documents under `keys`, with its 0-based position.

    Exact repeated rows count once.
    """
    _read_repeated_keys(payloads)
    docs = payloads.filter(F.col("key").isin(*keys)).select("key", "written_at", "payload").distinct()
    items = docs.select(
        "key", "written_at",
        F.posexplode(F.try_variant_get(parsed("payload"), "$", "array<variant>")).alias("position", "e"),
    )
    return items.filter(F.schema_of_variant("e").startswith("OBJECT")).withColumn(
        "position", F.col("position").cast("int")
    )


def decode_latest(payloads: DataFrame) -> DataFrame:
    """Typed rows of the stored latest-batch documents, coins and stocks, in array order."""
    keys = [LATEST_BATCH_KEYS["crypto"], LATEST_BATCH_KEYS["stock"]]
    e = F.col("e")
    stock = F.col("key") == LATEST_BATCH_KEYS["stock"]
    return elements(payloads, keys).select(
        "key", "written_at", "position",
        text_field(e, "symbol").alias("symbol"),
        text_field(e, "name").alias("name"),
        time_field(e, "ingestion_time").alias("ingestion_time"),
        F.when(stock, time_field(e, "datetime", epoch_ms=True)).alias("datetime"),
        F.when(stock, number_field(e, "close_price")).otherwise(number_field(e, "price_usd")).alias("price"),
        F.when(stock, number_field(e, "volume_usd")).otherwise(number_field(e, "volume_24h_usd")).alias(
            "volume_usd"),
        F.when(stock, number_field(e, "return_24h")).otherwise(number_field(e, "percent_change_24h")).alias(
            "change"),
    )


def decode_movers(payloads: DataFrame) -> DataFrame:
    """Typed rows of the stored top-movers documents, with the signed return in scope 'all'."""
    keys = list(TOP_MOVERS_KEYS.values())
    e = F.col("e")
    rows = elements(payloads, keys).select(
        "key", "written_at", "position",
        F.substring_index("key", ":", -1).alias("scope"),
        text_field(e, "asset_type").alias("asset_type"),
        text_field(e, "symbol").alias("symbol"),
        text_field(e, "name").alias("name"),
        number_field(e, "return_1d").alias("return_1d"),
        number_field(e, "volume_usd").alias("volume_usd"),
    )
    return rows.withColumn(
        "signed_return",
        F.when(F.col("scope") == "all", signed_return("asset_type", "return_1d")),
    )


def current_payloads(payloads: DataFrame, as_of: datetime) -> DataFrame:
    """Per key, the document of its latest write at or before as_of, returned as stored.

    Different documents written at the same latest time resolve to the smallest one.
    """
    eligible = payloads.filter(F.col("written_at") <= F.lit(as_utc(as_of)))
    order = [F.col("written_at").desc(), F.col("payload").asc_nulls_last()]
    return first_per_key(eligible, ["key"], order).select("key", "written_at", "payload")


def snapshot_status(payloads: DataFrame, as_of: datetime) -> DataFrame:
    """One row per served key: whether its current document is usable, with the error message."""
    _read_repeated_keys(payloads)
    spark = payloads.sparkSession
    expected = spark.createDataFrame([(k, ERROR_MESSAGES[k]) for k in SERVED_KEYS],
                                     "key string, _message string")
    current = (
        payloads.filter(F.col("key").isin(*SERVED_KEYS) & (F.col("written_at") <= F.lit(as_utc(as_of))))
        .select("key", F.struct("written_at", is_usable("payload").alias("ok")).alias("_w"))
        .groupBy("key")
        .agg(F.max("_w").alias("_w"))
    )
    # At most one row per expected key: a fixed bound of five rows.
    joined = expected.join(F.broadcast(current), "key", "left")
    ok = F.coalesce(F.col("_w.ok"), F.lit(False))
    return joined.select("key", ok.alias("ok"), F.when(~ok, F.col("_message")).alias("message"))
