"""Column functions on small rows, including odd ones."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.functions import (
    coin_volume, direction, iso_utc, numeric_text, parse_symbols, signed_return, to_second, utc_date,
)


def one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text,expected", [
    ("1.2e3", 1200.0), (" 5 ", 5.0), ("\t-0.5\n", -0.5), (".5", 0.5), ("5.", 5.0), ("+7", 7.0),
    ("", None), ("n/a", None), ("2.5%", None), ("inf", None), ("NaN", None), ("1,000", None), (None, None),
])
def test_numeric_text(spark, text, expected):
    assert one(spark, numeric_text("v"), "v string", text) == expected


def test_coin_volume_guards_zero_and_null(spark):
    df = spark.createDataFrame([(100.0, 2.0), (100.0, 0.0), (100.0, None), (None, 4.0), (100.0, -0.0)],
                               "usd double, price double")
    assert [r["x"] for r in df.select(coin_volume("usd", "price").alias("x")).collect()] == [
        50.0, None, None, None, None]


def test_signed_return_never_negative_zero(spark):
    df = spark.createDataFrame([("crypto", 0.5), ("stock", 0.5), (None, 0.25), ("stock", 0.0), ("stock", None)],
                               "t string, r double")
    got = [r["x"] for r in df.select(signed_return("t", "r").alias("x")).collect()]
    assert got == [0.5, -0.5, -0.25, 0.0, None]
    assert str(got[3]) == "0.0"


def test_direction(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (0.2,), (None,)], "r double")
    assert [r["x"] for r in df.select(direction("r").alias("x")).collect()] == ["down", "up", "up", None]


def test_utc_date_ignores_session_zone(spark):
    ts = datetime(2024, 1, 5, 23, 59, 59, tzinfo=timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert one(spark, utc_date("ts"), "ts timestamp", ts) == date(2024, 1, 5)
        assert one(spark, iso_utc("ts"), "ts timestamp", ts) == "2024-01-05T23:59:59+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_to_second_drops_fraction(spark):
    ts = datetime(2024, 1, 8, 14, 45, 0, 250000, tzinfo=timezone.utc)
    assert one(spark, to_second("ts"), "ts timestamp", ts) == datetime(2024, 1, 8, 14, 45, 0)


def test_parse_symbols(spark):
    got = one(spark, parse_symbols("s"), "s string", " aaa, btc,,\tzer ,  ")
    assert got == ["AAA", "BTC", "ZER"]
    assert one(spark, F.size(parse_symbols("s")), "s string", " , ") == 0
