"""Scalar column functions: unit conversions, lenient numbers, time handling, symbol lists.

Every function returns a `Column` built from `pyspark.sql.functions`, so it stays inside
whole-stage code generation. None depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around numeric text and symbol pieces: space, tab, newline,
# vertical tab, form feed and carriage return.
_SPACE = r"[ \t\n\x0B\f\r]"
# A decimal number with optional sign, fraction and exponent, such as -1.5, .5 or 1.2e3.
NUMERIC_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Removes leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def numeric_text(c: Column | str) -> Column:
    """Parses text holding a decimal number into a double; anything else is NULL.

    '1.2e3' and ' 5 ' parse; '', 'n/a', '2.5%', 'inf' and NULL give NULL.
    """
    trimmed = trim_space(c)
    return F.when(trimmed.rlike(NUMERIC_TEXT_PATTERN), trimmed.cast("double"))


def coin_volume(volume_usd: Column | str, price: Column | str) -> Column:
    """Coins traded: USD volume over price, NULL when the price is missing or zero."""
    p = _col(price)
    return F.when(p.isNull() | (p == F.lit(0.0)), F.lit(None).cast("double")).otherwise(
        F.try_divide(_col(volume_usd), p)
    )


def pct_to_fraction(pct: Column | str) -> Column:
    """Percent to fraction: 2.5 becomes 0.025."""
    return _col(pct).cast("double") / F.lit(100.0)


def dollar_volume(price: Column | str, volume: Column | str) -> Column:
    """Price times volume; NULL when either side is NULL."""
    return _col(price) * _col(volume)


def signed_return(asset_type: Column | str, r: Column | str) -> Column:
    """The combined scope's direction-signed return: r for coins, 0.0 - r for everything else.

    A missing type counts as not crypto. `0.0 - r` never yields -0.0.
    """
    t = _col(asset_type)
    rc = _col(r)
    return F.when(t == F.lit("crypto"), rc).otherwise(F.lit(0.0) - rc)


def direction(r: Column | str) -> Column:
    """'down' below zero, 'up' from zero upwards."""
    rc = _col(r)
    return F.when(rc < F.lit(0.0), F.lit("down")).when(rc.isNotNull(), F.lit("up"))


def is_real(c: Column | str) -> Column:
    """True for a non-NULL number that is not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    x = _col(c)
    return is_real(x) & (F.abs(x) < F.lit(float("inf")))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ms).cast("long"))


def as_utc(time: datetime) -> datetime:
    """A time argument in UTC; one without a zone already is. Its date() is then the UTC date."""
    return time.replace(tzinfo=timezone.utc) if time.tzinfo is None else time.astimezone(timezone.utc)


def to_second(ts: Column | str) -> Column:
    """Drops the sub-second part of an instant."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)))


def iso_utc(ts: Column | str) -> Column:
    """ISO 8601 text with a UTC offset, such as 2026-06-01T14:45:00+00:00.

    Built from the epoch value, so it does not follow the session time zone.
    """
    t = _col(ts)
    day = utc_date(t)
    secs = F.pmod(F.floor(F.unix_micros(t) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "%sT%02d:%02d:%02d+00:00",
        F.date_format(day, "yyyy-MM-dd"),
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


def parse_symbols(text: Column | str) -> Column:
    """Splits a comma-separated symbol text into trimmed, upper-cased, non-empty pieces."""
    pieces = F.transform(F.split(_col(text), ","), lambda p: F.upper(trim_space(p)))
    return F.filter(pieces, lambda p: p != F.lit(""))
