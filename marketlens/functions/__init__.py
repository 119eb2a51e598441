"""Column expressions shared by the operators. All are built-in Spark functions."""

from marketlens.functions.columns import (
    as_utc,
    coin_volume,
    direction,
    dollar_volume,
    epoch_ms_to_ts,
    is_finite,
    is_real,
    iso_utc,
    numeric_text,
    parse_symbols,
    pct_to_fraction,
    signed_return,
    to_second,
    trim_space,
    utc_date,
)

__all__ = [
    "as_utc",
    "coin_volume",
    "direction",
    "dollar_volume",
    "epoch_ms_to_ts",
    "is_finite",
    "is_real",
    "iso_utc",
    "numeric_text",
    "parse_symbols",
    "pct_to_fraction",
    "signed_return",
    "to_second",
    "trim_space",
    "utc_date",
]
