"""Column expressions used by the table jobs; all are built-in Spark SQL."""

from stockmart.functions.cleaning import (
    NULL_TOKENS,
    PRODUCT_NULL_TOKENS,
    date_key,
    iso_date_strict,
    md5_key,
    mdy_date_lenient,
    null_token_to_null,
    plain_number_to_int,
    size_band,
    trim_unicode,
    utc_date,
    utc_hour,
)

__all__ = [
    "NULL_TOKENS",
    "PRODUCT_NULL_TOKENS",
    "date_key",
    "iso_date_strict",
    "md5_key",
    "mdy_date_lenient",
    "null_token_to_null",
    "plain_number_to_int",
    "size_band",
    "trim_unicode",
    "utc_date",
    "utc_hour",
]
