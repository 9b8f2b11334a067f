"""Cleaning, parsing and key expressions.

Every function returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values the extracts use for a missing value, compared exactly (no
# trimming, case-sensitive).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")
# The price list also writes missing descriptions and sizes as these.
PRODUCT_NULL_TOKENS = NULL_TOKENS + ("n/a", "nan", "#N/A")

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Leading or trailing Unicode white space (blank, tab, no-break space, ...).
EDGE_SPACE = r"(?U)^\s+|\s+$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token_to_null(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens, else the text."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def plain_number_to_int(c: Column | str) -> Column:
    """Text holding a plain decimal number, rounded half to even, as INT.

    Anything else (``Unknown``, ``1,000``, ``x``, empty, NULL, or a number too
    large for INT) becomes NULL.
    """
    c = _col(c)
    rounded = F.bround(c.try_cast("decimal(38,28)"), 0)
    return F.when(c.rlike(PLAIN_NUMBER), rounded.try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def mdy_date_lenient(c: Column | str) -> Column:
    """Month/day/year text to DATE; anything else, including impossible days, to NULL."""
    c = _col(c)
    return F.when(c.rlike(MDY_DATE), F.try_to_date(c, "M/d/yyyy")).otherwise(
        F.lit(None).cast("date")
    )


def iso_date_strict(c: Column | str, what: str) -> Column:
    """ISO ``yyyy-MM-dd`` text to DATE; NULL stays NULL and other text fails the job."""
    c = _col(c)
    parsed = F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), c)).cast("date"),
    ).otherwise(parsed)


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def date_key(d: Column | str) -> Column:
    """DATE to the integer ``yyyymmdd``; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def size_band(volume: Column | str) -> Column:
    """Small below 500, Medium from 500 to 1000 inclusive, Large otherwise (NULL too)."""
    v = _col(volume)
    return (
        F.when(v < 500, F.lit("Small"))
        .when(v.between(500, 1000), F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )


def md5_key(sep: str, *parts: Column) -> Column:
    """Lowercase hex MD5 of the parts cast to text and joined by ``sep``.

    ``concat_ws`` skips NULL parts, so callers coalesce parts that may be NULL.
    Render timestamps with :func:`timestamp_text` first.
    """
    return F.md5(F.concat_ws(sep, *[p.cast("string") for p in parts]))


def timestamp_text(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
