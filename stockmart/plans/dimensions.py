"""The four dimensions: date, product, store and vendor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.functions.cleaning import date_key, md5_key, size_band, timestamp_text
from stockmart.operators.sequence import with_sequence

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Week numbers are ISO weeks while ``year`` is the calendar year; weekdays
    count from Sunday = 0; names are full English names.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days)
        .select(d.alias("full_date"))
        .select(
            date_key("full_date").alias("date_id"),
            "full_date",
            F.year("full_date").alias("year"),
            F.quarter("full_date").alias("quarter"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.weekofyear("full_date").alias("week_of_year"),
            F.dayofmonth("full_date").alias("day_of_month"),
            (F.dayofweek("full_date") - 1).alias("day_of_week"),
            F.date_format("full_date", "EEEE").alias("day_name"),
            F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        )
    )


def dim_product(products_history: DataFrame) -> DataFrame:
    """Every product version with its hash key, size band and current flag."""
    return products_history.select(
        md5_key("-", F.col("product_id"), timestamp_text("valid_from")).alias("product_key"),
        "product_id",
        "description",
        "size",
        "volume",
        size_band("volume").alias("size_category"),
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_store(stores_history: DataFrame) -> DataFrame:
    """Every store version keyed by its history version id, with a current flag."""
    return stores_history.select(
        F.col("scd_id").alias("store_key"),
        "store_id",
        "city",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_vendors(vendors: DataFrame) -> DataFrame:
    """Vendors numbered 1..N by vendor_id, with two always-empty contact attributes."""
    return with_sequence(vendors, "vendor_key", ["vendor_id"]).select(
        "vendor_key",
        "vendor_id",
        "vendor_name",
        F.lit(None).cast("string").alias("vendor_contact"),
        F.lit(None).cast("string").alias("vendor_address"),
    )
