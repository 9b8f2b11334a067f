"""The facts of the mart and the activity calendar.

* ``inventory_balance_daily``: units received and sold per product, store and
  day with the running on-hand balance (see :mod:`stockmart.operators.balance`).
* ``vendor_performance``: per vendor, product and order date, units and spend
  ordered, mean lead time and stores supplied.
* ``activity_dates``: the distinct days with any receipt or sale.
* ``sales_fact``: every sale with the keys of its store and product versions.

Receipts arrive already joined to their order header (the purchase-item load
joins every line to its headers), so the vendor fact groups them directly
instead of joining the headers a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.cleaning import date_key
from stockmart.operators.balance import inventory_balance

BALANCE_COLUMNS = ["product_id", "store_id", "date_id", "qty_in", "qty_out", "on_hand_quantity"]
VENDOR_PERFORMANCE_COLUMNS = [
    "vendor_id",
    "product_id",
    "po_date",
    "date_id",
    "total_quantity_ordered",
    "total_spend",
    "avg_lead_time_days",
    "total_stores_supplied",
]


def inventory_balance_daily(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """The flagship fact from purchase items and sales (their ids are not needed)."""
    return inventory_balance(receipts, sales)


def vendor_performance(receipts: DataFrame) -> DataFrame:
    """Vendor fact from purchase-item rows that carry their header's vendor_id and po_date.

    Same-day orders merge; spend sums the billed amount; lead time is the
    signed day count, averaged per line and skipping NULL dates; stores are
    counted exactly.
    """
    lead = F.datediff(F.col("receiving_date"), F.col("po_date"))
    return (
        receipts.groupBy("vendor_id", "product_id", "po_date")
        .agg(
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity_ordered"),
            F.sum("total_amount").alias("total_spend"),
            F.avg(lead).alias("avg_lead_time_days"),
            F.count_distinct("store_id").alias("total_stores_supplied"),
        )
        .select(
            "vendor_id",
            "product_id",
            "po_date",
            date_key("po_date").alias("date_id"),
            "total_quantity_ordered",
            "total_spend",
            "avg_lead_time_days",
            "total_stores_supplied",
        )
    )


def activity_dates(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct days with a receipt or a sale; NULL once if either side has a NULL date."""
    return (
        receipts.select(F.col("receiving_date").alias("activity_date"))
        .union(sales.select(F.col("sales_date").alias("activity_date")))
        .distinct()
    )


def _version_on(dimension: DataFrame, key: str, owner: str) -> DataFrame:
    """Per owner, its versions as an array; a few for each, however many sales it has."""
    return dimension.groupBy(owner).agg(F.array_sort(F.collect_list(
        F.struct("valid_from", "valid_to", F.col(key).alias("key")))).alias(f"{owner}_versions"))


def sales_fact(sales: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every sale with the keys of the store and product versions valid on its day.

    A sale before the first version takes the first, one without a date the
    current one. Versions are joined as one array for each store or product,
    so they never multiply or drop a sale.
    """
    def key(owner: str):
        versions, day = F.col(f"{owner}_versions"), F.col("sales_date").cast("timestamp_ntz")
        valid = F.filter(versions, lambda v: F.when(day.isNull(), v["valid_to"].isNull()).otherwise(
            (v["valid_from"] <= day) & (v["valid_to"].isNull() | (v["valid_to"] > day))))
        first = F.get(versions, F.lit(0))
        return F.when(day < first["valid_from"], first["key"]).otherwise(F.get(valid, F.lit(0))["key"])

    return sales.join(_version_on(dim_store, "store_key", "store_id"), "store_id", "left").join(
        _version_on(dim_product, "product_key", "product_id"), "product_id", "left").select(
        "sales_id", date_key("sales_date").alias("date_id"), key("store_id").alias("store_key"),
        key("product_id").alias("product_key"), "store_id", "product_id", "quantity", "sales_price",
        "total_amount", "excise_tax")
