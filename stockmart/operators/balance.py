"""Daily movements and running balances per (product, store).

The balance is a full outer join of daily receipts with daily sales followed
by a running sum. Here it is one aggregation over the union of both sides:

* Receipts and sales are unioned with a side tag, so there is no join.
* The aggregation groups by (product, store, day, marker). ``marker`` is 0
  when the whole key is non-NULL and the side tag otherwise, which keeps a
  side's NULL-keyed rows apart from the other side's, exactly as an outer join
  on ``=`` would (NULL never matches).
* The aggregation combines map-side, so a hot (product, store, day) key is
  reduced before the shuffle, and a hot (product, store) pair is spread over
  its days.
* The running sum is a window partitioned by (product, store) over the daily
  rows only: at most two rows per pair and day, so its partitions stay small
  however skewed the raw lines are. NULL dates sort last and are peers in the
  RANGE frame, so every NULL-dated row carries the pair's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.cleaning import date_key

_IN, _OUT = 1, 2


def daily_movements(
    receipts: DataFrame,
    sales: DataFrame,
    receipt_date: str = "receiving_date",
    sale_date: str = "sales_date",
) -> DataFrame:
    """Units in and out per (product_id, store_id, date), one row per key on either side."""
    r = receipts.select(
        "product_id",
        "store_id",
        F.col(receipt_date).alias("date"),
        F.lit(_IN).alias("side"),
        F.col("quantity").cast("bigint").alias("qty"),
    )
    s = sales.select(
        "product_id",
        "store_id",
        F.col(sale_date).alias("date"),
        F.lit(_OUT).alias("side"),
        F.col("quantity").cast("bigint").alias("qty"),
    )
    any_null = F.col("product_id").isNull() | F.col("store_id").isNull() | F.col("date").isNull()
    both = r.unionByName(s).withColumn(
        "marker", F.when(any_null, F.col("side")).otherwise(F.lit(0))
    )
    return (
        both.groupBy("product_id", "store_id", "date", "marker")
        .agg(
            F.coalesce(F.sum(F.when(F.col("side") == _IN, F.col("qty"))), F.lit(0)).alias("qty_in"),
            F.coalesce(F.sum(F.when(F.col("side") == _OUT, F.col("qty"))), F.lit(0)).alias(
                "qty_out"
            ),
        )
        .drop("marker")
    )


def running_balance(daily: DataFrame) -> DataFrame:
    """Add ``on_hand_quantity``: cumulative in minus out per pair, NULL dates last and tied."""
    w = (
        Window.partitionBy("product_id", "store_id")
        .orderBy(F.col("date").asc_nulls_last())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(
        "on_hand_quantity", F.sum(F.col("qty_in") - F.col("qty_out")).over(w)
    )


def inventory_balance(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """The daily balance table: product_id, store_id, date_id, qty_in, qty_out, on_hand_quantity."""
    return running_balance(daily_movements(receipts, sales)).select(
        "product_id",
        "store_id",
        date_key("date").alias("date_id"),
        "qty_in",
        "qty_out",
        F.col("on_hand_quantity").cast("bigint").alias("on_hand_quantity"),
    )
