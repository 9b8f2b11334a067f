"""What stock and products cost: first-in-first-out stock value and landed unit cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.cleaning import iso_date_strict


def closing_stock_cost(closing_stock: DataFrame, purchase_lines: DataFrame, day: dt.date) -> DataFrame:
    """The stock counted on ``day``, valued at what was paid for it, first in, first out.

    The oldest units are sold first, so what is left came with the newest
    receipts. For each store and product the receipts are lined up from the
    newest; each covers the part of the count that the newer ones leave. Units
    that no receipt covers are reported as uncosted.
    """
    counted = closing_stock.groupBy(F.col("store").alias("store_id"), F.col("brand").alias("product_id")).agg(
        F.greatest(F.coalesce(F.max("on_hand"), F.lit(0)), F.lit(0)).alias("counted"))
    received = iso_date_strict("receiving_date", "receiving_date")
    receipts = purchase_lines.where("quantity > 0 AND dollars IS NOT NULL").select(
        F.col("store").alias("store_id"), F.col("brand").alias("product_id"), "quantity", "dollars", "line_no",
        received.alias("received")).where(F.col("received").isNull() | (F.col("received") <= F.lit(day)))
    newest = Window.partitionBy("store_id", "product_id").orderBy(F.desc_nulls_last("received"), F.desc("line_no"))
    newer = F.coalesce(F.sum("quantity").over(newest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = F.greatest(F.least(F.col("quantity"), F.col("counted") - F.col("newer")), F.lit(0))
    # The join, the window and the sums share one shuffle by store and product.
    return (
        counted.join(receipts, ["store_id", "product_id"], "left")
        .withColumn("newer", newer)
        .withColumn("taken", F.coalesce(taken, F.lit(0)))
        .groupBy("store_id", "product_id")
        .agg(
            F.max("counted").alias("counted"),
            F.when(F.max("quantity").isNull(), F.lit(0)).otherwise(F.sum("taken")).alias("costed_units"),
            F.coalesce(F.sum(F.col("taken") * F.col("dollars") / F.col("quantity")), F.lit(0.0)).alias("cost"),
        )
        .withColumn("uncosted_units", F.col("counted") - F.col("costed_units"))
    )


def landed_cost(purchase_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each product's unit cost with its share of the freight on its orders' invoices.

    An order's freight, its largest invoiced one, is spread over its lines by
    their dollars. Lines are summed up by order and product before they meet
    the orders.
    """
    paid = F.when(F.col("dollars") > 0, F.col("dollars"))
    lines = purchase_lines.groupBy("po_number", F.col("brand").alias("product_id")).agg(
        F.sum("quantity").alias("units"), F.sum("dollars").alias("dollars"), F.sum(paid).alias("paid"))
    freight = invoices.groupBy("po_number").agg(F.max("freight").alias("freight"))
    rates = lines.groupBy("po_number").agg(F.sum("paid").alias("order_paid")).where("order_paid > 0").join(
        freight, "po_number").select("po_number", (F.col("freight") / F.col("order_paid")).alias("rate"))
    products = lines.join(rates, "po_number", "left").groupBy("product_id").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("dollars"), F.lit(0.0)).alias("goods_cost"),
        F.coalesce(F.sum(F.col("paid") * F.col("rate")), F.lit(0.0)).alias("freight"))
    landed = (F.col("goods_cost") + F.col("freight")) / F.col("units")
    return products.withColumn("landed_unit_cost", F.when(F.col("units") > 0, landed))
