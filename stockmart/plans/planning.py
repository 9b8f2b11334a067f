"""Planning the assortment: ABC classes of products, and transfers of stock between stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.operators.sequence import with_total_before


def abc_classes(sales: DataFrame, a_limit: str = "0.80", b_limit: str = "0.95") -> DataFrame:
    """Products by their share of revenue: A up to the first limit, B up to the second, then C.

    Products are ranked by revenue, then id. A product's class depends on the
    share of those before it, so the one that crosses a limit is still in the
    better class. Money is summed as decimal, so the order of rows doesn't matter.
    """
    revenue = F.coalesce(F.round(F.sum(F.col("total_amount").cast("decimal(24,6)")), 2), F.lit(0)).cast("decimal(26,2)")
    products = sales.where("product_id IS NOT NULL").groupBy("product_id").agg(revenue.alias("revenue")).select(
        "*", (-F.col("revenue")).alias("rank"), F.greatest("revenue", F.lit(0)).cast("decimal(26,2)").alias("earned"))
    ranked = with_total_before(products, "before", "earned", ["rank", "product_id"])
    total = F.nullif(ranked.select(F.sum("earned")).scalar(), F.lit(0))
    share = (F.col("before") + F.col("earned")).cast("double") / total.cast("double")
    within = lambda limit: F.col("before") < total * F.lit(Decimal(limit))
    return ranked.select(
        "product_id", F.col("revenue").cast("double").alias("revenue"), share.alias("cumulative_share"),
        F.when(F.col("earned") <= 0, "C").when(within(a_limit), "A").when(within(b_limit), "B").otherwise("C").alias("abc_class"))


def stock_transfers(closing_stock: DataFrame, sales: DataFrame, day: dt.date, days: int = 30) -> DataFrame:
    """Which store sends how many units of a product to which other store.

    A store needs what it sold in the last ``days`` up to ``day``; counted stock
    above that is surplus, need above stock is shortage. For each product the
    stores with surplus and those with shortage form two lines, largest first.
    Both lines are laid along the same units: every stretch between two
    neighbouring ends belongs to one sender and one receiver, so the work grows
    with the stores of a product and not with their pairs.
    """
    recent = F.col("sales_date").between(F.date_sub(F.lit(day), days - 1), F.lit(day))
    stock = closing_stock.where("brand IS NOT NULL").groupBy(
        F.col("brand").alias("product_id"), F.col("store").alias("store_id")).agg(
        F.greatest(F.max("on_hand"), F.lit(0)).alias("units"))
    stores = closing_stock.select(F.col("store").alias("store_id")).distinct()
    sold = sales.where(recent & F.col("product_id").isNotNull()).groupBy(
        F.col("product_id").cast("long").alias("product_id"), F.col("store_id").cast("long").alias("store_id")).agg(
        (-F.greatest(F.coalesce(F.sum("quantity"), F.lit(0)), F.lit(0))).alias("units")).join(stores, "store_id", "left_semi")
    spare = stock.unionByName(sold).groupBy("product_id", "store_id").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")).where("units != 0")
    line = Window.partitionBy("product_id", F.col("units") > 0).orderBy(F.desc(F.abs("units")), "store_id")
    ends = spare.select(
        "product_id", F.sum(F.abs("units")).over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.when(F.col("units") > 0, F.col("store_id")).alias("sender"), F.when(F.col("units") < 0, F.col("store_id")).alias("receiver"))
    along = Window.partitionBy("product_id").orderBy("end", F.desc_nulls_last("sender"))
    onwards = along.rowsBetween(0, Window.unboundedFollowing)
    return ends.select(
        "product_id",
        F.first("sender", ignorenulls=True).over(onwards).alias("from_store_id"),
        F.first("receiver", ignorenulls=True).over(onwards).alias("to_store_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("units"),
    ).where("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
