"""Business reports over the base tables and the facts.

Aggregations group with map-side combining, so hot keys (a brand with a tenth
of all sales lines, a busy store) are reduced before any shuffle. Reports that
combine several sources (stock counts, receipts, sales) union tagged rows and
aggregate once instead of chaining outer joins.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.cleaning import mdy_date_lenient, utc_date
from stockmart.plans.history import as_of


def excise_tax_monthly(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Excise tax, units and revenue per month and product classification."""
    monthly = _sums(sales, "product_id", F.trunc("sales_date", "month").alias("month"))
    return monthly.join(products.select("product_id", "classification"), "product_id", "left").groupBy(
        "month", "classification").agg(*[F.sum(c).alias(c) for c in ("lines", "units", "revenue", "excise_tax")])


def _sums(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Sales summed up by ``keys``, which leaves few rows for a join with products."""
    return sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.sum("excise_tax").alias("excise_tax"),
    )


def _money(amount: str) -> Column:
    """A sum of money as decimal, so that it doesn't depend on the order of rows."""
    return F.sum(F.col(amount).cast("decimal(24,6)"))


def stock_valuation(opening_stock: DataFrame, closing_stock: DataFrame) -> DataFrame:
    """Counted units and retail value per store and count day; exact repeats count once."""
    cols = ["inventory_id", "store", "city", "brand", "description", "size", "on_hand", "price",
            "count_date"]
    rows = opening_stock.select(*cols).distinct().unionAll(closing_stock.select(*cols).distinct())
    value = F.when(F.col("on_hand").isNotNull() & F.col("price").isNotNull(),
                   F.col("on_hand") * F.col("price"))
    return rows.groupBy("count_date", F.col("store").alias("store_id")).agg(
        F.count_distinct("brand").alias("products"),
        F.sum("on_hand").alias("units"),
        F.sum(value).alias("value"),
    )


def stock_counts(stock: DataFrame) -> DataFrame:
    """A stock table's count per (store_id, product_id): the largest on_hand among its rows."""
    return stock.groupBy(
        F.col("store").alias("store_id"), F.col("brand").alias("product_id")
    ).agg(F.max("on_hand").alias("counted"))


def balance_with_opening_stock(balance: DataFrame, opening_stock: DataFrame) -> DataFrame:
    """The daily balance started from the opening count instead of zero."""
    # The count takes the balance's key types, so the balance keeps its partitioning.
    opening = stock_counts(
        opening_stock.where(F.col("store").isNotNull() & F.col("brand").isNotNull())
    ).select(F.col("product_id").cast("int"), F.col("store_id").cast("int"), "counted")
    joined = balance.join(opening, ["product_id", "store_id"], "left")
    opening_qty = F.coalesce(F.col("counted"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "store_id",
        "date_id",
        "qty_in",
        "qty_out",
        opening_qty.alias("opening_quantity"),
        (opening_qty + F.col("on_hand_quantity")).alias("on_hand_quantity"),
    )


def stock_count_variance(
    opening_stock: DataFrame, closing_stock: DataFrame, receipts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Year-end count against opening stock plus receipts minus sales, per store and product."""

    def tagged(df, store, product, src, value):
        return df.select(
            F.col(store).cast("bigint").alias("store_id"),
            F.col(product).cast("bigint").alias("product_id"),
            F.lit(src).alias("src"),
            F.col(value).cast("bigint").alias("v"),
        )

    rows = (
        tagged(opening_stock, "store", "brand", "open", "on_hand")
        .unionByName(tagged(closing_stock, "store", "brand", "close", "on_hand"))
        .unionByName(tagged(receipts, "store_id", "product_id", "in", "quantity"))
        .unionByName(tagged(sales, "store_id", "product_id", "out", "quantity"))
    )

    def pick(src, agg):
        return agg(F.when(F.col("src") == src, F.col("v")))

    g = rows.groupBy("store_id", "product_id").agg(
        F.coalesce(pick("open", F.max), F.lit(0)).alias("opening"),
        F.coalesce(pick("in", F.sum), F.lit(0)).alias("received"),
        F.coalesce(pick("out", F.sum), F.lit(0)).alias("sold"),
        pick("close", F.max).alias("counted"),
    )
    expected = F.col("opening") + F.col("received") - F.col("sold")
    return g.select(
        "store_id",
        "product_id",
        "opening",
        "received",
        "sold",
        expected.alias("expected"),
        "counted",
        (F.col("counted") - expected).alias("variance"),
    )


def stock_position_as_of(receipts: DataFrame, sales: DataFrame, day: dt.date) -> DataFrame:
    """On-hand units per product and store at the end of ``day``."""
    d = F.lit(day).cast("date")
    r = receipts.select("product_id", "store_id", F.col("receiving_date").alias("date"),
                        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0)).alias("delta"))
    s = sales.select("product_id", "store_id", F.col("sales_date").alias("date"),
                     (-F.coalesce(F.col("quantity").cast("bigint"), F.lit(0))).alias("delta"))
    return (
        r.unionByName(s)
        .where(F.col("date").isNotNull() & (F.col("date") <= d))
        .groupBy("product_id", "store_id")
        .agg(F.sum("delta").alias("on_hand_quantity"), F.max("date").alias("last_movement_date"))
    )


def negative_balance_summary(balance: DataFrame) -> DataFrame:
    """Per store: dated rows with a negative balance, products affected, lowest balance."""
    return (
        balance.where(F.col("date_id").isNotNull() & (F.col("on_hand_quantity") < 0))
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("negative_days"),
            F.count_distinct("product_id").alias("products_affected"),
            F.min("on_hand_quantity").alias("min_balance"),
        )
    )


def invoice_line_mismatch(invoices: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Invoices whose units or dollars disagree with the purchase lines of the order."""
    inv = invoices.where(F.col("po_number").isNotNull()).select(
        "po_number", "quantity", "dollars").distinct()
    lines = purchase_lines.where(F.col("po_number").isNotNull()).groupBy("po_number").agg(
        F.sum("quantity").alias("line_quantity"), _money("dollars").alias("line_dollars"),
        F.lit(True).alias("_has_lines"),
    )
    j = inv.join(lines, "po_number", "left")
    differs = (
        F.col("_has_lines").isNull()
        | F.col("line_quantity").isNull()
        | ~F.col("quantity").eqNullSafe(F.col("line_quantity"))
        | F.col("dollars").isNull()
        | F.col("line_dollars").isNull()
        | (F.abs(F.col("dollars").cast("decimal(24,6)") - F.col("line_dollars")) > F.lit(Decimal("0.01")))
    )
    return j.where(differs).select("po_number", "quantity", "dollars", "line_quantity",
                                   F.col("line_dollars").cast("double").alias("line_dollars"))


def vendor_payment_days(purchases: DataFrame) -> DataFrame:
    """Per vendor: orders, mean days from order to invoice and from invoice to payment."""
    return purchases.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.datediff("invoice_date", "po_date")).alias("avg_days_to_invoice"),
        F.avg(F.datediff("pay_date", "invoice_date")).alias("avg_days_to_pay"),
    )


def vendor_spend_monthly(receipts: DataFrame) -> DataFrame:
    """Units and spend per vendor and month of order, from receipts joined to their header."""
    return receipts.groupBy("vendor_id", F.trunc("po_date", "month").alias("month")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("total_amount").alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("products"),
    )


def store_sales_daily(sales: DataFrame) -> DataFrame:
    """Units, revenue and excise tax per store and day."""
    return sales.groupBy("store_id", "sales_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.sum("excise_tax").alias("excise_tax"),
    )


def top_products_per_store(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each store.

    Ranking runs over one row per (store, product) after aggregation; Spark
    trims each store to its top ``k`` before the window's shuffle.
    """
    pairs = (
        sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(_money("total_amount").alias("revenue"),
             F.sum(F.col("quantity").cast("bigint")).alias("units"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("store_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("store_id", F.col("rank").cast("int").alias("rank"), "product_id",
                F.col("revenue").cast("double").alias("revenue"), "units")
    )


def gross_margin_by_product(sales: DataFrame, receipts: DataFrame) -> DataFrame:
    """Revenue, cost of goods sold at average purchase cost, and margin per product."""
    sold = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
    )
    bought = (
        receipts.where(F.col("total_amount").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("_spend"), F.sum(F.col("quantity").cast("bigint")).alias("_qty"))
        .select("product_id",
                F.when(F.col("_qty") != 0, F.col("_spend") / F.col("_qty")).alias("avg_cost"))
    )
    cogs = F.col("units_sold") * F.col("avg_cost")
    return sold.join(bought, "product_id", "left").select(
        "product_id", "revenue", "units_sold", "avg_cost", cogs.alias("cogs"),
        (F.col("revenue") - cogs).alias("margin"),
    )


PRICE_LIST_COMPARED = ["description", "price", "size", "volume", "classification",
                       "purchase_price", "vendor_number", "vendor_name"]


def price_list_changes(price_list: DataFrame) -> DataFrame:
    """Brands added, removed or changed between consecutive extracts, with changed columns."""
    first = (
        price_list.groupBy("extract_date", "brand")
        .agg(F.min_by(F.struct(*PRICE_LIST_COMPARED), "line_no").alias("r"))
        .select("extract_date", "brand", "r.*")
    )
    # One row per extract day with the day before it: a handful of rows.
    days = price_list.select("extract_date").distinct().withColumn(
        "prev_date", F.lag("extract_date").over(Window.orderBy("extract_date"))
    ).where(F.col("prev_date").isNotNull())
    later = first.join(days.select("extract_date"), "extract_date").select(
        F.col("extract_date").alias("day"), "brand",
        *[F.col(c).alias(f"n_{c}") for c in PRICE_LIST_COMPARED], F.lit(True).alias("_new"))
    pairs = days.select(F.col("extract_date").alias("day"), F.col("prev_date").alias("extract_date"))
    earlier = first.join(pairs, "extract_date").select(
        "day", "brand",
        *[F.col(c).alias(f"o_{c}") for c in PRICE_LIST_COMPARED], F.lit(True).alias("_old"))
    j = later.join(earlier, ["day", "brand"], "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c))
                  for c in PRICE_LIST_COMPARED]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    return (
        j.select(
            F.col("day").alias("extract_date"),
            "brand",
            change.alias("change"),
            F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>")).alias(
                "changed_columns"),
        )
        .where(F.col("change").isNotNull())
    )


def sales_by_size_band(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units and revenue per size band of each product's current version."""
    current = dim_product.where(F.col("is_current")).select("product_id", "size_category")
    return _sums(sales, "product_id").join(current, "product_id", "left").groupBy("size_category").agg(
        *[F.sum(c).alias(c) for c in ("lines", "units", "revenue")])


def products_as_of(dim_product: DataFrame, moment: dt.datetime) -> DataFrame:
    """Product attributes as they were at ``moment``."""
    return as_of(dim_product, moment).select(
        "product_id", "product_key", "description", "size", "volume", "size_category")


def late_arrivals(daily_sales: DataFrame, purchase_lines: DataFrame, days: int = 2) -> DataFrame:
    """Lines that landed more than ``days`` days (UTC) after the day they describe."""
    s = daily_sales.select(
        F.lit("daily_sales").alias("source"), "line_no",
        mdy_date_lenient("sales_date").alias("event_date"), "landed_at")
    p = purchase_lines.select(
        F.lit("purchase_lines").alias("source"), "line_no",
        F.when(F.col("receiving_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date("receiving_date", "yyyy-MM-dd")).alias("event_date"),
        "landed_at")
    late = F.datediff(utc_date("landed_at"), F.col("event_date"))
    return (
        s.unionByName(p)
        .where(F.col("event_date").isNotNull())
        .withColumn("days_late", late.cast("int"))
        .where(F.col("days_late") > days)
    )



def inventory_turnover(balance: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold per product and store over their mean daily on-hand balance.

    ``balance`` is the daily balance started from the opening count (one row
    per day with movement). A dated row's balance holds from its day until the
    day before the pair's next dated row; the last one holds through the last
    day with any movement in the data. avg_on_hand weights each balance by the
    days it held; turnover = units_sold / avg_on_hand, NULL unless avg_on_hand
    is positive. The running windows are per pair over daily rows only.
    """
    held = _held_days(balance)
    stock = held.groupBy("product_id", "store_id").agg(
        (F.sum(F.col("on_hand_quantity") * F.col("_days")) / F.sum("_days")).alias("avg_on_hand"))
    sold = sales.groupBy("product_id", "store_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"))
    return stock.join(sold, ["product_id", "store_id"], "left").select(
        "product_id", "store_id",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        "avg_on_hand",
        F.when(F.col("avg_on_hand") > 0,
               F.coalesce("units_sold", F.lit(0)) / F.col("avg_on_hand")).alias("turnover"),
    )


def vendor_on_time_rate(receipts: DataFrame, within_days: int = 7) -> DataFrame:
    """Per vendor: received lines, and how many arrived early, on time or late.

    Lead time is the signed day count from order to receipt; lines without a
    receiving date are left out. On time means 0 to ``within_days`` days.
    """
    lead = F.datediff("receiving_date", "po_date")
    return (
        receipts.withColumn("_lead", lead)
        .where(F.col("_lead").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_lead") < 0).alias("early_lines"),
            F.count_if(F.col("_lead").between(0, within_days)).alias("on_time_lines"),
            F.count_if(F.col("_lead") > within_days).alias("late_lines"),
        )
        .withColumn("on_time_rate", F.col("on_time_lines") / F.col("lines"))
    )


def _held_days(balance: DataFrame) -> DataFrame:
    """Dated balance rows with the number of days each balance held.

    A dated row's balance holds from its day until the day before the pair's
    next dated row; the last one holds through the last day with any
    movement in the data.
    """
    dated = balance.where(F.col("date_id").isNotNull()).withColumn(
        "_day", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
    last_day = dated.agg(F.max("_day")).scalar()
    w = Window.partitionBy("product_id", "store_id").orderBy("_day")
    return (
        dated.withColumn("_next", F.lead("_day").over(w))
        .withColumn("_days", F.datediff(F.coalesce("_next", F.date_add(last_day, 1)), "_day"))
    )


def stockout_days(balance: DataFrame) -> DataFrame:
    """Per product and store: days observed and days with no stock on hand.

    ``balance`` is the daily balance started from the opening count. Days are
    counted from the pair's first movement through the last day with any
    movement in the data; a day is out of stock when the balance is zero or
    below.
    """
    held = _held_days(balance)
    return held.groupBy("product_id", "store_id").agg(
        F.sum("_days").cast("bigint").alias("days_observed"),
        F.sum(F.when(F.col("on_hand_quantity") <= 0, F.col("_days")).otherwise(0))
        .cast("bigint").alias("stockout_days"),
    ).withColumn("stockout_share", F.col("stockout_days") / F.col("days_observed"))


def dead_stock(closing_stock: DataFrame, sales: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Stock counted at the closing count with no sale in the ``quiet_days`` before it.

    Per (store, brand) of the closing count with a positive count (the
    largest count when counted twice): the units, their value at the pair's
    highest listed price, and the last dated sale on or before the count day,
    if any.
    """
    counts = (
        closing_stock.where(F.col("store").isNotNull() & F.col("brand").isNotNull())
        .groupBy(F.col("store").alias("store_id"), F.col("brand").alias("product_id"))
        .agg(
            F.max(F.try_to_date("count_date", "yyyy-MM-dd")).alias("count_date"),
            F.max("on_hand").alias("on_hand"),
            F.max("price").alias("price"),
        )
        .where(F.col("on_hand") > 0)
    )
    dated = sales.where(F.col("sales_date").isNotNull()).select(
        F.col("store_id").cast("bigint").alias("store_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        "sales_date",
    )
    last_sale = (
        dated.join(counts.select("store_id", "product_id", "count_date"), ["store_id", "product_id"])
        .where(F.col("sales_date") <= F.col("count_date"))
        .groupBy("store_id", "product_id")
        .agg(F.max("sales_date").alias("last_sale_date"))
    )
    joined = counts.join(last_sale, ["store_id", "product_id"], "left")
    quiet = F.col("last_sale_date").isNull() | (
        F.datediff("count_date", "last_sale_date") > quiet_days)
    return joined.where(quiet).select(
        "store_id", "product_id", "count_date", "on_hand",
        (F.col("on_hand") * F.col("price")).alias("value"), "last_sale_date",
    )


def stock_flow_monthly(balance: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units received, sold and left per month, city and size band of the current versions.

    Movements are summed up by month, store and product before they meet the
    dimensions. What is left is the running sum of the group's own movements, so
    products and stores that don't move in a month keep counting.
    """
    month = F.trunc(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"), "month")
    moved = balance.where("date_id IS NOT NULL").groupBy(month.alias("month"), "store_id", "product_id").agg(
        F.sum("qty_in").alias("units_in"), F.sum("qty_out").alias("units_out"))
    groups = (
        moved.join(dim_store.where("is_current").select("store_id", "city"), "store_id", "left")
        .join(dim_product.where("is_current").select("product_id", "size_category"), "product_id", "left")
        .groupBy("month", "city", "size_category")
        .agg(F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out"))
    )
    so_far = Window.partitionBy("city", "size_category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return groups.withColumn("closing_units", F.sum(F.col("units_in") - F.col("units_out")).over(so_far))
