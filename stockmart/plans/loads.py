"""The six base-table loads, as DataFrame functions of the raw extracts.

Each builder takes raw DataFrames and returns the typed rows of one base table.
Builders named ``*_rows`` return the rows without their generated id, which is
what the facts need; the base tables add ids with
:func:`stockmart.operators.sequence.with_sequence`, which numbers rows in a
total order by writing them once, sorted.

Deduplication keeps the first row of each key by ``line_no`` (file order)
with ``min_by``, an aggregate that combines map-side, so a key repeated many
times is reduced before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockmart.functions.cleaning import (
    PRODUCT_NULL_TOKENS,
    iso_date_strict,
    mdy_date_lenient,
    null_token_to_null,
    plain_number_to_int,
    trim_unicode,
)
from stockmart.operators.sequence import with_sequence
from stockmart.session import run_together
from stockmart.sources.extracts import Extracts
from stockmart.sources.storage import stored_copy

BASE_SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType(
        [
            T.StructField("product_id", T.IntegerType()),
            T.StructField("description", T.StringType()),
            T.StructField("size", T.StringType()),
            T.StructField("volume", T.IntegerType()),
            T.StructField("classification", T.IntegerType()),
        ]
    ),
    "vendors": T.StructType(
        [T.StructField("vendor_id", T.IntegerType()), T.StructField("vendor_name", T.StringType())]
    ),
    "stores": T.StructType(
        [T.StructField("store_id", T.IntegerType()), T.StructField("city", T.StringType())]
    ),
    "purchases": T.StructType(
        [
            T.StructField("purchase_id", T.LongType()),
            T.StructField("vendor_id", T.IntegerType()),
            T.StructField("po_number", T.IntegerType()),
            T.StructField("po_date", T.DateType()),
            T.StructField("invoice_date", T.DateType()),
            T.StructField("pay_date", T.DateType()),
        ]
    ),
    "purchase_items": T.StructType(
        [
            T.StructField("purchase_item_id", T.LongType()),
            T.StructField("purchase_id", T.LongType()),
            T.StructField("store_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("purchase_price", T.DoubleType()),
            T.StructField("total_amount", T.DoubleType()),
            T.StructField("receiving_date", T.DateType()),
        ]
    ),
    "sales": T.StructType(
        [
            T.StructField("sales_id", T.LongType()),
            T.StructField("store_id", T.IntegerType()),
            T.StructField("product_id", T.IntegerType()),
            T.StructField("sales_date", T.DateType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("sales_price", T.DoubleType()),
            T.StructField("total_amount", T.DoubleType()),
            T.StructField("excise_tax", T.DoubleType()),
        ]
    ),
}

# Primary key of each base table, in load order.
BASE_KEYS: dict[str, str] = {
    "products": "product_id",
    "vendors": "vendor_id",
    "stores": "store_id",
    "purchases": "purchase_id",
    "purchase_items": "purchase_item_id",
    "sales": "sales_id",
}
BASE_TABLES = tuple(BASE_KEYS)


def _columns(name: str) -> list[str]:
    return [f.name for f in BASE_SCHEMAS[name].fields]


def required_key(col: str, table: str) -> Column:
    """The key column, failing the job when a row has a NULL key."""
    return F.when(
        F.col(col).isNull(), F.raise_error(F.lit(f"{table}: NULL key {col}"))
    ).otherwise(F.col(col))


def _first_by_line(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the whole row with the smallest ``line_no``."""
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col("line_no")).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


# --------------------------------------------------------------------------- products


def latest_extract_filter(price_list: DataFrame) -> Column:
    """Predicate selecting the latest extract, evaluated as a scalar subquery."""
    return F.col("extract_date") == price_list.select(F.max("extract_date")).scalar()


def products_rows(price_list: DataFrame, extract_date: dt.date | str | None = None) -> DataFrame:
    """Typed products from one price-list extract (default: the latest), one row per brand."""
    if extract_date is None:
        extract = price_list.where(latest_extract_filter(price_list))
    else:
        extract = price_list.where(F.col("extract_date") == F.lit(extract_date).cast("date"))
    first = _first_by_line(
        extract, "brand", ["description", "size", "volume", "classification"]
    )
    return first.select(*product_columns())


def product_columns() -> list[Column]:
    """The typed products columns from one price-list row."""
    return [
        required_key("brand", "products").cast("int").alias("product_id"),
        null_token_to_null("description", PRODUCT_NULL_TOKENS).alias("description"),
        null_token_to_null("size", PRODUCT_NULL_TOKENS).alias("size"),
        plain_number_to_int("volume").alias("volume"),
        plain_number_to_int("classification").alias("classification"),
    ]


# --------------------------------------------------------------------------- vendors


def vendors_rows(purchase_lines: DataFrame) -> DataFrame:
    """One vendor per vendor number, named as on its first purchase line, untrimmed."""
    first = _first_by_line(purchase_lines, "vendor_number", ["vendor_name"])
    return first.select(
        required_key("vendor_number", "vendors").cast("int").alias("vendor_id"),
        null_token_to_null("vendor_name").alias("vendor_name"),
    )


# --------------------------------------------------------------------------- stores


def store_city_pairs(stock: DataFrame) -> DataFrame:
    """Distinct (store, city) pairs of a stock count, compared raw, then trimmed.

    A store that keeps more than one row here has two cities and breaks the
    stores key; the load rejects it.
    """
    return (
        stock.select("store", "city")
        .distinct()
        .select(F.col("store").cast("int").alias("store_id"), trim_unicode("city").alias("city"))
    )


def stores_rows(stock: DataFrame) -> DataFrame:
    """Stores from a stock count; a store with two cities fails when the rows are stored."""
    return store_city_pairs(stock)


def stores_checked(stock: DataFrame) -> DataFrame:
    """Stores from a stock count, failing the job on a NULL store or a store with two cities.

    The check runs inside the job (no extra pass): each store's pair count is
    computed by a window over the already-grouped pairs, which are few.
    """
    pairs = store_city_pairs(stock)
    n = F.count(F.lit(1)).over(Window.partitionBy("store_id"))
    return pairs.withColumn("_n", n).select(
        F.when(F.col("store_id").isNull(), F.raise_error(F.lit("stores: NULL store")))
        .when(
            F.col("_n") > 1,
            F.raise_error(
                F.concat(F.lit("stores: two cities for store "), F.col("store_id").cast("string"))
            ),
        )
        .otherwise(F.col("store_id"))
        .cast("int")
        .alias("store_id"),
        "city",
    )


# --------------------------------------------------------------------------- purchases

_HEADER_ORDER = ["po_number", "vendor_id", "po_date", "invoice_date", "pay_date"]


def purchase_headers(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Distinct invoice headers of known vendors, dates parsed strictly, without ids."""
    distinct = invoices.select(
        "vendor_number", "po_number", "po_date", "invoice_date", "pay_date"
    ).distinct()
    known = distinct.join(
        vendors.select(F.col("vendor_id").cast("bigint").alias("vendor_number")),
        "vendor_number",
        "left_semi",
    )
    return known.select(
        F.col("vendor_number").cast("int").alias("vendor_id"),
        F.col("po_number").cast("int").alias("po_number"),
        iso_date_strict("po_date", "po_date").alias("po_date"),
        iso_date_strict("invoice_date", "invoice_date").alias("invoice_date"),
        iso_date_strict("pay_date", "pay_date").alias("pay_date"),
    )


def number_purchases(headers: DataFrame, folder: str | None = None) -> DataFrame:
    """purchase_id 1..N by PO number, then the other header columns, NULLs last."""
    return with_sequence(headers, "purchase_id", _HEADER_ORDER, folder).select(*_columns("purchases"))


# --------------------------------------------------------------------------- purchase items


def receipt_rows(
    purchase_lines: DataFrame, headers: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Purchase lines with a known order, store and product, joined to every header of their PO.

    A PO with several headers repeats the line once per header; a NULL PO
    number matches a NULL one. The result carries ``line_no`` and the header
    columns (``vendor_id``, ``po_date``, and ``purchase_id`` when ``headers``
    has it) so that facts can aggregate without joining the headers again.
    """
    lines = purchase_lines.select(
        "line_no", "po_number", "store", "brand", "quantity", "purchase_price", "dollars",
        "receiving_date",
    )
    lines = lines.join(
        stores.select(F.col("store_id").cast("bigint").alias("store")), "store", "left_semi"
    ).join(
        products.select(F.col("product_id").cast("bigint").alias("brand")), "brand", "left_semi"
    )
    h = headers.select(
        *[c for c in ("purchase_id",) if c in headers.columns],
        F.col("po_number").alias("_h_po"),
        "vendor_id",
        "po_date",
    )
    joined = lines.join(h, lines["po_number"].eqNullSafe(h["_h_po"]), "inner")
    return joined.select(
        "line_no",
        *[c for c in ("purchase_id",) if c in headers.columns],
        F.col("store").cast("int").alias("store_id"),
        F.col("brand").cast("int").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity"),
        "purchase_price",
        F.col("dollars").alias("total_amount"),
        iso_date_strict("receiving_date", "receiving_date").alias("receiving_date"),
        "vendor_id",
        "po_date",
    )


def number_purchase_items(receipts: DataFrame, folder: str | None = None) -> DataFrame:
    """purchase_item_id 1..N in line order, then by purchase_id."""
    return with_sequence(receipts, "purchase_item_id", ["line_no", "purchase_id"], folder).select(
        *_columns("purchase_items")
    )


# --------------------------------------------------------------------------- sales


def sale_rows(daily_sales: DataFrame) -> DataFrame:
    """Every sales line, typed, with a lenient month/day/year date; carries ``line_no``."""
    return daily_sales.select(
        "line_no",
        F.col("store").cast("int").alias("store_id"),
        F.col("brand").cast("int").alias("product_id"),
        mdy_date_lenient("sales_date").alias("sales_date"),
        F.col("sales_quantity").cast("int").alias("quantity"),
        "sales_price",
        F.col("sales_dollars").alias("total_amount"),
        "excise_tax",
    )


def number_sales(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """sales_id 1..N in line order."""
    return with_sequence(rows, "sales_id", ["line_no"], folder).select(*_columns("sales"))


# --------------------------------------------------------------------------- all loads


class BaseLoads:
    """The base tables built from one delivery of extracts.

    Attributes ending in ``_rows`` / ``receipts`` skip the generated ids and
    are what the facts read; the plain names are the base tables themselves.
    Everything is lazy but for two things written when they are first asked for:
    the sorted rows of the numbered tables (purchases, purchase items, sales),
    and the master tables that purchase lines are joined with.
    """

    def __init__(self, extracts: Extracts, extract_date: dt.date | str | None = None):
        self.extracts = extracts
        self.extract_date = extract_date

    @cached_property
    def products(self) -> DataFrame:
        return products_rows(self.extracts.price_list, self.extract_date)

    @cached_property
    def vendors(self) -> DataFrame:
        return vendors_rows(self.extracts.purchase_lines)

    @cached_property
    def stores(self) -> DataFrame:
        return stores_checked(self.extracts.closing_stock)

    @cached_property
    def headers(self) -> DataFrame:
        return purchase_headers(self.extracts.invoices, self.vendors)

    @cached_property
    def purchases(self) -> DataFrame:
        return number_purchases(self.headers)

    @cached_property
    def masters(self) -> tuple[DataFrame, DataFrame]:
        """Stores and products as stored tables, for joining purchase lines with."""
        return tuple(run_together(lambda: stored_copy(self.stores), lambda: stored_copy(self.products)))

    @cached_property
    def receipts(self) -> DataFrame:
        headers, masters = run_together(lambda: stored_copy(self.headers), lambda: self.masters)
        return receipt_rows(self.extracts.purchase_lines, headers, *masters)

    @cached_property
    def purchase_items(self) -> DataFrame:
        return number_purchase_items(
            receipt_rows(self.extracts.purchase_lines, self.purchases, *self.masters))

    @cached_property
    def sale_rows(self) -> DataFrame:
        return sale_rows(self.extracts.daily_sales)

    @cached_property
    def sales(self) -> DataFrame:
        return number_sales(self.sale_rows)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
