"""The raw extracts, read with fixed schemas.

Each extract is a Parquet table ``<root>/<name>.parquet`` holding the columns
of the retailer's CSV exports. Columns are read by name with the schema below,
so a file with extra columns or another column order reads the same, and a
missing column fails at once instead of shifting values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "price_list": _schema(
        ("line_no", _L),
        ("extract_date", T.DateType()),
        ("brand", _L),
        ("description", _S),
        ("price", _D),
        ("size", _S),
        ("volume", _S),
        ("classification", _S),
        ("purchase_price", _D),
        ("vendor_number", _L),
        ("vendor_name", _S),
    ),
    "purchase_lines": _schema(
        ("line_no", _L),
        ("inventory_id", _S),
        ("store", _L),
        ("brand", _L),
        ("description", _S),
        ("size", _S),
        ("vendor_number", _L),
        ("vendor_name", _S),
        ("po_number", _L),
        ("po_date", _S),
        ("receiving_date", _S),
        ("invoice_date", _S),
        ("pay_date", _S),
        ("purchase_price", _D),
        ("quantity", _L),
        ("dollars", _D),
        ("classification", _S),
        ("landed_at", T.TimestampType()),
    ),
    "invoices": _schema(
        ("vendor_number", _L),
        ("vendor_name", _S),
        ("invoice_date", _S),
        ("po_number", _L),
        ("po_date", _S),
        ("pay_date", _S),
        ("quantity", _L),
        ("dollars", _D),
        ("freight", _D),
        ("approval", _S),
    ),
    "daily_sales": _schema(
        ("line_no", _L),
        ("inventory_id", _S),
        ("store", _L),
        ("brand", _L),
        ("description", _S),
        ("size", _S),
        ("sales_quantity", _L),
        ("sales_dollars", _D),
        ("sales_price", _D),
        ("sales_date", _S),
        ("volume", _S),
        ("classification", _S),
        ("excise_tax", _D),
        ("vendor_no", _L),
        ("vendor_name", _S),
        ("landed_at", T.TimestampType()),
    ),
    "opening_stock": _schema(
        ("inventory_id", _S),
        ("store", _L),
        ("city", _S),
        ("brand", _L),
        ("description", _S),
        ("size", _S),
        ("on_hand", _L),
        ("price", _D),
        ("count_date", _S),
    ),
}
EXTRACT_SCHEMAS["closing_stock"] = EXTRACT_SCHEMAS["opening_stock"]

EXTRACT_NAMES = tuple(EXTRACT_SCHEMAS)


def extract_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw extract with its fixed schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(extract_path(root, name))


class Extracts:
    """The six raw extracts of one delivery folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXTRACT_SCHEMAS:
            return read_extract(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.root, name)
