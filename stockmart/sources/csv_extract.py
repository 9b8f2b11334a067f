"""Reading the retailer's headed CSV exports by column name.

The files are comma-separated with a header record (RFC 4180): a field that
holds a comma, a quote or a line break is quoted, and quotes inside it are
doubled. Header names may be padded with blanks and come in any order, further
columns are ignored, and missing values are empty fields or missing-value
tokens. Every value is read as text and converted explicitly, so a file never
changes a column's type.

Line breaks inside fields keep Spark's own reader from splitting a file, which
leaves all of it to one task. Here a file is read by lines, in splits. A line
with an odd number of quotes opens a field that runs on or closes one, and each
two such lines in turn bound a record of several lines. Only these lines are
sorted and joined; all others are records as they are.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockmart.functions.cleaning import NULL_TOKENS, PRODUCT_NULL_TOKENS, null_token_to_null
from stockmart.operators.sequence import with_sequence
from stockmart.session import fresh_workdir
from stockmart.sources.storage import stored_copy

# Header name in an export -> (column, type).
Columns = dict[str, tuple[str, T.DataType]]

PRICE_LIST_CSV_COLUMNS: Columns = {
    "Brand": ("brand", T.LongType()),
    "Description": ("description", T.StringType()),
    "Price": ("price", T.DoubleType()),
    "Size": ("size", T.StringType()),
    "Volume": ("volume", T.StringType()),
    "Classification": ("classification", T.StringType()),
    "PurchasePrice": ("purchase_price", T.DoubleType()),
    "VendorNumber": ("vendor_number", T.LongType()),
    "VendorName": ("vendor_name", T.StringType()),
}

# The exports that the base tables need: file and columns of each.
DELIVERY: dict[str, tuple[str, Columns]] = {
    "price_list": ("2017PurchasePricesDec.csv", {
        "Brand": ("brand", T.LongType()),
        "Description": ("description", T.StringType()),
        "Size": ("size", T.StringType()),
        "Volume": ("volume", T.StringType()),
        "Classification": ("classification", T.StringType()),
    }),
    "purchase_lines": ("PurchasesFINAL12312016.csv", {
        "Store": ("store", T.LongType()),
        "Brand": ("brand", T.LongType()),
        "VendorNumber": ("vendor_number", T.LongType()),
        "VendorName": ("vendor_name", T.StringType()),
        "PONumber": ("po_number", T.LongType()),
        "ReceivingDate": ("receiving_date", T.StringType()),
        "PurchasePrice": ("purchase_price", T.DoubleType()),
        "Quantity": ("quantity", T.LongType()),
        "Dollars": ("dollars", T.DoubleType()),
    }),
    "closing_stock": ("EndInvFINAL12312016.csv", {
        "Store": ("store", T.LongType()),
        "City": ("city", T.StringType()),
    }),
    "invoices": ("InvoicePurchases12312016.csv", {
        "VendorNumber": ("vendor_number", T.LongType()),
        "PONumber": ("po_number", T.LongType()),
        "PODate": ("po_date", T.StringType()),
        "InvoiceDate": ("invoice_date", T.StringType()),
        "PayDate": ("pay_date", T.StringType()),
    }),
    "daily_sales": ("SalesFINAL12312016.csv", {
        "Store": ("store", T.LongType()),
        "Brand": ("brand", T.LongType()),
        "SalesDate": ("sales_date", T.StringType()),
        "SalesQuantity": ("sales_quantity", T.LongType()),
        "SalesPrice": ("sales_price", T.DoubleType()),
        "SalesDollars": ("sales_dollars", T.DoubleType()),
        "ExciseTax": ("excise_tax", T.DoubleType()),
    }),
}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files: file, line (1..N over all files by name), value, opens, first_of_file.

    ``opens`` tells that the line has an odd number of quotes. The lines are written once as they
    are read, so a line's number is its split's place plus its position there. The places of the
    splits are stored as well: every later pass over the lines needs them.
    """
    folder = fresh_workdir(spark, "csv-lines")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    spark.read.option("lineSep", "\n").text(path).select(
        "value", F.when(F.contains("value", F.lit('"')), quotes % 2 == 1).otherwise(F.lit(False)).alias("opens"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
    ).write.parquet(folder)
    lines = spark.read.parquet(folder).withColumn("row", F.col("_metadata.row_index"))
    # One small row for each split of the files.
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored_copy(lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        "file", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return lines.join(F.broadcast(splits), ["file", "start"]).select(
        "file", (F.col("before") + F.col("row") - F.col("first") + 1).alias("line"), "value", "opens",
        ((F.col("start") == 0) & (F.col("row") == F.col("first"))).alias("first_of_file"))


def _records(lines: DataFrame) -> DataFrame:
    """Records from lines: line (that of their start), first_of_file, value."""
    turns = with_sequence(lines.where("opens").select("file", "line"), "turn", ["line"])
    spans = turns.groupBy("file", F.ceil(F.col("turn") / 2).alias("pair")).agg(
        F.min("line").alias("record"), F.max("line").alias("last"), F.count("*").alias("n"))
    last = F.when(F.col("n") == 2, F.col("last")).otherwise(F.raise_error(F.concat(
        F.col("file"), F.lit(": a quoted field does not end, from line "), F.col("record").cast("string"))).cast("long"))
    parts = stored_copy(spans.select("record", F.explode(F.sequence("record", last)).alias("line")))
    pieces = F.array_sort(F.collect_list(F.struct("line", "value")))
    whole = lines.join(parts, "line", "left_anti").where("trim(value) NOT IN ('', '\r')").select("line", "first_of_file", "value")
    joined = lines.join(parts, "line").groupBy("record").agg(
        F.bool_or("first_of_file").alias("first_of_file"), F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    return whole.union(joined).withColumn("value", F.when(
        F.endswith("value", F.lit("\r")), F.left("value", F.length("value") - 1)).otherwise(F.col("value")))


def _header(records: DataFrame, path: str) -> list[str]:
    """The trimmed names of the header, which all files of a path share."""
    found = records.where("first_of_file").select("value").distinct().limit(2).collect()
    if len(found) != 1:
        raise ValueError(f"{path}: {'files with different headers' if found else 'no header'}")
    text = found[0]["value"].removeprefix("\ufeff")
    return [name.strip() for name in next(csv.reader(io.StringIO(text, newline="")))]


def _fields(record: Column, width: int) -> Column:
    """The text fields of a record as a struct of c0, c1, ...; a record with too few fails the job."""
    return F.from_csv(record, ", ".join(f"c{i} string" for i in range(width)), {
        "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST", "maxCharsPerColumn": "-1"})


def csv_rows(spark: SparkSession, path: str, columns: Columns, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """A headed CSV file, or a folder of them, in typed columns, plus ``line_no``.

    ``line_no`` rises in file order and names the line where the record starts. Blank lines are no
    records. A missing file or column, a field that is not closed, or a value that isn't of its
    column's type ends the job.
    """
    records = _records(_lines(spark, path))
    header = _header(records, path)
    missing = [name for name in columns if name not in header]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    # Without quotes the fields are what lies between the commas; the CSV parser, which takes
    # several times as long, reads the other records and those with a wrong number of fields.
    rows = records.where("NOT first_of_file").select(
        "line", "value", F.when(~F.contains("value", F.lit('"')), F.split("value", ",")).alias("plain"))
    split = F.coalesce(F.size("plain") == len(header), F.lit(False))
    rows = rows.select("line", F.when(split, F.col("plain")).alias("plain"),
                       F.when(~split, _fields(F.col("value"), len(header))).alias("f"))

    def text(name: str) -> Column:
        i = header.index(name)
        return F.when(F.col("plain").isNotNull(), F.get("plain", F.lit(i))).otherwise(F.col(f"f.c{i}"))

    texts = {name: null_token_to_null(text(name), null_tokens) for name in columns}
    return rows.select(F.col("line").alias("line_no"), *[texts[h].cast(kind).alias(name) for h, (name, kind) in columns.items()])


def read_csv_extract(spark: SparkSession, path: str, columns: Columns = PRICE_LIST_CSV_COLUMNS) -> DataFrame:
    """Read a headed CSV extract into typed columns; ``line_no`` numbers its records 1..N in file order."""
    rows = csv_rows(spark, path, columns).withColumnRenamed("line_no", "line")
    return with_sequence(rows, "line_no", ["line"]).select("line_no", *[name for name, _ in columns.values()])


class CsvExtracts:
    """The exports of one delivery folder that the base tables are loaded from.

    They take the place of :class:`stockmart.sources.extracts.Extracts` in a load. Each file is
    read when first asked for and kept as a table of its typed columns. ``day`` is the day of the
    price list. Opening stock is not part of such a delivery.
    """

    def __init__(self, spark: SparkSession, root: str, day: dt.date, files: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day = day
        self.files = {name: file for name, (file, _) in DELIVERY.items()} | (files or {})

    def _read(self, name: str) -> DataFrame:
        path = f"{self.root}/{self.files[name]}"
        return stored_copy(csv_rows(self.spark, path, DELIVERY[name][1], PRODUCT_NULL_TOKENS))

    @cached_property
    def price_list(self) -> DataFrame:
        return self._read("price_list").withColumn("extract_date", F.lit(self.day))

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return self._read("purchase_lines")

    @cached_property
    def closing_stock(self) -> DataFrame:
        return self._read("closing_stock")

    @cached_property
    def invoices(self) -> DataFrame:
        return self._read("invoices")

    @cached_property
    def daily_sales(self) -> DataFrame:
        return self._read("daily_sales")


def write_csv_extract(df: DataFrame, path: str, headers: dict[str, str]) -> None:
    """Write ``df`` as headed CSV files in the extract format, rows in the given order.

    ``headers`` maps each column to its header text (which may be padded). NULL becomes an empty
    field; embedded quotes are doubled. Each task writes one file, named in the order of the rows.
    """
    df.select(*[F.col(c).cast("string").alias(h) for c, h in headers.items()]).write.option(
        "header", True
    ).option("quote", '"').option("escape", '"').option("nullValue", "").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).option(
        "emptyValue", '""'
    ).csv(path)
