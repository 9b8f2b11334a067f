"""Small hand-built extracts with the awkward cases the loads must handle.

All rows are made up for the tests: a brand listed twice, a fractional volume,
junk numbers, both size-band boundaries, padded and missing cities, a repeated
and an unknown-vendor invoice, vendor names spelled two ways, lines with an
unknown store, product or PO, a missing receiving date, sales before any
receipt, padded and impossible sales dates and an orphan sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from stockmart.sources.extracts import EXTRACT_SCHEMAS, extract_path

LANDED = dt.datetime(2016, 2, 1, 12, 0, 0)
EXTRACT_DAY = dt.date(2017, 1, 1)

PRICE_LIST = [
    # line_no, extract_date, brand, description, price, size, volume, classification, purchase_price, vendor_number, vendor_name
    (1, EXTRACT_DAY, 10, "Gin", 9.0, "750mL", "750", "1", 5.0, 7, "NORTH "),
    (2, EXTRACT_DAY, 10, "Another gin", 9.0, "1L", "1000", "1", 5.0, 7, "NORTH "),
    (3, EXTRACT_DAY, 20, "Mini", 2.0, "162.5mL", "162.5", "1", 1.0, 8, "SOUTH"),
    (4, EXTRACT_DAY, 30, "Mystery", 3.0, "Unknown", "Unknown", "x", 1.0, 8, "SOUTH"),
    (5, EXTRACT_DAY, 40, "Half", 4.0, "500mL", "500", "2", 2.0, 8, "SOUTH"),
    (6, EXTRACT_DAY, 50, "Litre", 5.0, "1L", "1000", "2", 3.0, 8, "SOUTH"),
    (7, EXTRACT_DAY, 60, "Magnum", 6.0, "1.5L", "1500", "2", 4.0, 8, "SOUTH"),
]

STOCK = [
    # inventory_id, store, city, brand, description, size, on_hand, price, count_date
    ("1_ALTON_10", 1, " ALTON ", 10, "Gin", "750mL", 5, 9.0, "2016-12-31"),
    ("1_ALTON_10", 1, " ALTON ", 10, "Gin", "750mL", 5, 9.0, "2016-12-31"),
    ("2__10", 2, None, 10, "Gin", "750mL", 1, 9.0, "2016-12-31"),
]

INVOICES = [
    # vendor_number, vendor_name, invoice_date, po_number, po_date, pay_date, quantity, dollars, freight, approval
    (7, "NORTH", "2016-01-10", 200, "2016-01-01", "2016-02-10", 6, 29.0, 1.0, None),
    (7, "NORTH", "2016-01-09", 100, "2016-01-01", "2016-02-09", 17, 85.0, 1.0, None),
    (7, "NORTH", "2016-01-09", 100, "2016-01-01", "2016-02-09", 17, 85.0, 1.0, None),
    (9, "WEST", "2016-01-11", 150, "2016-01-02", "2016-02-11", 1, 1.0, 1.0, None),
]


def _line(line_no, store, brand, vendor, name, po, received, price, qty, dollars):
    return (line_no, f"{store}_X_{brand}", store, brand, "d", "750mL", vendor, name, po,
            "2016-01-01", received, "2016-01-09", "2016-02-09", price, qty, dollars, "1", LANDED)


PURCHASE_LINES = [
    _line(1, 1, 10, 7, "NORTH ", 100, "2016-01-03", 5.0, 10, 50.0),
    _line(2, 9, 10, 7, "North Ltd", 100, "2016-01-03", 5.0, 1, 5.0),
    _line(3, 1, 10, 7, "North Ltd", 200, "2016-01-03", 5.0, 2, 10.0),
    _line(4, 1, 99, 7, "North Ltd", 100, "2016-01-03", 5.0, 1, 5.0),
    _line(5, 2, 10, 7, "North Ltd", 200, "2016-01-09", 5.0, 4, 19.0),
    _line(6, 1, 20, 8, "SOUTH", 999, "2016-01-04", 2.0, 1, 2.0),
    _line(7, 1, 10, 7, "North Ltd", 100, None, 5.0, 6, 30.0),
]


def _sale(line_no, store, brand, day, qty, price, dollars, tax):
    return (line_no, f"{store}_X_{brand}", store, brand, "d", "750mL", qty, dollars, price, day,
            "750", "1", tax, 7, "NORTH", LANDED)


DAILY_SALES = [
    _sale(1, 1, 10, "1/2/2016", 3, 8.0, 24.0, 0.3),
    _sale(2, 1, 10, "01/03/2016", 5, 8.0, 40.0, 0.5),
    _sale(3, 1, 10, "2/30/2016", 1, 8.0, 8.0, 0.1),
    _sale(4, 3, 99, "1/5/2016", 2, 4.0, 8.0, 0.2),
]


def write_extracts(spark: SparkSession, root: str, **override) -> str:
    """Write the golden extracts (or overrides) as Parquet tables under ``root``."""
    tables = {
        "price_list": PRICE_LIST,
        "purchase_lines": PURCHASE_LINES,
        "invoices": INVOICES,
        "daily_sales": DAILY_SALES,
        "opening_stock": [r[:8] + ("2016-01-01",) for r in STOCK],
        "closing_stock": STOCK,
    }
    tables.update(override)
    for name, rows in tables.items():
        spark.createDataFrame(rows, EXTRACT_SCHEMAS[name]).coalesce(1).write.parquet(
            extract_path(root, name)
        )
    return root
