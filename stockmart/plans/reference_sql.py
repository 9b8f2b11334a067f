"""Reference SQL for the jobs, written independently in DuckDB's dialect.

Most jobs with a fully determined result have a ``.sql`` file beside this module
named after them. Most of them start from shared common table expressions:
``base_tables.sql`` (the six base tables built from the raw extracts) or
``products_history.sql`` / ``stores_history.sql`` (history as a single pass).
:func:`reference_sql` returns the complete statement; the raw extracts must be
visible under their own names. The stock balance, the vendor fact and the
reports on them are tested against plain Python instead. The tests run these
statements with DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The shared prefix each statement is appended to.
_PREFIX: dict[str, tuple[str, ...]] = {
    "abc_classes": ("base_tables",),
    "closing_stock_cost": (),
    "landed_cost": (),
    "repeated_lines": (),
    "dead_stock": ("base_tables",),
    "vendor_on_time_rate": ("base_tables",),
    "activity_dates": ("base_tables",),
    "stg_products": ("base_tables",),
    "stg_vendors": ("base_tables",),
    "stg_stores": ("base_tables",),
    "stg_purchases": ("base_tables",),
    "stg_purchase_items": ("base_tables",),
    "stg_sales": ("base_tables",),
    "load_products": ("base_tables",),
    "load_vendors": ("base_tables",),
    "load_stores": ("base_tables",),
    "load_purchases": ("base_tables",),
    "load_purchase_items": ("base_tables",),
    "load_sales": ("base_tables",),
    "dim_vendors": ("base_tables",),
    "orphan_sales": ("base_tables",),
    "dropped_purchase_lines": ("base_tables",),
    "excise_tax_monthly": ("base_tables",),
    "stock_count_variance": ("base_tables",),
    "stock_position_as_of": ("base_tables",),
    "vendor_payment_days": ("base_tables",),
    "vendor_spend_monthly": ("base_tables",),
    "store_sales_daily": ("base_tables",),
    "top_products_per_store": ("base_tables",),
    "gross_margin_by_product": ("base_tables",),
    "sales_heavy_hitters": ("base_tables",),
    "products_snapshot": ("products_history",),
    "dim_product": ("products_history",),
    "products_as_of": ("products_history",),
    "sales_by_size_band": ("products_history",),
    "stores_snapshot": ("stores_history",),
    "dim_store": ("stores_history",),
    "duplicate_stock_counts": (),
    "sales_date_rejects": (),
    "vendor_name_conflicts": (),
    "store_city_changes": (),
    "price_list_duplicates": (),
    "invoice_repeats": (),
    "stock_valuation": (),
    "invoice_line_mismatch": (),
    "price_list_changes": (),
    "late_arrivals": (),
}

REFERENCE_QUERIES = tuple(sorted(_PREFIX))


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    parts = [_read(p) for p in _PREFIX[name]] + [_read(name)]
    return "\n".join(parts)
