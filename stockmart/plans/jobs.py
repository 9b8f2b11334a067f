"""Runnable jobs: one function per published table, view or report.

Every job takes a Spark session and the folder holding the raw extracts
(``price_list.parquet``, ``purchase_lines.parquet``, ...) and returns a
DataFrame. Jobs that write (loads, history, published models, quarantine
tables) do so under a new folder inside the session's shared checkpoint
folder (``spark.checkpoint.dir``), so two runs never share state unless a
warehouse root is passed to :class:`stockmart.plans.mart.Mart` directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockmart.plans import (
    catalog,
    costing,
    diagnostics,
    dimensions,
    estimates,
    facts,
    forecasting,
    history,
    planning,
    quality,
    reports,
)
from stockmart.plans.catalog import STAGING, staging_view
from stockmart.plans.loads import BASE_TABLES, BaseLoads
from stockmart.plans.mart import Mart
from stockmart.session import fresh_workdir
from stockmart.sources.csv_extract import CsvExtracts
from stockmart.sources.extracts import EXTRACT_NAMES, Extracts
from stockmart.sources.storage import Warehouse

DEFAULT_AS_OF = dt.datetime(2017, 1, 2, 12, 0, 0)
DEFAULT_COUNT_DAY = dt.date(2016, 12, 31)
DEFAULT_POSITION_DAY = dt.date(2016, 6, 30)


def _loads(spark: SparkSession, root: str) -> BaseLoads:
    return BaseLoads(Extracts(spark, root))


def _mart(spark: SparkSession, root: str, label: str) -> Mart:
    return Mart(spark, root, fresh_workdir(spark, label))


# --------------------------------------------------------------------------- loads


# The base tables each load reads keys from.
LOAD_NEEDS = {
    "products": (),
    "vendors": (),
    "stores": (),
    "purchases": ("vendors",),
    "purchase_items": ("products", "vendors", "stores", "purchases"),
    "sales": (),
}


def _load_through(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run ``name``'s load, after the loads it depends on, into a new warehouse."""
    mart = _mart(spark, root, f"load-{name}")
    mart.load_tables([t for t in BASE_TABLES if t == name or t in LOAD_NEEDS[name]])
    return mart.base(name)


def load_products(
    spark: SparkSession, root: str, extract_date: dt.date | str | None = None
) -> DataFrame:
    """Products from one price-list extract (latest by default): first listing per brand,
    missing-value tokens to NULL, numbers rounded half to even."""
    mart = Mart(spark, root, fresh_workdir(spark, "load-products"), extract_date)
    mart.load_tables(["products"])
    return mart.base("products").orderBy("product_id")


def load_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendors from the purchase lines, named as on each vendor's first line, untrimmed."""
    return _load_through(spark, root, "vendors").orderBy("vendor_id")


def load_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores from the closing count with trimmed cities; a store with two cities fails the load."""
    return _load_through(spark, root, "stores").orderBy("store_id")


def load_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Order headers from the invoices: distinct, known vendors only, strict ISO dates,
    numbered by PO."""
    return _load_through(spark, root, "purchases")


def load_purchase_items(spark: SparkSession, root: str) -> DataFrame:
    """Received lines with a known order, store and product, one per matching header, numbered
    in line order."""
    return _load_through(spark, root, "purchase_items")


def load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line with a lenient month/day/year date, repeats and orphans kept, numbered
    in line order."""
    return _load_through(spark, root, "sales")


def ingest_base_tables(spark: SparkSession, root: str, fresh: bool = False) -> DataFrame:
    """Create the six base tables if absent (or anew, if ``fresh``) and load them in
    dependency order; returns row counts."""
    return _mart(spark, root, "ingest").ingest(fresh=fresh)


def fresh_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload all base tables into a new generation, history untouched; returns row counts."""
    return _mart(spark, root, "fresh").ingest(fresh=True)


def ingest_from_csv(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Load the six base tables from the retailer's CSV exports in ``root``, whose price list is
    of ``day``; returns each column's number of rows and NULLs."""
    mart = Mart(spark, CsvExtracts(spark, root, day), fresh_workdir(spark, "ingest-csv"))
    mart.ingest()
    return diagnostics.raw_null_profile({name: mart.base(name) for name in BASE_TABLES}).drop("blank_count")


# --------------------------------------------------------------------------- staging views


def _staging(spark: SparkSession, root: str, table: str) -> DataFrame:
    view = staging_view(table, _loads(spark, root).table(table))
    for name in STAGING[table]:
        view.createOrReplaceTempView(name)
    return view


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """The base tables as views, also published under the `int_` names."""
    return _staging(spark, root, "products")


def stg_vendors(spark: SparkSession, root: str) -> DataFrame:
    """The base tables as views, also published under the `int_` names."""
    return _staging(spark, root, "vendors")


def stg_stores(spark: SparkSession, root: str) -> DataFrame:
    """The base tables as views, also published under the `int_` names."""
    return _staging(spark, root, "stores")


def stg_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The base tables as views, also published under the `int_` names."""
    return _staging(spark, root, "purchases")


def stg_purchase_items(spark: SparkSession, root: str) -> DataFrame:
    """The base tables as views, also published under the `int_` names."""
    return _staging(spark, root, "purchase_items")


def stg_sales(spark: SparkSession, root: str) -> DataFrame:
    """The base tables as views, also published under the `int_` names."""
    return _staging(spark, root, "sales")


# --------------------------------------------------------------------------- facts


def fct_inventory_balance_daily(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: computed once, published as the intermediate table and the fact."""
    mart = _mart(spark, root, "balance")
    loads = mart.loads
    mart.warehouse.publish(
        "int_inventories", facts.inventory_balance_daily(loads.receipts, loads.sale_rows)
    )
    return mart.warehouse.publish_alias("fct_inventory_balance_daily", "int_inventories")


def fct_vendor_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, product and order date: units, spend, mean lead time, stores supplied."""
    mart = _mart(spark, root, "vendor-performance")
    return mart.warehouse.publish(
        "fct_vendor_performance", facts.vendor_performance(mart.loads.receipts)
    )


def activity_dates(spark: SparkSession, root: str) -> DataFrame:
    """Days with any receipt or sale."""
    loads = _loads(spark, root)
    return facts.activity_dates(loads.receipts, loads.sale_rows)


# --------------------------------------------------------------------------- history and dimensions


def products_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of products (description, size, volume), one run per extract day."""
    mart = _mart(spark, root, "products-history")
    return history.snapshot_products(mart.warehouse, mart.extracts)


def stores_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of store cities over the opening and closing counts."""
    mart = _mart(spark, root, "stores-history")
    return history.snapshot_stores(mart.warehouse, mart.extracts)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Every product version with its hash key, size band and current flag."""
    mart = _mart(spark, root, "dim-product")
    versions = history.snapshot_products(mart.warehouse, mart.extracts)
    return mart.warehouse.publish("dim_product", dimensions.dim_product(versions))


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    """Every store version keyed by its version id, with a current flag."""
    mart = _mart(spark, root, "dim-store")
    versions = history.snapshot_stores(mart.warehouse, mart.extracts)
    return mart.warehouse.publish("dim_store", dimensions.dim_store(versions))


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Vendors numbered 1..N by vendor id, with two empty contact attributes."""
    mart = _mart(spark, root, "dim-vendors")
    return mart.warehouse.publish("dim_vendors", dimensions.dim_vendors(mart.loads.vendors))


def products_as_of(spark: SparkSession, root: str, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product attributes valid at a chosen moment."""
    versions = history.products_history_backfill(Extracts(spark, root).price_list)
    return reports.products_as_of(dimensions.dim_product(versions), moment)


# --------------------------------------------------------------------------- quality and refresh


def _built_mart(spark: SparkSession, root: str, label: str) -> Mart:
    mart = _mart(spark, root, label)
    mart.reload_and_snapshot()
    mart.build_models()
    return mart


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 61 data assertions over the published models, one row each."""
    return _built_mart(spark, root, "quality").quality()


def unique_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated value behind the uniqueness assertions."""
    mart = _built_mart(spark, root, "unique-failures")
    return quality.unique_failure_values(mart.model)


def refresh_mart(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Reload, history, models and quality report; row count per published table; restartable."""
    mart = _mart(spark, root, "refresh")
    return mart.refresh(run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def mart_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the mart, then list every column of its tables and views from a new session,
    with the rows that each name returns there."""
    folder = fresh_workdir(spark, "catalog")
    mart = Mart(spark, root, folder, database=folder.rsplit("/", 1)[1].replace("-", "_"))
    mart.refresh(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return catalog.columns(spark.newSession(), mart.database)


def refresh_and_clean(
    spark: SparkSession, warehouse_root: str, deliveries: dict[dt.datetime, Extracts]
) -> DataFrame:
    """Refresh one mart with each delivery at its run time, then remove the copies that later
    refreshes replaced; returns the copies left and the rows of each stored table."""
    warehouse = Warehouse(spark, warehouse_root)
    for run_time, extracts in sorted(deliveries.items()):
        Mart(spark, extracts, warehouse).refresh(run_time)
    warehouse.remove_replaced()
    return catalog.stored_tables(Warehouse(spark.newSession(), warehouse_root))


# --------------------------------------------------------------------------- diagnostics


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose store or product is unknown."""
    loads = _loads(spark, root)
    return diagnostics.orphan_sales(loads.sales, loads.stores, loads.products)


def duplicate_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Store and brand pairs counted more than once."""
    x = Extracts(spark, root)
    return diagnostics.duplicate_stock_counts(x.opening_stock, x.closing_stock)


def dropped_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines the purchase-item load drops, with the reasons (written to a quarantine
    table)."""
    mart = _mart(spark, root, "dropped-lines")
    loads = mart.loads
    dropped = diagnostics.dropped_purchase_lines(
        mart.extracts.purchase_lines, loads.headers, loads.stores, loads.products
    )
    return mart.warehouse.write_side("dropped_purchase_lines", dropped)


def sales_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose date does not parse (written to a quarantine table)."""
    mart = _mart(spark, root, "date-rejects")
    rejects = diagnostics.sales_date_rejects(mart.extracts.daily_sales)
    return mart.warehouse.write_side("sales_date_rejects", rejects)


def vendor_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Vendor numbers seen under more than one name, and the name kept."""
    return diagnostics.vendor_name_conflicts(Extracts(spark, root).purchase_lines)


def store_city_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose city differs between the two counts."""
    x = Extracts(spark, root)
    return diagnostics.store_city_changes(x.opening_stock, x.closing_stock)


def price_list_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Brands listed twice in one extract, and the listing kept."""
    return diagnostics.price_list_duplicates(Extracts(spark, root).price_list)


def invoice_repeats(spark: SparkSession, root: str) -> DataFrame:
    """PO numbers with repeated or conflicting invoice headers."""
    return diagnostics.invoice_repeats(Extracts(spark, root).invoices)


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, NULL and blank counts for every column of every extract."""
    x = Extracts(spark, root)
    return diagnostics.raw_null_profile({n: x.table(n) for n in EXTRACT_NAMES})


def raw_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values for every column of every extract."""
    x = Extracts(spark, root)
    return estimates.raw_distinct_profile({n: x.table(n) for n in EXTRACT_NAMES})


# --------------------------------------------------------------------------- reports


def excise_tax_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Excise tax, units and revenue per month and product class."""
    loads = _loads(spark, root)
    return reports.excise_tax_monthly(loads.sale_rows, loads.products)


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Counted units and retail value per store and count day."""
    x = Extracts(spark, root)
    return reports.stock_valuation(x.opening_stock, x.closing_stock)


def _balance(loads: BaseLoads) -> DataFrame:
    return facts.inventory_balance_daily(loads.receipts, loads.sale_rows)


def balance_with_opening_stock(spark: SparkSession, root: str) -> DataFrame:
    """The daily balance started from the opening count."""
    loads = _loads(spark, root)
    return reports.balance_with_opening_stock(_balance(loads), loads.extracts.opening_stock)


def stock_count_variance(spark: SparkSession, root: str) -> DataFrame:
    """Year-end count against opening stock plus receipts minus sales."""
    loads = _loads(spark, root)
    x = loads.extracts
    return reports.stock_count_variance(
        x.opening_stock, x.closing_stock, loads.receipts, loads.sale_rows
    )


def stock_position_as_of(
    spark: SparkSession, root: str, day: dt.date = DEFAULT_POSITION_DAY
) -> DataFrame:
    """On-hand units per product and store at the end of a chosen day (default 2016-06-30)."""
    loads = _loads(spark, root)
    return reports.stock_position_as_of(loads.receipts, loads.sale_rows, day)


def negative_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store, how often and how far the balance went below zero."""
    return reports.negative_balance_summary(_balance(_loads(spark, root)))


def invoice_line_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose units or dollars disagree with their purchase lines."""
    x = Extracts(spark, root)
    return reports.invoice_line_mismatch(x.invoices, x.purchase_lines)


def vendor_payment_days(spark: SparkSession, root: str) -> DataFrame:
    """Mean days to invoice and to pay per vendor."""
    return reports.vendor_payment_days(_loads(spark, root).headers)


def vendor_spend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Units and spend per vendor and order month."""
    return reports.vendor_spend_monthly(_loads(spark, root).receipts)


def store_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and excise tax per store and day."""
    return reports.store_sales_daily(_loads(spark, root).sale_rows)


def top_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of each store by revenue."""
    return reports.top_products_per_store(_loads(spark, root).sale_rows)


def gross_margin_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost at average purchase cost, and margin per product."""
    loads = _loads(spark, root)
    return reports.gross_margin_by_product(loads.sale_rows, loads.receipts)


def price_list_changes(spark: SparkSession, root: str) -> DataFrame:
    """Brands added, removed or changed between consecutive extracts."""
    return reports.price_list_changes(Extracts(spark, root).price_list)


def sales_by_size_band(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per size band of the current product version."""
    loads = _loads(spark, root)
    versions = history.products_history_backfill(loads.extracts.price_list)
    return reports.sales_by_size_band(loads.sale_rows, dimensions.dim_product(versions))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lines that landed more than two days after the day they describe."""
    x = Extracts(spark, root)
    return reports.late_arrivals(x.daily_sales, x.purchase_lines)


# --------------------------------------------------------------------------- estimates


def approx_stores_supplied(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stores per vendor, product and order date."""
    return estimates.approx_stores_supplied(_loads(spark, root).receipts)


def lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile lead time per vendor."""
    return estimates.lead_time_percentiles(_loads(spark, root).receipts)


def sales_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one percent of all units sold."""
    return estimates.sales_heavy_hitters(_loads(spark, root).sale_rows)


# --------------------------------------------------------------------------- replenishment analytics


def _items_with_headers(loads: BaseLoads) -> DataFrame:
    headers = loads.purchases.select("purchase_id", "vendor_id", "po_date")
    return loads.purchase_items.join(headers, "purchase_id")


def lead_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on orders before November 2016, predict the rest; save the model and its error."""
    from pyspark.sql import functions as F

    mart = _mart(spark, root, "lead-time-model")
    # Written once so that fitting, predicting and scoring do not rebuild the ids.
    examples = mart.warehouse.write_side(
        "lead_time_examples", forecasting.lead_time_examples(_items_with_headers(mart.loads))
    )
    train = examples.where(F.col("po_date") < F.lit(forecasting.TRAIN_BEFORE))
    test = examples.where(F.col("po_date") >= F.lit(forecasting.TRAIN_BEFORE))
    model = forecasting.MedianLeadTimeModel.fit(train)
    model.save(f"{mart.warehouse.root}/trained/lead_time_model")
    predictions = mart.warehouse.write_side("lead_time_predictions", model.predict(test))
    baseline = forecasting.vendor_mean_baseline(train, test)
    error = spark.createDataFrame(
        [(forecasting.mean_absolute_error(predictions), forecasting.mean_absolute_error(baseline))],
        "model_mae double, vendor_mean_mae double",
    )
    mart.warehouse.write_side("lead_time_test_error", error)
    return predictions


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units per product and store for four weeks after the data, from a weekday profile."""
    return forecasting.demand_forecast(_loads(spark, root).sale_rows)


def reorder_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Order quantities from balance, recent demand and the main vendor's lead time."""
    loads = _loads(spark, root)
    balance = reports.balance_with_opening_stock(_balance(loads), loads.extracts.opening_stock)
    return forecasting.reorder_suggestions(balance, loads.sale_rows, loads.receipts)


def sales_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Store and product days far from the pair's previous four weeks."""
    return forecasting.sales_anomaly_flags(_loads(spark, root).sale_rows)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over the day-weighted mean on-hand balance."""
    loads = _loads(spark, root)
    balance = reports.balance_with_opening_stock(_balance(loads), loads.extracts.opening_stock)
    return reports.inventory_turnover(balance, loads.sale_rows)


def vendor_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    """Lines received early, within seven days, or later, per vendor."""
    return reports.vendor_on_time_rate(_loads(spark, root).receipts)


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    """Days observed and days without stock per product and store."""
    loads = _loads(spark, root)
    balance = reports.balance_with_opening_stock(_balance(loads), loads.extracts.opening_stock)
    return reports.stockout_days(balance)


def dead_stock(spark: SparkSession, root: str) -> DataFrame:
    """Year-end stock with no sale in the 90 days before the count."""
    loads = _loads(spark, root)
    return reports.dead_stock(loads.extracts.closing_stock, loads.sale_rows)


# --------------------------------------------------------------------------- costs and planning


def closing_stock_cost(spark: SparkSession, root: str, day: dt.date = DEFAULT_COUNT_DAY) -> DataFrame:
    """The year-end stock at what was paid for it, first in, first out."""
    x = Extracts(spark, root)
    return costing.closing_stock_cost(x.closing_stock, x.purchase_lines, day)


def landed_cost(spark: SparkSession, root: str) -> DataFrame:
    """Unit cost per product with its share of the orders' freight."""
    x = Extracts(spark, root)
    return costing.landed_cost(x.purchase_lines, x.invoices)


def abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products classed A, B or C by their share of revenue."""
    return planning.abc_classes(_loads(spark, root).sale_rows)


def stock_transfers(spark: SparkSession, root: str, day: dt.date = DEFAULT_COUNT_DAY) -> DataFrame:
    """Surplus stock to send to stores that run short of the same product."""
    loads = _loads(spark, root)
    return planning.stock_transfers(loads.extracts.closing_stock, loads.sale_rows, day)


def stock_flow_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Units received, sold and left per month, city and size band."""
    loads = _loads(spark, root)
    return reports.stock_flow_monthly(_balance(loads), dim_store(spark, root), dim_product(spark, root))


def fct_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the keys of the store and product versions valid on its day."""
    mart = _mart(spark, root, "sales-fact")
    return mart.warehouse.publish(
        "fct_sales", facts.sales_fact(mart.loads.sales, dim_store(spark, root), dim_product(spark, root)))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales and purchase lines that repeat another line, with what they count a second time."""
    x = Extracts(spark, root)
    return diagnostics.repeated_lines(x.daily_sales, x.purchase_lines)
