"""The mart as a whole: ingest, history, models, quality report and the daily refresh.

A :class:`Mart` ties one delivery folder of extracts to one warehouse root.
Its steps mirror the daily schedule:

1. ``ingest``: create the six base tables if absent and load them in
   dependency order (products, vendors, stores, purchases, purchase items,
   sales). Each load validates its keys before appending; a failed load stops
   the run and keeps the earlier tables. ``fresh`` starts a new generation of
   base tables first; the history is never touched.
2. ``snapshot``: product and store history for every run not yet recorded.
3. ``build_models``: staging views, dimensions and the two facts, read from the
   stored base tables and published.
4. ``quality``: the 61 assertions over the published models, written as a
   table; failures do not block publication.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.plans import catalog, dimensions, facts, history, quality
from stockmart.plans import loads as L
from stockmart.plans.catalog import STAGING, staging_view
from stockmart.plans.loads import BASE_KEYS, BASE_SCHEMAS, BASE_TABLES, BaseLoads
from stockmart.session import run_together
from stockmart.sources.csv_extract import CsvExtracts
from stockmart.sources.extracts import Extracts
from stockmart.sources.storage import Warehouse


class Mart:
    def __init__(
        self, spark: SparkSession, extracts: str | Extracts | CsvExtracts, warehouse: str | Warehouse,
        extract_date: dt.date | str | None = None, database: str | None = None,
    ):
        """``extracts`` is the folder of the Parquet extracts, or a delivery opened before;
        ``warehouse`` is its root, or one opened before. Each refresh publishes the names of all
        tables and views in ``database``, if given (see :mod:`stockmart.plans.catalog`)."""
        self.spark = spark
        self.extracts = Extracts(spark, extracts) if isinstance(extracts, str) else extracts
        self.warehouse = Warehouse(spark, warehouse) if isinstance(warehouse, str) else warehouse
        self.database = database
        self.loads = BaseLoads(self.extracts, extract_date)

    # ------------------------------------------------------------------ base tables

    def base(self, name: str) -> DataFrame:
        return self.warehouse.read_base(name, BASE_SCHEMAS[name])

    def load(self, name: str) -> None:
        """Run one load: build its rows, validate the keys, append them."""
        self.warehouse.create_base(name, BASE_SCHEMAS[name])
        self.warehouse.commit(name, self._stage(name))

    def _stage(self, name: str) -> str:
        # Sorted rows that ids are read from; not needed once the batch is written.
        with self.warehouse.scratch(name) as folder:
            return self.warehouse.stage(
                name, self._load_rows(name, folder), [BASE_KEYS[name]], BASE_SCHEMAS[name]
            )

    def _load_rows(self, name: str, folder: str) -> DataFrame:
        # Later loads read the keys the earlier loads stored.
        x = self.extracts
        if name == "products":
            return self.loads.products
        if name == "vendors":
            return self.loads.vendors
        if name == "stores":
            return L.stores_rows(x.closing_stock)
        if name == "purchases":
            return L.number_purchases(L.purchase_headers(x.invoices, self.base("vendors")), folder)
        if name == "purchase_items":
            rows = L.receipt_rows(
                x.purchase_lines, self.base("purchases"), self.base("stores"), self.base("products")
            )
            return L.number_purchase_items(rows, folder)
        if name == "sales":
            return L.number_sales(self.loads.sale_rows, folder)
        raise KeyError(name)

    def row_counts(self, names) -> DataFrame:
        parts = [self.base(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # Loads that read no stored keys; they are built and checked side by side.
    INDEPENDENT_LOADS = ("products", "vendors", "stores", "sales")

    def ingest(self, fresh: bool = False) -> DataFrame:
        """Create the base tables if absent and load all six in dependency order.

        The loads that read no stored keys are staged concurrently; every
        load is committed in dependency order, and the first failure stops
        the run: tables committed before it stay loaded, batches staged for
        later tables are discarded.
        """
        if fresh:
            self.warehouse.new_generation()
        self.load_tables(BASE_TABLES)
        return self.row_counts(BASE_TABLES)

    def load_tables(self, names) -> None:
        """Load the named base tables in dependency order (see :meth:`ingest`)."""
        names = [n for n in BASE_TABLES if n in names]
        for name in names:
            self.warehouse.create_base(name, BASE_SCHEMAS[name])
        independent = [n for n in names if n in self.INDEPENDENT_LOADS]
        with ThreadPoolExecutor(max_workers=max(len(independent), 1)) as pool:
            early = {n: pool.submit(self._stage, n) for n in independent}
        pending = {n: f.result() for n, f in early.items() if f.exception() is None}
        try:
            for name in names:
                if name in early:
                    if early[name].exception() is not None:
                        raise early[name].exception()
                    self.warehouse.commit(name, pending.pop(name))
                else:
                    self.load(name)
        finally:
            for staging in pending.values():
                self.warehouse.discard(staging)

    # ------------------------------------------------------------------ history

    def snapshot(self) -> tuple[DataFrame, DataFrame]:
        """Product and store history runs not yet recorded (the two run side by side)."""
        products, stores = run_together(
            lambda: history.snapshot_products(self.warehouse, self.extracts),
            lambda: history.snapshot_stores(self.warehouse, self.extracts),
        )
        return products, stores

    def reload_and_snapshot(self) -> None:
        """Fresh reload of the base tables, then the history runs: a reload that fails
        leaves the history as it was."""
        self.ingest(fresh=True)
        self.snapshot()

    # ------------------------------------------------------------------ models

    def publish_staging(self) -> None:
        for table, names in STAGING.items():
            view = staging_view(table, self.base(table))
            for name in names:
                view.createOrReplaceTempView(name)

    def model(self, name: str) -> DataFrame:
        for table, names in STAGING.items():
            if name in names:
                return staging_view(table, self.base(table))
        if name in self.HISTORY_SCHEMAS:
            return self.warehouse.history(name, self.HISTORY_SCHEMAS[name])
        return self.warehouse.model(name)

    def build_models(self) -> None:
        """Publish the staging views, the four dimensions and the two facts (side by side)."""
        self.publish_staging()
        w = self.warehouse
        items = self.base("purchase_items")
        headers = self.base("purchases").select("purchase_id", "vendor_id", "po_date")

        def balance():
            w.publish("int_inventories", facts.inventory_balance_daily(items, self.base("sales")))
            w.publish_alias("fct_inventory_balance_daily", "int_inventories")

        run_together(
            lambda: w.publish("dim_date", dimensions.dim_date(self.spark)),
            lambda: w.publish("dim_product", dimensions.dim_product(
                w.history("products_snapshot", history.PRODUCTS_HISTORY_SCHEMA))),
            lambda: w.publish("dim_store", dimensions.dim_store(
                w.history("stores_snapshot", history.STORES_HISTORY_SCHEMA))),
            lambda: w.publish("dim_vendors", dimensions.dim_vendors(self.base("vendors"))),
            balance,
            lambda: w.publish("fct_vendor_performance",
                              facts.vendor_performance(items.join(headers, "purchase_id"))),
        )

    # Models published over the same rows as another one.
    SAME_DATA = {
        **{names[1]: names[0] for names in STAGING.values()},
        "int_inventories": "fct_inventory_balance_daily",
    }

    def quality(self) -> DataFrame:
        report = quality.quality_report(self.model, self.SAME_DATA)
        return self.warehouse.publish("quality_report", report)

    # ------------------------------------------------------------------ daily refresh

    PUBLISHED = (
        [n for names in STAGING.values() for n in names]
        + ["products_snapshot", "stores_snapshot"]
        + ["dim_date", "dim_product", "dim_store", "dim_vendors", "int_inventories",
           "fct_inventory_balance_daily", "fct_vendor_performance", "quality_report"]
    )
    HISTORY_SCHEMAS = {
        "products_snapshot": history.PRODUCTS_HISTORY_SCHEMA,
        "stores_snapshot": history.STORES_HISTORY_SCHEMA,
    }

    def refresh(self, run_time: dt.datetime) -> DataFrame:
        """Fresh reload, history, models and quality report; one row count per published name.

        The run time must be later than the last completed refresh. A refresh
        stopped part way can be run again with the same run time: it reloads
        into a new generation, skips history runs already recorded, and
        republishes every model.
        """
        done = self.warehouse.entries("refresh", "mart")
        if done and max(r["run_time"] for r in done) >= run_time:
            raise ValueError(f"run time {run_time} is not after the last refresh")
        self.reload_and_snapshot()
        self.build_models()
        self.quality()
        if self.database:
            catalog.publish_names(self.warehouse, self.database)
        counts = self.published_counts()
        self.warehouse.record("refresh", "mart", len(done) + 1, run_time)
        return counts

    def published_counts(self) -> DataFrame:
        """Row count per published name; names over the same rows are counted once."""
        canon = {n: self.SAME_DATA.get(n, n) for n in self.PUBLISHED}
        parts = [
            self.model(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("source"), "row_count")
            for n in dict.fromkeys(canon.values())
        ]
        counted = parts[0]
        for p in parts[1:]:
            counted = counted.unionByName(p)
        names = self.spark.createDataFrame(list(canon.items()), "table_name string, source string")
        return F.broadcast(names).join(counted, "source").select("table_name", "row_count")
