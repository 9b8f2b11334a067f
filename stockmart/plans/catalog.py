"""The mart's tables and views by name, for any session.

Each name is a view in a database of Spark's catalog that reads the current copy
of its table. With a shared metastore the names outlive the session, and since a
refresh ends by pointing them at the new copies, readers follow it without doing
anything. Where the catalog lives only as long as the application,
:func:`open_mart` sets the same names from the mart's own log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.plans.loads import BASE_SCHEMAS, BASE_TABLES
from stockmart.sources.storage import Warehouse

STAGING = {table: (f"stg_{table}", f"int_{table}") for table in BASE_TABLES}
STAGING_COLUMNS = {
    "purchase_items": [
        "purchase_item_id", "purchase_id", "product_id", "store_id", "quantity",
        "purchase_price", "total_amount", "receiving_date",
    ],
}
HISTORIES = ("products_snapshot", "stores_snapshot")
MODELS = ("dim_date", "dim_product", "dim_store", "dim_vendors", "int_inventories",
          "fct_inventory_balance_daily", "fct_vendor_performance")
NAMES = (*BASE_TABLES, *(name for names in STAGING.values() for name in names), *HISTORIES, *MODELS)


def staging_view(name: str, base: DataFrame) -> DataFrame:
    """A staging view: the base table's columns, with product before store for purchase items."""
    return base.select(*STAGING_COLUMNS.get(name, base.columns))


def publish_names(warehouse: Warehouse, database: str) -> None:
    """Point every name in ``database`` at the current copy of its table; each changes at once."""
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{warehouse.root}/_names'")

    def view(name: str, columns: list[str], source: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {', '.join(columns)} FROM {source}")

    for table in BASE_TABLES:
        columns = BASE_SCHEMAS[table].fieldNames()
        view(table, columns, f"parquet.`{warehouse.base_path(table)}/batch-*`")
        for name in STAGING[table]:
            view(name, STAGING_COLUMNS.get(table, columns), f"`{database}`.`{table}`")
    for name in (*HISTORIES, *MODELS):
        view(name, ["*"], f"parquet.`{warehouse.current_path(name)}`")


def open_mart(spark: SparkSession, root: str, database: str) -> None:
    """Make the stored mart under ``root`` queryable as ``database``.name in this application."""
    publish_names(Warehouse(spark, root), database)


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [table.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, table in tables.items()]
    return reduce(DataFrame.union, counts)


def columns(spark: SparkSession, database: str) -> DataFrame:
    """Every column of the mart's names: place, type, and the number of rows that the name returns."""
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in NAMES}
    listed = [(name, f.name, i, f.dataType.simpleString().upper())
              for name, table in tables.items() for i, f in enumerate(table.schema, 1)]
    fields = spark.createDataFrame(listed, "table_name string, column_name string, position int, data_type string")
    return fields.join(_row_counts(tables), "table_name")


def stored_tables(warehouse: Warehouse) -> DataFrame:
    """Each stored table with the copies that storage holds (versions_left) and the rows of the current one."""
    tables = {name: warehouse.read_base(name, BASE_SCHEMAS[name]) for name in BASE_TABLES}
    tables |= {name: warehouse.spark.read.parquet(warehouse.current_path(name)) for name in (*HISTORIES, *MODELS)}
    copies = warehouse.spark.createDataFrame(
        [(name, warehouse.copies(name)) for name in tables], "table_name string, versions_left long")
    return copies.join(_row_counts(tables), "table_name")
