"""Type-2 history of products and stores.

Products are versioned on description, size and volume over the price-list
extracts, one run per extract day at that day's midnight; a change only in
classification is ignored, so the open version keeps its older class. Stores
are versioned on their trimmed city over the opening and the closing stock
count (2016-01-01 and 2016-12-31).

Each run reads the last completed history, writes the whole new history to a
new folder and records it in the warehouse log, so a stopped run leaves the
previous history readable and a rerun never duplicates versions. Runs already
recorded (same run time) are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockmart.functions.cleaning import md5_key, timestamp_text
from stockmart.operators.history import snapshot_run
from stockmart.plans.loads import BASE_SCHEMAS, product_columns, products_rows, stores_checked
from stockmart.sources.extracts import Extracts
from stockmart.sources.storage import Warehouse

_VALIDITY = [
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
]
PRODUCTS_HISTORY_SCHEMA = T.StructType(list(BASE_SCHEMAS["products"].fields) + _VALIDITY)
STORES_HISTORY_SCHEMA = T.StructType(list(BASE_SCHEMAS["stores"].fields) + _VALIDITY)

PRODUCTS_TRACKED = ["description", "size", "volume"]
STORES_TRACKED = ["city"]


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def _run(
    warehouse: Warehouse,
    name: str,
    schema: T.StructType,
    current: DataFrame,
    key: str,
    tracked: list[str],
    run_time: dt.datetime,
) -> DataFrame:
    done = [r for r in warehouse.history_runs(name) if r["run_time"] is not None]
    if any(r["run_time"] == run_time for r in done):
        return warehouse.history(name, schema)
    if done and max(r["run_time"] for r in done) > run_time:
        raise ValueError(f"{name}: run time {run_time} is before the last run")
    previous = warehouse.history(name, schema)
    new = snapshot_run(previous, current, key, tracked, run_time)
    return warehouse.commit_history(name, new.select(*schema.fieldNames()), run_time)


def extract_days(price_list: DataFrame) -> list[dt.date]:
    """The extract days in ascending order (one small row per day)."""
    rows = price_list.select("extract_date").distinct().orderBy("extract_date").collect()
    return [r["extract_date"] for r in rows if r["extract_date"] is not None]


def snapshot_products(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    """Run the product history for every extract day not yet snapshotted; return it."""
    price_list = extracts.price_list
    history = warehouse.history("products_snapshot", PRODUCTS_HISTORY_SCHEMA)
    for day in extract_days(price_list):
        history = _run(
            warehouse,
            "products_snapshot",
            PRODUCTS_HISTORY_SCHEMA,
            products_rows(price_list, day),
            "product_id",
            PRODUCTS_TRACKED,
            _midnight(day),
        )
    return history


def snapshot_stores(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    """Run the store history over the opening, then the closing stock count, each at the start of
    its count day; return it."""
    history = None
    for stock in (extracts.opening_stock, extracts.closing_stock):
        run_time = _midnight(stock.agg(F.max(F.to_date("count_date", "yyyy-MM-dd"))).first()[0])
        history = _run(
            warehouse,
            "stores_snapshot",
            STORES_HISTORY_SCHEMA,
            stores_checked(stock),
            "store_id",
            STORES_TRACKED,
            run_time,
        )
    return history


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions valid at ``moment``: valid_from <= moment < valid_to (open if NULL)."""
    t = F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def products_history_backfill(price_list: DataFrame) -> DataFrame:
    """The product history after one run per extract day, computed in a single pass.

    Equal to running :func:`snapshot_products` day by day from an empty
    history: a product's version starts on its first extract and on every
    extract whose tracked columns differ from its previous listed extract; it
    carries that extract's values (classification included) and ends where the
    next version starts. Read-only reports use it to avoid writing runs.
    Each product's window holds one row per extract day, so it stays small.
    """
    cols = ["description", "size", "volume", "classification"]
    firsts = (
        price_list.groupBy("extract_date", "brand")
        .agg(F.min_by(F.struct(*cols), F.col("line_no")).alias("_first"))
        .select("extract_date", "brand", *[F.col(f"_first.{c}").alias(c) for c in cols])
    )
    rows = firsts.select("extract_date", *product_columns())
    w = Window.partitionBy("product_id").orderBy("extract_date")
    tracked = F.struct(*PRODUCTS_TRACKED)
    prev = F.lag(tracked).over(w)
    first = F.row_number().over(w) == 1
    starts = rows.withColumn("_start", first | ~prev.eqNullSafe(tracked)).where("_start")
    valid_from = F.to_timestamp_ntz(F.date_format("extract_date", "yyyy-MM-dd 00:00:00"))
    versions = starts.withColumn("valid_from", valid_from).withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    )
    return versions.select(
        *BASE_SCHEMAS["products"].fieldNames(),
        md5_key("|", F.col("product_id"), timestamp_text("valid_from")).alias("scd_id"),
        F.col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )
