"""Tables kept current by streaming micro-batches.

Facts that a stream must keep exact (the daily balance, vendor performance)
hold their running state as a table of combinable partial aggregates, one row
per key, stored in monthly parts. Each micro-batch (``foreachBatch``):

1. skips itself if its batch id is already committed (a replay after a
   restart), which makes the batch idempotent;
2. aggregates its own rows to partials and finds the months they touch;
3. merges them into the stored partials of those months only, and writes
   those months as a new version (a batch of new lines touches the current
   month, plus earlier months only for late lines);
4. records the new month versions, then the batch id, which commits it.

The published table is derived from the merged partials when it is read, so
a late line changes its own key, and everything derived from it (a day's
balance and every later balance of the pair) follows. Sums add up, so the
result does not depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.functions.cleaning import date_key, utc_hour
from stockmart.operators.balance import running_balance
from stockmart.sources.storage import Warehouse

_PART = "part"


def month_part(col: str) -> Column:
    """The month of a date or timestamp as 'yyyy-MM', 'none' when NULL."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit("none"))


class MaintainedTable:
    """Partial-aggregate state in monthly parts, a derived table, versioned by batch id."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: list[str],
        partials: Callable[[DataFrame], DataFrame],
        merge: list,
        derive: Callable[[DataFrame], DataFrame],
        part: Column,
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = keys
        self.partials = partials
        self.merge = merge
        self.derive = derive
        self.part = part

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def _commit_name(self) -> str:
        return f"{self.name}__batches"

    def last_batch(self) -> int:
        done = self.warehouse.entries("model", self._commit_name)
        return max((r["seq"] for r in done), default=-1)

    def _part_paths(self) -> dict[str, str]:
        """The current folder of every month part, as of the last committed batch."""
        committed = self.last_batch()
        prefix = f"{self.name}__part__"
        current: dict[str, tuple] = {}
        for e in self.warehouse.entries_with_prefix("model", prefix):
            if e["seq"] <= committed:
                key = (e["seq"], e["logged_at"])
                month = e["name"][len(prefix):]
                if month not in current or key > current[month][0]:
                    current[month] = (key, e["path"])
        return {m: v[1] for m, v in current.items()}

    def state(self, months: list[str] | None = None) -> DataFrame | None:
        paths = self._part_paths()
        chosen = [p for m, p in paths.items() if months is None or m in months]
        if not chosen:
            return None
        return self.spark.read.parquet(*chosen)

    def current(self) -> DataFrame:
        """The published table, derived from the committed partials."""
        state = self.state()
        if state is None:
            raise KeyError(self.name)
        return self.derive(state)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch():
            return
        batch.persist()
        try:
            self._merge(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.partials(batch).withColumn(_PART, self.part)
        months = [r[0] for r in fresh.select(_PART).distinct().collect()]
        if months:
            previous = self.state(months)
            merged = fresh.drop(_PART)
            if previous is not None:
                merged = previous.unionByName(merged)
            state = merged.groupBy(*self.keys).agg(*self.merge).withColumn(_PART, self.part)
            path = (f"{self.warehouse.root}/models/{self.name}__state/"
                    f"v-{batch_id:06d}-{uuid.uuid4().hex[:8]}")
            state.write.partitionBy(_PART).parquet(path)
            for month in months:
                self.warehouse.record_version(
                    f"{self.name}__part__{month}", batch_id, f"{path}/{_PART}={month}")
        self.warehouse.record_version(self._commit_name, batch_id, "")


# --------------------------------------------------------------------------- daily balance

_IN, _OUT = 1, 2


def movement_rows(receipts: DataFrame, sales: DataFrame) -> DataFrame:
    """Receipts and sales as one stream of (product, store, date, side, qty)."""
    r = receipts.select("product_id", "store_id", F.col("receiving_date").alias("date"),
                        F.lit(_IN).alias("side"), F.col("quantity").cast("bigint").alias("qty"))
    s = sales.select("product_id", "store_id", F.col("sales_date").alias("date"),
                     F.lit(_OUT).alias("side"), F.col("quantity").cast("bigint").alias("qty"))
    return r.unionByName(s)


def _movement_partials(batch: DataFrame) -> DataFrame:
    any_null = F.col("product_id").isNull() | F.col("store_id").isNull() | F.col("date").isNull()
    return (
        batch.withColumn("marker", F.when(any_null, F.col("side")).otherwise(F.lit(0)))
        .groupBy("product_id", "store_id", "date", "marker")
        .agg(
            F.coalesce(F.sum(F.when(F.col("side") == _IN, F.col("qty"))), F.lit(0)).alias("qty_in"),
            F.coalesce(F.sum(F.when(F.col("side") == _OUT, F.col("qty"))), F.lit(0)).alias("qty_out"),
        )
    )


def _balance_from_daily(daily: DataFrame) -> DataFrame:
    return running_balance(daily).select(
        "product_id", "store_id", date_key("date").alias("date_id"), "qty_in", "qty_out",
        F.col("on_hand_quantity").cast("bigint").alias("on_hand_quantity"),
    )


def balance_table(warehouse: Warehouse, name: str = "streaming_inventory_balance") -> MaintainedTable:
    return MaintainedTable(
        warehouse,
        name,
        ["product_id", "store_id", "date", "marker"],
        _movement_partials,
        [F.sum("qty_in").alias("qty_in"), F.sum("qty_out").alias("qty_out")],
        _balance_from_daily,
        month_part("date"),
    )


# --------------------------------------------------------------------------- vendor performance


def _vendor_partials(batch: DataFrame) -> DataFrame:
    lead = F.datediff("receiving_date", "po_date")
    return batch.groupBy("vendor_id", "product_id", "po_date", "store_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("qty"),
        F.sum("total_amount").alias("spend"),
        F.sum(lead).cast("bigint").alias("lead_sum"),
        F.count(lead).alias("lead_n"),
    )


def _vendor_from_partials(state: DataFrame) -> DataFrame:
    return (
        state.groupBy("vendor_id", "product_id", "po_date")
        .agg(
            F.sum("qty").alias("total_quantity_ordered"),
            F.sum("spend").alias("total_spend"),
            (F.sum("lead_sum") / F.when(F.sum("lead_n") > 0, F.sum("lead_n"))).alias(
                "avg_lead_time_days"),
            F.count("store_id").alias("total_stores_supplied"),
        )
        .select("vendor_id", "product_id", "po_date", date_key("po_date").alias("date_id"),
                "total_quantity_ordered", "total_spend", "avg_lead_time_days",
                "total_stores_supplied")
    )


def vendor_performance_table(
    warehouse: Warehouse, name: str = "streaming_vendor_performance"
) -> MaintainedTable:
    return MaintainedTable(
        warehouse,
        name,
        ["vendor_id", "product_id", "po_date", "store_id"],
        _vendor_partials,
        [F.sum("qty").alias("qty"), F.sum("spend").alias("spend"),
         F.sum("lead_sum").alias("lead_sum"), F.sum("lead_n").alias("lead_n")],
        _vendor_from_partials,
        month_part("po_date"),
    )


# --------------------------------------------------------------------------- landing volume


def landing_rows(sales_lines: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """(source, landed_at, units) for both feeds."""
    s = sales_lines.select(F.lit("daily_sales").alias("source"), "landed_at",
                           F.col("sales_quantity").alias("units"))
    p = purchase_lines.select(F.lit("purchase_lines").alias("source"), "landed_at",
                              F.col("quantity").alias("units"))
    return s.unionByName(p)


def _landing_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("source", utc_hour("landed_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"))


def landing_volume_table(warehouse: Warehouse, name: str = "landing_volume_hourly") -> MaintainedTable:
    return MaintainedTable(
        warehouse,
        name,
        ["source", "hour"],
        _landing_partials,
        [F.sum("lines").alias("lines"), F.sum("units").alias("units")],
        lambda state: state.select("source", "hour", "lines", "units"),
        month_part("hour"),
    )


def start_maintained(
    stream: DataFrame, table: MaintainedTable, checkpoint_dir: str, available_now: bool = True
):
    writer = stream.writeStream.foreachBatch(table.process).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


__all__ = [
    "MaintainedTable", "balance_table", "landing_rows", "landing_volume_table",
    "movement_rows", "start_maintained", "vendor_performance_table",
]
