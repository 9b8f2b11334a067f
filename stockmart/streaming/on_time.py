"""Daily store sales that close a week after the day ends; later lines go aside.

A sales line counts toward its (store, day) when it lands before the day plus
eight days at 00:00 UTC; any later line is late and goes only to a side
output. Lines are routed by that rule alone, so the split does not depend on
how lines are grouped into micro-batches.

Each micro-batch (``foreachBatch``, built-in aggregations only):

1. skips itself if its batch id is already committed (a replay);
2. moves the feed's clock, the largest ``landed_at`` seen, forward;
3. adds the batch's counted lines, summed per (store, day), to the partial
   sums of the days still open;
4. emits every open day whose close instant is at least ``delay`` behind the
   clock, appending it to the output, and keeps the rest open;
5. appends the batch's late lines to the side output.

The open state holds only days not yet closed (about a week of days per
store), so each batch rewrites a small table however long the feed runs.
A counted line may be read after its day was emitted, when its file comes more
than ``delay`` out of order. Its day then appends a further part at once, and
readers of the output see the sum of a day's parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.cleaning import mdy_date_lenient
from stockmart.sources.storage import Warehouse

CLOSE_AFTER_DAYS = 8
MICROS_PER_DAY = 86_400_000_000

LINE_COLUMNS = ["line_no", "store", "sales_date", "sales_quantity", "sales_dollars", "landed_at"]
OUTPUT_COLUMNS = ["store_id", "sales_date", "lines", "units", "revenue"]
LATE_COLUMNS = ["line_no", "store_id", "sales_date", "landed_at"]


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines with a parsed date and a store, with the instant (µs) their day closes."""
    d = mdy_date_lenient("sales_date")
    close = F.unix_date(F.date_add(d, CLOSE_AFTER_DAYS)).cast("long") * MICROS_PER_DAY
    return lines.select(
        "line_no",
        F.col("store").cast("int").alias("store_id"),
        d.alias("sales_date"),
        F.col("sales_quantity").alias("units"),
        F.col("sales_dollars").alias("revenue"),
        "landed_at",
        close.alias("close_us"),
    ).where(F.col("store_id").isNotNull() & F.col("sales_date").isNotNull())


def on_time(landed_at: str = "landed_at") -> F.Column:
    return F.unix_micros(F.col(landed_at)) < F.col("close_us")


class OnTimeDaily:
    """The closed-day output, the open days and the side output of one feed."""

    def __init__(self, warehouse: Warehouse, delay: dt.timedelta = dt.timedelta(hours=1),
                 name: str = "on_time_store_sales_daily"):
        self.warehouse = warehouse
        self.delay_us = int(delay.total_seconds() * 1_000_000)
        self.name = name

    @property
    def spark(self):
        return self.warehouse.spark

    def _state_entry(self):
        entries = self.warehouse.entries("model", f"{self.name}__open")
        return entries[-1] if entries else None

    def clock(self) -> int | None:
        """The largest landed_at seen so far, in microseconds since the epoch."""
        entry = self._state_entry()
        if entry is None or entry["run_time"] is None:
            return None
        t = entry["run_time"]
        return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)

    def _paths(self, name: str) -> list[str]:
        """One folder per committed batch: a replayed batch's last write replaces earlier ones."""
        entry = self._state_entry()
        if entry is None:
            return []
        by_batch = {}
        for e in self.warehouse.entries("model", name):
            if e["seq"] <= entry["seq"]:
                by_batch[e["seq"]] = e["path"]
        return list(by_batch.values())

    def closed(self) -> DataFrame:
        paths = self._paths(f"{self.name}__closed")
        if not paths:
            return self.spark.createDataFrame(
                [], "store_id int, sales_date date, lines long, units long, revenue double")
        return self.spark.read.parquet(*paths).groupBy("store_id", "sales_date").agg(
            *[F.sum(c).alias(c) for c in ("lines", "units", "revenue")]).select(*OUTPUT_COLUMNS)

    def late(self) -> DataFrame:
        paths = self._paths(f"{self.name}__late")
        if not paths:
            return self.spark.createDataFrame(
                [], "line_no long, store_id int, sales_date date, landed_at timestamp")
        return self.spark.read.parquet(*paths).select(*LATE_COLUMNS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        entry = self._state_entry()
        if entry is not None and entry["seq"] >= batch_id:
            return
        batch.persist()
        try:
            self._process(batch, batch_id, entry)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int, entry) -> None:
        w = self.warehouse
        previous_clock = self.clock()
        seen = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        clock = max(x for x in (previous_clock, seen) if x is not None) if (
            previous_clock is not None or seen is not None) else None

        lines = dated_lines(batch)
        partials = lines.where(on_time()).groupBy("store_id", "sales_date", "close_us").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        open_before = w.model(f"{self.name}__open") if entry is not None and entry["path"] else None
        merged = partials if open_before is None else open_before.unionByName(partials)
        days = merged.groupBy("store_id", "sales_date", "close_us").agg(
            F.sum("lines").alias("lines"), F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"))
        state_path = w.write_version(f"{self.name}__open", days, batch_id)
        state = self.spark.read.parquet(state_path)
        cutoff = F.lit(clock - self.delay_us if clock is not None else -(2 ** 62))
        w.record_version(f"{self.name}__closed", batch_id, w.write_version(
            f"{self.name}__closed", state.where(F.col("close_us") <= cutoff).select(*OUTPUT_COLUMNS),
            batch_id))
        w.record_version(f"{self.name}__late", batch_id, w.write_version(
            f"{self.name}__late", lines.where(~on_time()).select(*LATE_COLUMNS), batch_id))
        still_open = w.write_version(
            f"{self.name}__open", state.where(F.col("close_us") > cutoff), batch_id)
        # The open state's entry, carrying the clock, commits the batch.
        run_time = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=clock)) if clock else None
        w.record_version(f"{self.name}__open", batch_id, still_open, run_time)


def start_on_time_daily(lines: DataFrame, table: OnTimeDaily, checkpoint_dir: str,
                        available_now: bool = True):
    # Each batch is kept while it is processed; only these columns are read for it.
    writer = lines.select(*LINE_COLUMNS).writeStream.foreachBatch(table.process).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
