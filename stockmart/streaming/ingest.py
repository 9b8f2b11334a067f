"""Continuous ingest of sales and purchase lines as they land.

Lines arrive as Parquet files in a landing folder. Each stream reads them with
the extract's fixed schema, derives rows exactly as the batch loads do
(:func:`stockmart.plans.loads.sale_rows`, :func:`stockmart.plans.loads.receipt_rows`)
and appends to a Parquet sink. The sink's commit log together with the
query's checkpoint makes the ingest exactly-once: a restarted query resumes
after the last committed batch, and readers of the sink only see committed
files. Late lines are ordinary lines; they are appended whenever they land.

A micro-batch takes files up to a total size, not a number of files. Each batch has costs of
its own (it plans its jobs and sends the master tables to all tasks again), so a feed that lands
as many small files is read in a few batches whose files are read side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockmart.plans.loads import receipt_rows, sale_rows
from stockmart.sources.extracts import EXTRACT_SCHEMAS

SALES_SINK_COLUMNS = ["line_no", "store_id", "product_id", "sales_date", "quantity",
                      "sales_price", "total_amount", "excise_tax"]
RECEIPTS_SINK_COLUMNS = ["line_no", "purchase_id", "store_id", "product_id", "quantity",
                         "purchase_price", "total_amount", "receiving_date"]


# Size of the files that one micro-batch reads.
BATCH_BYTES = 512 * 1024 * 1024
# Rows up to which a master table is small enough to be sent to every task.
BROADCAST_ROWS = 100_000


def extract_stream(
    spark: SparkSession, landing_dir: str, name: str, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing for extract ``name``.

    A micro-batch reads files of ``max_bytes_per_trigger`` in all, at least one, or
    ``max_files_per_trigger`` files where that is given.
    """
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(landing_dir)


def sales_stream_rows(lines: DataFrame) -> DataFrame:
    """Sales rows keyed by line_no, derived as the batch sales load derives them."""
    return sale_rows(lines).select(*SALES_SINK_COLUMNS)


def receipts_stream_rows(
    lines: DataFrame, purchases: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Purchase-item rows keyed by (line_no, purchase_id); the masters are static tables."""
    masters = [_joined_by_size(table) for table in (purchases, stores, products)]
    return receipt_rows(lines, *masters).select(*RECEIPTS_SINK_COLUMNS)


def _joined_by_size(master: DataFrame) -> DataFrame:
    """The master table, to be shuffled with the lines if it has many rows.

    Spark decides by the size of the files, but ids take little room there and many times
    as much in memory, and every micro-batch would collect them on the driver again.
    """
    return master.hint("merge") if master.count() > BROADCAST_ROWS else master


def start_append(
    rows: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True,
    name: str | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet sink with a checkpoint (exactly-once).

    ``state_partitions`` sizes the state of a stateful stream. It is fixed in
    the checkpoint when the query first starts (later restarts keep it), so it
    should match the expected state size rather than the session default.
    """
    writer = (
        rows.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    # The query copies the session's settings when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def sink_stream(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """Read a Parquet sink as a stream; only files the sink committed are seen."""
    return spark.readStream.schema(schema).parquet(sink_dir)


def fixed_masters(warehouse, loads) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Purchases, stores and products built once and stored, so every micro-batch
    joins the same masters without rebuilding them."""
    return (
        warehouse.publish("stream_purchases", loads.purchases),
        warehouse.publish("stream_stores", loads.stores),
        warehouse.publish("stream_products", loads.products),
    )
