"""Maintained streaming tables: replays, arrival order and late lines."""

import datetime as dt

from pyspark.sql import functions as F

from stockmart.sources.extracts import EXTRACT_SCHEMAS
from stockmart.sources.storage import Warehouse
from stockmart.streaming.ingest import extract_stream, receipts_stream_rows, sales_stream_rows, start_append
from stockmart.streaming.maintained import balance_table, movement_rows
from stockmart.streaming.on_time import OnTimeDaily

MOVES = "product_id int, store_id int, date date, side int, qty long"


def _moves(spark, rows):
    return spark.createDataFrame(rows, MOVES)


def test_balance_ignores_replays_and_arrival_order(spark, workdir):
    # made-up receipts (side 1) and sales (side 2), one of them landing a month late
    d = dt.date
    early = [(1, 1, d(2016, 1, 2), 1, 10), (1, 1, d(2016, 1, 5), 2, 3), (2, 1, None, 2, 1)]
    late = [(1, 1, d(2016, 1, 3), 2, 4), (1, 1, d(2016, 2, 1), 1, 5), (None, 1, d(2016, 1, 2), 2, 2)]
    a = balance_table(Warehouse(spark, f"{workdir}/a"))
    a.process(_moves(spark, early), 0)
    a.process(_moves(spark, early), 0)  # a replay of a committed batch
    a.process(_moves(spark, late), 1)
    b = balance_table(Warehouse(spark, f"{workdir}/b"))
    b.process(_moves(spark, late), 0)
    b.process(_moves(spark, early), 1)
    rows = sorted(map(tuple, a.current().collect()), key=repr)
    assert rows == sorted(map(tuple, b.current().collect()), key=repr)
    assert sorted((r for r in rows if r[0] == 1), key=lambda r: r[2]) == [
        (1, 1, 20160102, 10, 0, 10),
        (1, 1, 20160103, 0, 4, 6),
        (1, 1, 20160105, 0, 3, 3),
        (1, 1, 20160201, 5, 0, 8),
    ]


def test_movement_rows_union_both_feeds(spark):
    receipts = spark.createDataFrame([(1, 2, dt.date(2016, 1, 1), 5)],
                                     "product_id int, store_id int, receiving_date date, quantity int")
    sales = spark.createDataFrame([(1, 2, dt.date(2016, 1, 1), 3)],
                                  "product_id int, store_id int, sales_date date, quantity int")
    got = sorted(tuple(r) for r in movement_rows(receipts, sales).collect())
    assert got == [(1, 2, dt.date(2016, 1, 1), 1, 5), (1, 2, dt.date(2016, 1, 1), 2, 3)]


def test_on_time_days_close_once_and_late_lines_go_aside(spark, workdir):
    # made-up sales lines: two on time, one landing after its day closed
    schema = ("line_no long, store long, sales_quantity long, sales_dollars double, "
              "sales_date string, landed_at timestamp")
    t = dt.datetime
    first = [(1, 7, 2, 10.0, "1/2/2016", t(2016, 1, 3, 8)), (2, 7, 1, 5.0, "01/02/2016", t(2016, 1, 4, 8))]
    second = [(3, 7, 4, 20.0, "1/2/2016", t(2016, 1, 12, 9)), (4, 8, 1, 1.0, "1/20/2016", t(2016, 1, 21))]
    table = OnTimeDaily(Warehouse(spark, workdir))
    table.process(spark.createDataFrame(first, schema).withColumn("landed_at", F.col("landed_at")), 0)
    assert table.closed().count() == 0
    table.process(spark.createDataFrame(second, schema), 1)
    table.process(spark.createDataFrame(second, schema), 1)  # a replay
    assert [tuple(r) for r in table.closed().collect()] == [(7, dt.date(2016, 1, 2), 2, 3, 15.0)]
    assert [r.line_no for r in table.late().collect()] == [3]
    # on time, but in a file that is read after the day was emitted
    table.process(spark.createDataFrame([(5, 7, 1, 2.5, "1/2/2016", t(2016, 1, 9, 23))], schema), 2)
    assert [tuple(r) for r in table.closed().collect()] == [(7, dt.date(2016, 1, 2), 3, 4, 17.5)]
    assert [r.line_no for r in table.late().collect()] == [3]


def test_small_files_share_micro_batches(spark, workdir):
    # made-up sales lines, landing as eight files of about the same size
    landing = f"{workdir}/landing"
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMAS["daily_sales"] if f.name != "line_no"]
    spark.range(80).repartition(8).select(F.col("id").alias("line_no"), *columns).write.parquet(landing)
    largest = max(f.length for f in spark.read.format("binaryFile").load(landing).select("length").collect())

    def ingest(name, **limit):
        rows = sales_stream_rows(extract_stream(spark, landing, "daily_sales", **limit))
        query = start_append(rows, f"{workdir}/{name}", f"{workdir}/{name}-checkpoint")
        query.awaitTermination()
        assert sorted(r.line_no for r in spark.read.parquet(f"{workdir}/{name}").collect()) == list(range(80))
        return query.lastProgress["batchId"] + 1

    assert ingest("whole") == 1
    assert 2 <= ingest("limited", max_bytes_per_trigger=4 * largest) <= 3


def test_large_masters_are_not_sent_to_every_task(spark, workdir):
    ids = spark.range(150_000).select(F.col("id").cast("int").alias("n"))
    ids.select(F.col("n").alias("product_id")).write.parquet(f"{workdir}/products")
    ids.select(F.col("n").cast("long").alias("purchase_id"), F.col("n").alias("po_number"), F.lit(1).alias("vendor_id"),
               F.lit("2024-01-01").cast("date").alias("po_date")).write.parquet(f"{workdir}/purchases")
    stores = spark.createDataFrame([(1,), (2,)], "store_id int")
    purchases, products = (spark.read.parquet(f"{workdir}/{name}") for name in ("purchases", "products"))
    line = {"line_no": 7, "store": 2, "brand": 149_999, "po_number": 5, "quantity": 3, "receiving_date": "2024-01-09"}
    lines = spark.createDataFrame([line], EXTRACT_SCHEMAS["purchase_lines"])
    rows = receipts_stream_rows(lines, purchases, stores, products)
    assert [(r.line_no, r.purchase_id, r.product_id) for r in rows.collect()] == [(7, 5, 149_999)]
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastExchange") <= 1
