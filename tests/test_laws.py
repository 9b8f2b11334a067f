"""Properties that must hold whatever the data: ids, balances, history, checks, plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data
from stockmart.operators import checks
from stockmart.operators.history import snapshot_run
from stockmart.operators.sequence import with_sequence
from stockmart.plans import facts, history
from stockmart.plans.loads import BaseLoads, products_rows
from stockmart.sources.extracts import Extracts
from stockmart.sources.storage import Warehouse


def canon(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def loads(spark):
    return BaseLoads(Extracts(spark, data("sf0.01")))


def hot_and_null_keys():
    """Made-up keys: one holds two thirds of the rows, some are NULL."""
    return [(None if k % 11 == 0 else 50 if k % 3 else k % 97, k) for k in range(500)]


@pytest.mark.parametrize("partitions", [1, 3, 13])
@pytest.mark.parametrize("as_text", [False, True])
def test_sequence_is_gap_free_in_order_under_any_partitioning(spark, partitions, as_text):
    kind = str if as_text else int
    rows = [(None if a is None else kind(a), b) for a, b in hot_and_null_keys()]
    df = spark.createDataFrame(rows, f"a {'string' if as_text else 'int'}, b int").repartition(partitions)
    got = with_sequence(df, "id", ["a", "b"]).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 501))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (r[0] is None, r[0] or kind(0), r[1]))
    assert with_sequence(df.limit(0), "id", ["a"]).count() == 0


def test_sequence_spreads_a_hot_key_over_files(spark, workdir):
    rows = spark.range(40_000).select(F.lit(7).alias("a"), F.col("id").alias("b"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_sequence(rows, "n", ["a", "b"], workdir)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.where("n = b + 1").count() == 40_000
    sizes = spark.read.parquet(workdir).groupBy("_metadata.file_name").count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 10_000


def test_sales_ids_do_not_depend_on_input_partitioning(spark, loads):
    from stockmart.plans.loads import number_sales, sale_rows

    a = {(r.sales_id, r.store_id, r.total_amount) for r in loads.sales.collect()}
    shuffled = sale_rows(loads.extracts.daily_sales.repartition(5, "brand"))
    b = {(r.sales_id, r.store_id, r.total_amount) for r in number_sales(shuffled).collect()}
    assert a == b


def test_last_balance_equals_total_in_minus_out(loads):
    balance = facts.inventory_balance_daily(loads.receipts, loads.sale_rows)
    last = balance.groupBy("product_id", "store_id").agg(
        F.max_by("on_hand_quantity", F.coalesce("date_id", F.lit(99999999))).alias("last"),
        (F.sum("qty_in") - F.sum("qty_out")).alias("net"),
    )
    assert last.where(~F.col("last").eqNullSafe(F.col("net"))).count() == 0


def test_balance_plan_has_no_python_and_no_single_partition_exchange(loads):
    plan = facts.inventory_balance_daily(loads.receipts, loads.sale_rows)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only global aggregates (already one row per task) may gather in one task
            assert "HashAggregate(keys=[]" in lines[i + 1], line


def test_purchase_lines_are_not_shuffled_by_store(loads):
    plan = loads.receipts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(store" not in plan and "hashpartitioning(brand" not in plan
    assert plan.count("BroadcastHashJoin") >= 2


def test_incremental_history_equals_single_pass_history(spark, workdir):
    x = Extracts(spark, data("sf0.01"))
    incremental = history.snapshot_products(Warehouse(spark, workdir), x)
    backfill = history.products_history_backfill(x.price_list)
    assert canon(incremental) == canon(backfill)


def test_history_laws(spark, workdir):
    x = Extracts(spark, data("sf0.01"))
    w = Warehouse(spark, workdir)
    h = history.snapshot_products(w, x)
    assert h.where("valid_to IS NULL").groupBy("product_id").count().where("count > 1").count() == 0
    a, b = h.alias("a"), h.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.product_id") == F.col("b.product_id")) & (F.col("a.scd_id") != F.col("b.scd_id"))
        & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit(dt.datetime(9999, 1, 1))))
        & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(dt.datetime(9999, 1, 1)))),
    )
    assert overlaps.count() == 0
    last_day = max(history.extract_days(x.price_list))
    again = snapshot_run(h, products_rows(x.price_list, last_day), "product_id",
                         history.PRODUCTS_TRACKED, dt.datetime(last_day.year, last_day.month, last_day.day))
    assert canon(again) == canon(h)


def test_history_three_runs(spark, workdir):
    # made-up products following the documented three-run scenario
    t1, t2, t3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    schema = "product_id int, description string, size string, volume int, classification int"
    run1 = [(10, "Gin", "750mL", 750, 1), (20, "Mini", "50mL", 162, 1), (30, "M", "x", None, 1),
            (40, "Half", "500mL", 500, 2), (50, "Litre", "1L", 1000, 2), (60, "Mag", "1.5L", 1500, 2)]
    run2 = [(10, "Gin 2", "750mL", 750, 1), (20, "Mini", "50mL", 162, 2), (30, "M", "x", 375, 1),
            (50, "Litre", "1L", None, 2), (60, "Mag", "1.5L", 1500, 2), (70, "New", "1L", 1000, 1)]
    run3 = [(10, "Gin", "750mL", 750, 1)] + run2[1:]
    h = None
    for rows, t in ((run1, t1), (run2, t2), (run3, t3)):
        h = snapshot_run(h, spark.createDataFrame(rows, schema), "product_id", ["description", "size", "volume"], t)
        h = spark.createDataFrame(h.collect(), h.schema)
    got = sorted((r.product_id, r.valid_from.day, r.valid_to.day if r.valid_to else None,
                  r.classification) for r in h.collect())
    assert got == [
        (10, 1, 2, 1), (10, 2, 3, 1), (10, 3, None, 1),
        (20, 1, None, 1),
        (30, 1, 2, 1), (30, 2, None, 1),
        (40, 1, None, 2),
        (50, 1, 2, 2), (50, 2, None, 2),
        (60, 1, None, 2),
        (70, 2, None, 1),
    ]


def test_checks_find_planted_violations(spark):
    # made-up rows with a repeated key, NULLs, an orphan and an unknown band
    child = spark.createDataFrame([(1, 10, "Small"), (1, 11, "Huge"), (None, 12, None), (3, 99, "Large")],
                                  "k int, parent int, band string")
    parent = spark.createDataFrame([(10,), (11,), (12,), (None,)], "parent int")
    assert checks.unique_count(child, "k").first()[0] == 1
    assert checks.not_null_count(child, "k").first()[0] == 1
    assert checks.relationship_count(child, "parent", parent, "parent").first()[0] == 1
    assert checks.accepted_values_count(child, "band", ["Small", "Medium", "Large"]).first()[0] == 1
