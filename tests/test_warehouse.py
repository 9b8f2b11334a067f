"""The stored mart over several refreshes: names in new sessions, and removal of replaced copies."""

import datetime as dt

import pytest

import golden
from stockmart.plans import catalog
from stockmart.plans.mart import Mart
from stockmart.sources.storage import Warehouse

FIRST, SECOND = dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 3)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """A mart refreshed twice, with what its names showed in a new session after each refresh."""
    folder = tmp_path_factory.mktemp("mart")
    before = golden.write_extracts(spark, str(folder / "first"))
    sale = golden._sale(5, 1, 10, "1/9/2016", 1, 8.0, 8.0, 0.1)
    after = golden.write_extracts(spark, str(folder / "second"), daily_sales=[*golden.DAILY_SALES, sale])
    warehouse, seen = Warehouse(spark, str(folder / "warehouse")), []
    for extracts, run_time in ((before, FIRST), (after, SECOND)):
        Mart(spark, extracts, warehouse, database="names_test").refresh(run_time)
        seen.append(catalog.columns(spark.newSession(), "names_test").collect())
    return warehouse, seen


def test_names_follow_refreshes_in_new_sessions(refreshed):
    for rows, sales in zip(refreshed[1], (4, 5)):
        assert len(rows) == 159 and len({r.table_name for r in rows}) == 27
        assert {r.row_count for r in rows if r.table_name in ("sales", "stg_sales", "int_sales")} == {sales}
        items = [(r.position, r.column_name) for r in rows if r.table_name == "int_purchase_items"]
        assert sorted(items)[2:4] == [(3, "product_id"), (4, "store_id")]
        assert {r.data_type for r in rows if r.column_name == "valid_from"} == {"TIMESTAMP_NTZ"}


def test_stored_mart_opens_from_its_log(spark, refreshed):
    catalog.open_mart(spark, refreshed[0].root, "opened_test")
    found = spark.newSession().sql("SELECT s.sales_id FROM opened_test.sales s JOIN opened_test.dim_store d ON d.store_id = s.store_id")
    assert found.count() == 4


def test_replaced_copies_go_and_everything_else_stays(spark, refreshed):
    warehouse = refreshed[0]
    tables = [n for n in catalog.NAMES if not n.startswith("stg_") and n not in {i for _, i in catalog.STAGING.values()}]
    shown = lambda: {n: sorted(spark.newSession().table(f"names_test.{n}").collect(), key=repr) for n in tables}
    before = shown()
    assert {n: warehouse.copies(n) for n in ("sales", "dim_store", "fct_inventory_balance_daily")} == {
        "sales": 2, "dim_store": 2, "fct_inventory_balance_daily": 2}
    # a file of someone else, in a folder that is about to go
    old = warehouse.replaced_copies()
    foreign = [f"{folder}/notes.txt" for folder in old]
    for file in foreign:
        warehouse.fs.write_text(file, "keep")
    # another process removes nothing: it wrote none of the copies
    assert Warehouse(spark, warehouse.root).remove_replaced() == []
    assert warehouse.remove_replaced()
    assert {n: warehouse.copies(n) for n in tables} == dict.fromkeys(tables, 1)
    assert warehouse.replaced_copies() == [] and warehouse.remove_replaced() == []
    assert all(warehouse.fs.read_text(file) == "keep" for file in foreign)
    assert shown() == before
