"""The golden extracts through every load, both facts, the history and the quality report."""

import datetime as dt

import pytest

import golden
from stockmart.plans import facts, history
from stockmart.plans.loads import BaseLoads
from stockmart.plans.mart import Mart
from stockmart.sources.extracts import Extracts
from stockmart.sources.storage import KeyViolation


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return golden.write_extracts(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.fixture(scope="module")
def loads(spark, root):
    return BaseLoads(Extracts(spark, root))


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_products_keep_first_listing_and_coerce_numbers(loads):
    got = rows(loads.products, "product_id")
    assert got == [
        (10, "Gin", "750mL", 750, 1),
        (20, "Mini", "162.5mL", 162, 1),
        (30, "Mystery", "Unknown", None, None),
        (40, "Half", "500mL", 500, 2),
        (50, "Litre", "1L", 1000, 2),
        (60, "Magnum", "1.5L", 1500, 2),
    ]


def test_vendors_keep_first_untrimmed_name(loads):
    assert rows(loads.vendors, "vendor_id") == [(7, "NORTH "), (8, "SOUTH")]


def test_stores_are_trimmed_after_dedup(loads):
    assert rows(loads.stores, "store_id") == [(1, "ALTON"), (2, None)]


def test_store_with_two_spellings_fails(spark, tmp_path):
    stock = golden.STOCK + [("1_ALTON_20", 1, "ALTON", 20, "Mini", "50mL", 1, 2.0, "2016-12-31")]
    root = golden.write_extracts(spark, str(tmp_path), closing_stock=stock)
    with pytest.raises(Exception, match="two cities"):
        BaseLoads(Extracts(spark, root)).stores.collect()


def test_purchases_are_distinct_known_vendors_numbered_by_po(loads):
    got = rows(loads.purchases, "purchase_id")
    assert [(r[0], r[2]) for r in got] == [(1, 100), (2, 200)]


def test_purchase_items_keep_known_lines_in_file_order(loads):
    got = rows(loads.purchase_items, "purchase_item_id")
    assert [(r[0], r[4]) for r in got] == [(1, 10), (2, 2), (3, 4), (4, 6)]


def test_sales_keep_every_line_with_lenient_dates(loads):
    got = rows(loads.sales, "sales_id")
    assert [(r[0], r[3]) for r in got] == [
        (1, dt.date(2016, 1, 2)),
        (2, dt.date(2016, 1, 3)),
        (3, None),
        (4, dt.date(2016, 1, 5)),
    ]


def test_inventory_balance_daily(loads):
    got = rows(facts.inventory_balance_daily(loads.receipts, loads.sale_rows),
               "product_id", "store_id", "date_id", "qty_in")
    assert got == [
        (10, 1, None, 0, 1, 9),
        (10, 1, None, 6, 0, 9),
        (10, 1, 20160102, 0, 3, -3),
        (10, 1, 20160103, 12, 5, 4),
        (10, 2, 20160109, 4, 0, 4),
        (99, 3, 20160105, 0, 2, -2),
    ]


def test_vendor_performance(loads):
    got = rows(facts.vendor_performance(loads.receipts), "vendor_id")
    assert got == [(7, 10, dt.date(2016, 1, 1), 20160101, 22, 109.0, 4.0, 2)]


def test_quality_report_fails_seven_assertions(spark, root, workdir):
    mart = Mart(spark, root, workdir)
    mart.ingest(fresh=True)
    mart.snapshot()
    mart.build_models()
    report = mart.quality()
    assert report.count() == 61
    failed = {(r.model, r.column_name, r.check, r.failures)
              for r in report.where("NOT passed").collect()}
    assert failed == {
        ("stg_sales", "product_id", "relationships", 1),
        ("stg_sales", "store_id", "relationships", 1),
        ("int_inventories", "product_id", "relationships", 1),
        ("int_inventories", "store_id", "relationships", 1),
        ("fct_inventory_balance_daily", "product_id", "relationships", 1),
        ("fct_inventory_balance_daily", "store_id", "relationships", 1),
        ("fct_inventory_balance_daily", "date_id", "not_null", 2),
    }


def test_second_ingest_without_fresh_fails_on_products(spark, root, workdir):
    mart = Mart(spark, root, workdir)
    mart.ingest()
    with pytest.raises(KeyViolation, match="products"):
        mart.ingest()
    assert mart.base("products").count() == 6


def test_fresh_reload_is_repeatable_and_keeps_history(spark, root, workdir):
    mart = Mart(spark, root, workdir)
    mart.ingest()
    mart.snapshot()
    versions = mart.warehouse.history("products_snapshot", history.PRODUCTS_HISTORY_SCHEMA).collect()
    first = {n: rows(mart.base(n), mart.base(n).columns[0]) for n in ("purchase_items", "sales")}
    mart.ingest(fresh=True)
    again = {n: rows(mart.base(n), mart.base(n).columns[0]) for n in ("purchase_items", "sales")}
    assert first == again
    after = mart.warehouse.history("products_snapshot", history.PRODUCTS_HISTORY_SCHEMA).collect()
    assert sorted(versions) == sorted(after)


def test_refresh_rejects_a_run_time_not_after_the_last(spark, root, workdir):
    mart = Mart(spark, root, workdir)
    counts = {r.table_name: r.row_count for r in mart.refresh(dt.datetime(2024, 1, 1)).collect()}
    assert counts["fct_inventory_balance_daily"] == 6
    assert counts["quality_report"] == 61
    with pytest.raises(ValueError):
        mart.refresh(dt.datetime(2024, 1, 1))
    again = {r.table_name: r.row_count for r in mart.refresh(dt.datetime(2024, 1, 2)).collect()}
    assert again == counts


def test_failed_load_stops_the_run_and_keeps_earlier_tables(spark, tmp_path, workdir):
    # an invoice date that is not ISO text (made up) fails the purchases load
    invoices = golden.INVOICES + [(7, "NORTH", "09/01/2016", 300, "2016-01-01", "2016-02-10",
                                   1, 1.0, 1.0, None)]
    root = golden.write_extracts(spark, str(tmp_path), invoices=invoices)
    mart = Mart(spark, root, workdir)
    with pytest.raises(Exception, match="unparsable invoice_date"):
        mart.ingest()
    counts = {n: mart.base(n).count() for n in
              ("products", "vendors", "stores", "purchases", "purchase_items", "sales")}
    assert counts == {"products": 6, "vendors": 2, "stores": 2, "purchases": 0,
                      "purchase_items": 0, "sales": 0}


def test_null_product_key_fails_before_anything_is_written(spark, tmp_path, workdir):
    price_list = golden.PRICE_LIST + [(8, golden.EXTRACT_DAY, None, "No brand", 1.0, "1L", "1000",
                                       "1", 1.0, 8, "SOUTH")]
    root = golden.write_extracts(spark, str(tmp_path), price_list=price_list)
    mart = Mart(spark, root, workdir)
    with pytest.raises(Exception, match="NULL key"):
        mart.ingest()
    assert all(mart.base(n).count() == 0 for n in ("products", "vendors", "stores", "sales"))


def test_refresh_after_a_stop_matches_an_uninterrupted_run(spark, root, workdir):
    run_time = dt.datetime(2024, 3, 1)
    clean = Mart(spark, root, f"{workdir}/clean")
    expected = {r.table_name: r.row_count for r in clean.refresh(run_time).collect()}

    stopped = Mart(spark, root, f"{workdir}/stopped")
    # a run that stopped after two loads and the product history
    stopped.warehouse.new_generation()
    stopped.load("products")
    stopped.load("vendors")
    history.snapshot_products(stopped.warehouse, stopped.extracts)
    resumed = Mart(spark, root, f"{workdir}/stopped")
    got = {r.table_name: r.row_count for r in resumed.refresh(run_time).collect()}
    assert got == expected
    for name, schema in Mart.HISTORY_SCHEMAS.items():
        a = sorted(map(tuple, clean.warehouse.history(name, schema).collect()), key=repr)
        b = sorted(map(tuple, resumed.warehouse.history(name, schema).collect()), key=repr)
        assert a == b
    for table in ("products", "sales"):
        assert resumed.base(table).count() == clean.base(table).count()
