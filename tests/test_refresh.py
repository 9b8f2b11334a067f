"""The daily refresh publishes the same tables the stand-alone jobs build."""

import datetime as dt

from conftest import data
from stockmart.plans import jobs
from stockmart.plans.mart import Mart


def test_refresh_counts_equal_the_jobs(spark, workdir):
    root = data("sf0.001")
    counts = {r.table_name: r.row_count
              for r in Mart(spark, root, workdir).refresh(dt.datetime(2024, 1, 1)).collect()}
    same_job = {
        "stg_products": "stg_products", "int_products": "stg_products",
        "stg_vendors": "stg_vendors", "int_vendors": "stg_vendors",
        "stg_stores": "stg_stores", "int_stores": "stg_stores",
        "stg_purchases": "stg_purchases", "int_purchases": "stg_purchases",
        "stg_purchase_items": "stg_purchase_items", "int_purchase_items": "stg_purchase_items",
        "stg_sales": "stg_sales", "int_sales": "stg_sales",
        "products_snapshot": "products_snapshot", "stores_snapshot": "stores_snapshot",
        "dim_product": "dim_product", "dim_store": "dim_store", "dim_vendors": "dim_vendors",
        "int_inventories": "fct_inventory_balance_daily",
        "fct_inventory_balance_daily": "fct_inventory_balance_daily",
        "fct_vendor_performance": "fct_vendor_performance",
        "quality_report": "quality_report",
    }
    for table, job in same_job.items():
        assert counts[table] == getattr(jobs, job)(spark, root).count(), table
    assert counts["dim_date"] == 5844
    assert set(counts) == set(same_job) | {"dim_date"}
