"""Physical plans: no Python in the hot path, and nothing row-level gathered into one task."""

import pytest

from conftest import data
from stockmart.plans import jobs

READ_ONLY_JOBS = [
    "activity_dates", "stg_products", "stg_vendors", "stg_stores", "stg_purchases",
    "stg_purchase_items", "stg_sales", "products_as_of", "orphan_sales", "duplicate_stock_counts",
    "vendor_name_conflicts", "store_city_changes", "price_list_duplicates", "invoice_repeats",
    "raw_null_profile", "raw_distinct_profile", "excise_tax_monthly", "stock_valuation",
    "balance_with_opening_stock", "stock_count_variance", "stock_position_as_of",
    "negative_balance_summary", "invoice_line_mismatch", "vendor_payment_days",
    "vendor_spend_monthly", "store_sales_daily", "top_products_per_store",
    "gross_margin_by_product", "price_list_changes", "sales_by_size_band", "late_arrivals",
    "approx_stores_supplied", "lead_time_percentiles", "sales_heavy_hitters", "demand_forecast",
    "reorder_suggestions", "sales_anomaly_flags", "inventory_turnover", "vendor_on_time_rate",
    "stockout_days", "dead_stock",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_is_jvm_only_and_gathers_only_aggregates(spark, name):
    df = getattr(jobs, name)(spark, data("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # one task may only receive rows that an aggregate already reduced
            assert "HashAggregate" in lines[i + 1] or "ObjectHashAggregate" in lines[i + 1], (
                name, line, lines[i + 1])
