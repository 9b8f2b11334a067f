"""Approximate results against exact brute-force counts on the same data."""

import pytest
from pyspark.sql import functions as F

from conftest import data
from stockmart.plans import jobs
from stockmart.plans.estimates import distinct_profile
from stockmart.plans.loads import BaseLoads
from stockmart.sources.extracts import EXTRACT_NAMES, Extracts


@pytest.fixture(scope="module")
def loads(spark):
    return BaseLoads(Extracts(spark, data("sf0.01")))


def test_stores_estimate_within_stated_error(spark, loads):
    est = jobs.approx_stores_supplied(spark, data("sf0.01"))
    exact = loads.receipts.groupBy("vendor_id", "product_id", "po_date").agg(
        F.count_distinct("store_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = est.join(exact, ["vendor_id", "product_id", "po_date"], "full_outer").collect()
    assert all(r.lines == r.n for r in j)
    errors = [abs(r.stores_estimate - r.exact) / max(r.exact, 1) for r in j]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_profile_within_stated_error(spark):
    est = {(r.table_name, r.column_name): r for r in jobs.raw_distinct_profile(spark, data("sf0.01")).collect()}
    x = Extracts(spark, data("sf0.01"))
    errors = []
    for name in EXTRACT_NAMES:
        df = x.table(name)
        exact = df.agg(F.count(F.lit(1)), *[F.count_distinct(c) for c in df.columns]).first()
        for i, c in enumerate(df.columns):
            row = est[(name, c)]
            assert row.row_count == exact[0]
            errors.append(abs(row.distinct_estimate - exact[i + 1]) / max(exact[i + 1], 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_lead_time_percentiles_rank_within_one_percent(spark, loads):
    got = {r.vendor_id: r for r in jobs.lead_time_percentiles(spark, data("sf0.01")).collect()}
    leads = loads.receipts.select("vendor_id", F.datediff("receiving_date", "po_date").alias("d")) \
        .where("d IS NOT NULL").groupBy("vendor_id").agg(F.sort_array(F.collect_list("d")).alias("v")).collect()
    for r in leads:
        values, n = r.v, len(r.v)
        assert got[r.vendor_id].lines == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            value = getattr(got[r.vendor_id], col)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_find_every_product_above_one_percent(spark, loads):
    got = {r.product_id: r for r in jobs.sales_heavy_hitters(spark, data("sf0.01")).collect()}
    total = loads.sale_rows.agg(F.sum("quantity")).first()[0]
    per = loads.sale_rows.where("product_id IS NOT NULL").groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()
    for r in per:
        share = r.u / total
        if share > 0.01:
            assert r.product_id in got
            assert abs(got[r.product_id].units_estimate - r.u) <= 0.001 * total
        if share < 0.009:
            assert r.product_id not in got


def test_distinct_profile_counts_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert round(distinct_profile("x", df).first().distinct_estimate) == 3
