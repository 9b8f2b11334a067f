"""Profiles and failure listings against brute-force pandas versions."""

import re

import pandas as pd

from conftest import data
from stockmart.plans import jobs, quality
from stockmart.sources.extracts import EXTRACT_NAMES, Extracts


def test_raw_null_profile_matches_pandas(spark):
    got = {(r.table_name, r.column_name): r for r in jobs.raw_null_profile(spark, data("sf0.01")).collect()}
    x = Extracts(spark, data("sf0.01"))
    for name in EXTRACT_NAMES:
        pdf = pd.read_parquet(f"{data('sf0.01')}/{name}.parquet")
        for col in pdf.columns:
            row = got[(name, col)]
            assert row.row_count == len(pdf)
            assert row.null_count == int(pdf[col].isna().sum()), (name, col)
            if pdf[col].dtype == object:
                blank = sum(1 for v in pdf[col] if isinstance(v, str) and re.fullmatch(r"\s*", v))
            else:
                blank = 0
            assert row.blank_count == blank, (name, col)
    assert len(got) == sum(len(x.table(n).columns) for n in EXTRACT_NAMES)


def test_unique_failure_values_list_every_repeat(spark):
    # made-up models: repeats, a NULL that must not count, and a clean model
    frames = {
        name: spark.createDataFrame([(1,), (2,)], f"{col} int")
        for name, col, check, _, _ in quality.ASSERTIONS if check == "unique"
    }
    frames["stg_sales"] = spark.createDataFrame([(5,), (5,), (5,), (6,), (None,), (None,)], "sales_id int")
    frames["dim_store"] = spark.createDataFrame([("a",), ("a",), ("b",)], "store_key string")
    got = {tuple(r) for r in quality.unique_failure_values(frames.__getitem__).collect()}
    assert got == {("stg_sales", "sales_id", "5", 3), ("dim_store", "store_key", "a", 2)}


def test_quality_report_counts_planted_violations(spark):
    # made-up models: every column the assertions read, two clean rows each,
    # then repeats and NULLs planted in stg_sales
    cols: dict[str, set] = {}
    for name, col, _, parent, parent_col in quality.ASSERTIONS:
        cols.setdefault(name, set()).add(col)
        if parent:
            cols.setdefault(parent, set()).add(parent_col)
    frames = {}
    for name, names in cols.items():
        names = sorted(names)
        kinds = ", ".join(f"{c} string" if c == "size_category" or c.endswith("_key") and name != "dim_vendors"
                          else f"{c} int" for c in names)
        values = [tuple("Small" if c == "size_category" else (str(v) if c.endswith("_key") and name != "dim_vendors" else v)
                        for c in names) for v in (1, 2)]
        frames[name] = spark.createDataFrame(values, kinds)
    frames["stg_sales"] = spark.createDataFrame(
        [(5, 1, 1), (5, 1, None), (None, 2, 1), (7, 2, 2), (7, 2, 2), (8, 1, 1)],
        "sales_id int, product_id int, store_id int")
    got = {(r.model, r.column_name, r.check): r.failures
           for r in quality.quality_report(frames.__getitem__).collect()}
    assert len(got) == 61
    assert got[("stg_sales", "sales_id", "unique")] == 2
    assert got[("stg_sales", "sales_id", "not_null")] == 1
    assert got[("stg_sales", "store_id", "not_null")] == 1
    assert got[("stg_sales", "product_id", "not_null")] == 0
    assert sum(v for k, v in got.items() if k[0] != "stg_sales") == 0
