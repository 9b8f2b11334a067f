"""CSV exports: records over several lines, and the base tables loaded from a delivery."""

import csv
import datetime as dt

import pytest
from pyspark.sql import types as T

from conftest import data
from stockmart.plans.loads import BASE_TABLES
from stockmart.plans.mart import Mart
from stockmart.session import fresh_workdir
from stockmart.sources.csv_extract import DELIVERY, CsvExtracts, csv_rows, read_csv_extract, write_csv_extract
from stockmart.sources.extracts import Extracts

COLUMNS = {"Id": ("id", T.LongType()), "Note": ("note", T.StringType())}
# Made-up fields: line breaks of every kind, quotes, blanks and missing values.
NOTES = ["plain", "two\nlines", 'a "quoted" word', "\r\n", '"\n"\n"', " padded ", "a,b", "x\r", "", "NULL", "é\n\n\nend", 'ends in quote"', "null"]


def write_file(path, rows, end="\r\n", header=(" Note", "Other", "Id ")):
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [900, 1 << 27])
def test_records_over_several_lines_in_file_order(spark, tmp_path, end, split_bytes):
    rows = [(NOTES[i % len(NOTES)], "x\ny" if i % 5 == 0 else "", i) for i in range(200)]
    write_file(tmp_path / "a.csv", rows[:120], end)
    write_file(tmp_path / "b.csv", rows[120:], end)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, split_bytes)
    try:
        got = read_csv_extract(spark, str(tmp_path), COLUMNS).orderBy("line_no").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    missing = ("", "NULL", "null")
    assert [tuple(r) for r in got] == [(i + 1, i, None if n in missing else n) for i, (n, _, _) in enumerate(rows)]


def test_lines_are_counted_once(spark, tmp_path):
    write_file(tmp_path / "a.csv", [(note, "", i) for i, note in enumerate(NOTES)])
    rows = csv_rows(spark, str(tmp_path / "a.csv"), COLUMNS)
    assert rows.count() == len(NOTES)
    # Reading the rows takes stored places of the splits and does not count lines again.
    assert "count(" not in rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("text,message", [
    ("Id,Note\n1,\"never closed\n2,x\n", "does not end"),
    ("Id,Text\n1,x\n", "missing columns"),
    ("", "no header"),
    ("Id,Note\n1\n", "(?i)malformed"),
    ("Id,Note\nten,x\n", "(?i)cast"),
])
def test_broken_files_end_the_load(spark, tmp_path, text, message):
    (tmp_path / "f.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        csv_rows(spark, str(tmp_path / "f.csv"), COLUMNS).collect()


def test_missing_file_ends_the_load(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        CsvExtracts(spark, str(tmp_path), dt.date(2017, 1, 3)).invoices


def test_delivery_gives_the_tables_of_the_extracts(spark, workdir):
    root = data("sf0.001")
    x = Extracts(spark, root)
    day = x.price_list.selectExpr("max(extract_date)").first()[0]
    for name, (file, columns) in DELIVERY.items():
        rows = x.table(name)
        rows = rows.where(rows.extract_date == day) if name == "price_list" else rows
        rows = rows.orderBy("line_no") if "line_no" in rows.columns else rows
        write_csv_extract(rows, f"{workdir}/{file}", {c: h for h, (c, _) in reversed(columns.items())})
    loaded = Mart(spark, CsvExtracts(spark, workdir, day), fresh_workdir(spark, "from-csv"))
    expected = Mart(spark, root, fresh_workdir(spark, "from-extracts"))
    loaded.ingest()
    expected.ingest()
    blank = lambda row: tuple(None if v in ("", "n/a", "nan", "#N/A") else v for v in row)
    for name in BASE_TABLES:
        assert sorted(map(blank, loaded.base(name).collect()), key=repr) == sorted(map(blank, expected.base(name).collect()), key=repr), name
