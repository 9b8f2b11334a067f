"""Column functions on odd values."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from stockmart.functions.cleaning import plain_number_to_int
from stockmart.functions import cleaning as c


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("750", 750), ("162.5", 162), ("163.5", 164), ("-2.5", -2), ("+7", 7), ("0010", 10),
    ("1,000", None), ("Unknown", None), ("x", None), ("", None), (" 750", None), ("1e3", None),
    ("99999999999", None), (None, None),
])
def test_plain_number_to_int(spark, text, expected):
    assert one(spark, c.plain_number_to_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1/2/2016", dt.date(2016, 1, 2)), ("01/02/2016", dt.date(2016, 1, 2)),
    ("1/02/2016", dt.date(2016, 1, 2)), ("2/29/2016", dt.date(2016, 2, 29)),
    ("2/30/2016", None), ("13/1/2016", None), ("2016-03-04", None), ("", None), (None, None),
    ("1/2/16", None), (" 1/2/2016", None),
])
def test_mdy_date_lenient(spark, text, expected):
    assert one(spark, c.mdy_date_lenient, text) == expected


def test_iso_date_strict_fails_on_bad_text(spark):
    assert one(spark, lambda v: c.iso_date_strict(v, "d"), "2016-02-29") == dt.date(2016, 2, 29)
    assert one(spark, lambda v: c.iso_date_strict(v, "d"), None) is None
    for bad in ("2016-02-30", "2016-1-5", "09/01/2016", ""):
        with pytest.raises(Exception, match="unparsable d"):
            one(spark, lambda v: c.iso_date_strict(v, "d"), bad)


@pytest.mark.parametrize("text,expected", [
    (" ALTON ", "ALTON"), ("\tALTON ", "ALTON"), ("SANKT  ÖRNBERG", "SANKT  ÖRNBERG"),
    ("   ", ""), (None, None),
])
def test_trim_unicode(spark, text, expected):
    assert one(spark, c.trim_unicode, text) == expected


def test_null_tokens(spark):
    for token in c.NULL_TOKENS:
        assert one(spark, c.null_token_to_null, token) is None
    for kept in ("na", " NA", "n/a", "Gin"):
        assert one(spark, c.null_token_to_null, kept) == kept
    assert one(spark, lambda v: c.null_token_to_null(v, c.PRODUCT_NULL_TOKENS), "n/a") is None


def test_size_band_and_keys(spark):
    bands = [one(spark, c.size_band, v, "v int") for v in (499, 500, 1000, 1001, None)]
    assert bands == ["Small", "Medium", "Medium", "Large", "Large"]
    assert one(spark, c.date_key, dt.date(2016, 1, 3), "v date") == 20160103
    key = one(spark, lambda v: c.md5_key("|", v, F.lit("2017-01-01 00:00:00")), 10, "v int")
    assert key == hashlib.md5(b"10|2017-01-01 00:00:00").hexdigest()


def test_utc_day_and_hour_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2016-01-02 02:30:00 UTC' AS v")
        row = df.select(c.utc_date("v").alias("d"),
                        F.date_format(c.utc_hour("v"), "yyyy-MM-dd HH:mm").alias("h")).first()
        assert row.d == dt.date(2016, 1, 2)
        assert row.h == "2016-01-01 18:00"  # the same instant shown in the session zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers_end_with_the_text_and_are_rounded_once(spark):
    texts = ["750\n", "162.50000000001", "162.5", "163.5", "2147483648", "750"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = df.orderBy("i").select(plain_number_to_int("t")).collect()
    assert [r[0] for r in found] == [None, 163, 162, 164, None, 750]
