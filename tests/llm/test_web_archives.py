"""ARC files made up for the test, converted to WARC and read back."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stockmart.llm.web_archives import captures, parse_arc, read_arc, read_warc, write_warc

V1 = b"URL IP-address Archive-date Content-type Archive-length\n"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    about = b"%d 0 Test\n" % version + (V1 if version == 1 else V2)
    out = b"filedesc://t.arc 0.0.0.0 20160101000000 text/plain %d\n" % len(about) + about + b"\n"
    for url, payload, number in records:
        block = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\nContent-Length: %d\r\n\r\n" % (number, len(payload)) + payload
        more = b" 200 - - 0 t.arc" if version == 2 else b""
        out += url + b" 192.0.2.1 20160203040506 text/html" + more + b" %d\n" % len(block) + block + b"\n"
    return out


def test_convert_and_read_back(spark, tmp_path):
    same, tricky = b"same page " * 20, b"WARC/1.1\r\n\r\n\xff\xfe\x00binary\r\n\r\n" * 9
    first = [(b"http://a.example/x", same, 7), (b"http://a.example/with space", b"", 2), (b"http://b.example/", tricky, 3)]
    second = [(b"http://c.example/", same, 4), (b"http://c.example/", b"small", 5), (b"http://d.example/", b"small", 6)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, first) + arc(2, second))
    (tmp_path / "arc/two.arc").write_bytes(arc(2, [(b"http://e.example/", same, 9)]))
    records = read_arc(spark, f"{tmp_path}/arc")
    assert records.count() == 10
    write_warc(records, f"{tmp_path}/warc", order=F.substring("head", 24, 1).cast("string"))
    warc = read_warc(spark, f"{tmp_path}/warc").collect()
    assert sorted(r.headers["warc-type"] for r in warc) == ["response"] * 5 + ["revisit"] * 2 + ["warcinfo"] * 3
    assert {r.headers["warc-date"] for r in warc if r.payload} >= {"2016-02-03T04:05:06Z"}
    found = {r.number: r for r in captures(read_warc(spark, f"{tmp_path}/warc"), "X-Id").collect()}
    for _, payload, number in [*first, *second, (b"", same, 9)]:
        r = found[number]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 4) if number in (7, 9) else ("response", None))


def test_damaged_archives_are_errors():
    whole = arc(1, [(b"http://a.example/", b"x" * 50, 1)])
    for broken in (whole[:-20], whole.replace(b"1 0 Test", b"9 0 Test"), b"no header here\n"):
        with pytest.raises(ValueError):
            list(parse_arc("t.arc", broken))


def test_empty_address(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc(1, [(b"", b"page", 1)]) + arc(2, [(b"", b"other", 2)]))
    write_warc(read_arc(spark, f"{tmp_path}/arc"), f"{tmp_path}/warc")
    warc = read_warc(spark, f"{tmp_path}/warc").collect()
    assert sorted(r.headers["warc-target-uri"] for r in warc if r.headers["warc-type"] == "response") == ["unknown:"] * 2
