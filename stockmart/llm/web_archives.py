"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

Both formats are a row of records, each a header that declares the length of
the block that follows. Spark deals the files out and parses each in one task,
so files should stay well below a task's memory (archives are commonly cut at
100 MB to 1 GB; the writer here makes smaller ones). Files may be gzipped.

The converter keeps one full record of each payload and writes repeats of at
least ``SMALLEST_REVISIT`` bytes as revisits that refer to it. Record ids are
derived from the record's place in its archive, so that a conversion run again
after a failure gives the same records.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.text import lookup

SMALLEST_REVISIT = 100
BATCH_BYTES = 4 << 20
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Fields of an ARC record's header line by the version that the file's first record states.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
ARC_SCHEMA = "archive string, offset long, url string, ip string, date string, content_type string, head binary, payload binary"
WARC_SCHEMA = "headers map<string,string>, head binary, payload binary"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its blank line, and the payload; no head where the block has none."""
    if block.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", block)):
        return block[: end.end()], block[end.end() :]
    return b"", block


def parse_arc(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file. A file description may come again where files were joined."""
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r")
        if not line.strip():
            at = end + 1 if end >= 0 else len(data)
            continue
        if line.startswith(b"filedesc:"):
            version = data[end + 1 : end + 2].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"{name}: ARC version {version!r} at byte {at} is not supported")
            length, fields = int(line.rsplit(b" ", 1)[1]), ARC_FIELDS[version]
            found = dict(zip(ARC_FIELDS["1"], line.decode().rsplit(" ", 4)))
        else:
            values = line.decode(errors="replace").rsplit(" ", len(fields) - 1)
            if len(values) != len(fields) or not values[-1].isdigit():
                raise ValueError(f"{name}: no ARC record header at byte {at}")
            found = dict(zip(fields, values))
            length = int(found["length"])
        if end + 1 + length > len(data):
            raise ValueError(f"{name}: the record at byte {at} is cut short")
        block = data[end + 1 : end + 1 + length]
        yield (name, at, *(found[k] for k in ("url", "ip", "date", "content_type")), *split_http(block))
        at = end + 1 + length


def parse_warc(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file, with lower-case header names."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"{name}: no WARC record header at byte {at}")
        lines = data[at:end].decode(errors="replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, v in (x.split(":", 1) for x in lines)}
        start, length = end + 4, int(headers["content-length"])
        if start + length > len(data):
            raise ValueError(f"{name}: the record at byte {at} is cut short")
        yield (list(headers.items()), *split_http(data[start : start + length]))
        at = start + length + 4


def _records(spark: SparkSession, path: str, schema: str, parse: Callable[[str, bytes], Iterator[tuple]]) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    types = spark.createDataFrame([], schema).schema
    arrow = pa.schema([(f.name, {
        "long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
    }.get(f.dataType.typeName(), pa.map_(pa.string(), pa.string()))) for f in types])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                data = content.as_py()
                data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
                rows, held = [], 0
                for row in parse(name.as_py(), data):
                    rows.append(row)
                    held += len(row[-1])
                    if held >= BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    return files.mapInArrow(read, types)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the ARC files in a folder, file descriptions included."""
    return _records(spark, path, ARC_SCHEMA, parse_arc)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files in a folder."""
    return _records(spark, path, WARC_SCHEMA, parse_warc)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, path: str, order: Column | None = None) -> None:
    """Write ARC records (see ``read_arc``) as gzipped WARC files.

    Of several equal payloads, the one that comes first by ``order`` (by
    default its archive's name and its place there) is the full record. A date that
    isn't 14 digits long is written as the start of 1970, and an empty address as ``unknown:``.
    """
    place = F.md5(F.concat_ws(" ", "archive", F.col("offset").cast("string")))
    uuid = F.regexp_replace(place, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-5$3-8$4-$5>")
    known = records.withColumns({
        "id": uuid, "digest": F.sha2("payload", 256), "info": F.col("url").startswith("filedesc:"),
        "rank": F.struct(order if order is not None else F.struct("archive", "offset"), uuid.alias("id")),
    })
    can_repeat = ~F.col("info") & (F.octet_length("payload") >= SMALLEST_REVISIT)
    firsts = known.where(can_repeat).groupBy("digest").agg(
        F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", F.col("first.id").alias("first"))
    found = lookup(known, firsts, ["digest"])
    revisit = can_repeat & (F.col("first") != F.col("id"))
    http = F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    digits = F.when(F.col("date").rlike("^[0-9]{14}$"), F.col("date")).otherwise(F.lit("19700101000000"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(F.col("info"), "warcinfo").when(revisit, "revisit").when(http, "response").otherwise("resource")),
        _line("WARC-Record-ID", F.col("id")),
        _line("WARC-Date", F.regexp_replace(digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")),
        _line("WARC-Target-URI", F.when(~F.col("info"), F.when(F.trim("url") == "", "unknown:").otherwise(F.col("url")))),
        _line("WARC-IP-Address", F.when(~F.col("info"), F.col("ip"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Profile", F.when(revisit, IDENTICAL_PAYLOAD)),
        _line("WARC-Refers-To", F.when(revisit, F.col("first"))),
        _line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    found.select(F.concat(header.cast("binary"), block).cast("string")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def captures(warc: DataFrame, name: str) -> DataFrame:
    """For each response and revisit: its number, payload size and digest, and what it refers to.

    The number is read from the HTTP header ``name``. A revisit holds no
    payload; its size is what its HTTP head declares.
    """
    head = F.decode("head", "UTF-8")
    value = lambda field: F.regexp_extract(head, rf"(?im)^{re.escape(field)}: *(\d+)", 1).try_cast("long")
    own = warc.where(F.col("headers")["warc-type"].isin("response", "revisit")).select(
        F.col("headers")["warc-record-id"].alias("id"), F.col("headers")["warc-refers-to"].alias("first"),
        F.col("headers")["warc-type"].alias("record_type"), value(name).alias("number"),
        F.when(F.col("headers")["warc-type"] == "revisit", value("Content-Length")).otherwise(
            F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("headers")["warc-type"] == "revisit", F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"))
    wanted = own.where("first is not null").select("first").distinct()
    targets = own.select(F.col("id").alias("first"), F.col("number").alias("refers_to")).join(wanted, "first")
    return lookup(own, targets, ["first"]).select(
        "number", "payload_bytes", "payload_digest", "record_type", "refers_to")
