"""Filter interaction audit: what each of five filters removes, in every order of applying them.

Each document gets a mask of the filters it fails, each judged on the document
as it came. Documents are counted by part and mask, which leaves at most 32
cells for a part however large the table is. A recursive query then extends
prefixes of filters by every unused one; each level gives the figures of its
step (``filter_order.sql``).

The filters: A, under 100 words; B, fewer than 80 distinct words in 100; C,
more than 10 capitals A-Z in 100 characters; D, any of ``#$%&*|``; E, the same
text as a document with a smaller id.

Defined cases: a null text is an empty one, which fails A and, if repeated, E.
A null part is the empty string. Rows that repeat an id and text don't fail E
by each other; a null id is neither smaller nor larger than any other. A
document with several label rows counts once for each label that any has.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockmart.llm.text import lookup
from stockmart.session import checkpoint_dir

SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUATION = bytes(range(0x80, 0xC0))
REPEATED = 16


def failed(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits 1, 2, 4 and 8."""
    words = text.split()
    few = len(words) < 100
    repetitive = 100 * len(set(words)) < 80 * len(words)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    symbols = len(text.translate(None, SYMBOLS)) < len(text)
    return few + 2 * repetitive + 4 * (100 * capitals > 10 * characters) + 8 * symbols


@F.arrow_udf(T.StructType().add("mask", T.IntegerType()).add("digest", T.BinaryType()))
def judged(texts: pa.Array) -> pa.Array:
    masks, digests = [], []
    for text in texts:
        text = text.as_py() or b""
        masks.append(failed(text))
        digests.append(hashlib.sha256(text).digest())
    return pa.StructArray.from_arrays([pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], ["mask", "digest"])


def failure_cells(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Documents by part and mask of failed filters: part, mask, documents, good, toxic."""
    checkpoint_dir(docs.sparkSession)
    marks = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        judged(F.col(text).cast("binary")).alias("found"),
    ).select("id", "part", "found.*").checkpoint()
    firsts = marks.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    mask = F.col("mask") + F.when(F.col("id") > F.col("first"), REPEATED).otherwise(0)
    return lookup(marks, firsts, ["digest"]).join(known, "id", "left").groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def interactions(cells: DataFrame) -> DataFrame:
    """For each part, order of the five filters and step: what the step's filter keeps and removes."""
    checkpoint_dir(cells.sparkSession)
    query = Path(__file__).with_name("filter_order.sql").read_text()
    cells.checkpoint().createOrReplaceTempView("failure_cells")
    return cells.sparkSession.sql(query)


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the five filters over the documents table, by language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return interactions(failure_cells(docs, labels))
