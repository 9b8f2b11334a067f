"""Line dedup: multi-line passages that occur again anywhere in the corpus are kept once.

A passage of two lines or more repeats exactly where each of its pairs of
neighbouring lines does, so pairs are what is compared: a line with words, the
next one with words, and any blank lines between them. Pairs with equal hashes
are grouped by their text itself, which compares every byte. The first document
(and place in it) keeps both lines together; everywhere else they go, so a
passage of any length is found whole, whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.text import SPACES, keyed, lookup, once

NO_PAIRS = "array<struct<line:int,size:int>>"


def with_pairs(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_lines``, and ``_pairs``: first line, number of lines and hash of each pair of lines with words."""
    full = F.filter(F.sequence(F.lit(0), F.size("_lines") - 1),
                    lambda i: F.length(F.translate(F.get("_lines", i), SPACES, "")) > 0)
    pairs = F.transform(F.slice("_full", 1, F.greatest(F.size("_full") - 1, F.lit(0))), lambda line, n: F.struct(
        line.alias("line"), (F.get("_full", n + 1) - line + 1).alias("size")))
    return docs.withColumn("_lines", once(F.split(F.coalesce(F.col(text), F.lit("")), "\n"))).withColumn(
        "_full", once(full)).withColumn("_pairs", once(F.transform(pairs, lambda p: F.struct(
            p["line"].alias("line"), p["size"].alias("size"),
            F.xxhash64(F.slice("_lines", p["line"] + 1, p["size"])).alias("digest"))))).drop("_full")


def repeated_pairs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For rows with ``_id`` and ``_hash``: the pairs that an earlier place has, and those kept for later ones."""
    cut = with_pairs(docs.select("_id", "_hash", text), text)
    every = cut.select("_id", "_hash", F.explode("_pairs").alias("pair")).select("_id", "_hash", "pair.*")
    place = F.struct("_id", "_hash", "line")
    again = every.groupBy("digest").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    # Texts are only sent around for pairs whose hash repeats.
    wanted = lookup(every, again.select("digest"), ["digest"], "inner").groupBy("_id", "_hash").agg(
        F.collect_set(F.struct("line", "size", "digest")).alias("_wanted"))
    # They keep their key: with the columns that the documents have in the last join, one shuffle serves both.
    texts = keyed(docs.select(key, text, "_id", "_hash").join(wanted, ["_id", "_hash"]), key, text).withColumn(
        "_lines", once(F.split(text, "\n"))).select("_id", "_hash", F.explode(F.transform("_wanted", lambda p: F.struct(
            p["line"].alias("line"), p["size"].alias("size"), p["digest"].alias("digest"),
            F.array_join(F.slice("_lines", p["line"] + 1, p["size"]), "\n").alias("passage")))).alias("pair")).select(
        "_id", "_hash", "pair.*").withColumn("check", F.hash("passage"))
    # Once the bytes are compared, the two hashes stand for the text; where two texts share both, both stay.
    first = texts.groupBy("digest", "check", "passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).groupBy(
        "digest", "check").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("n")).where(
        "n = 1 and first != last").select("digest", "check", "first")
    found = lookup(texts.drop("passage"), first, ["digest", "check"], "inner")
    pair, is_first = F.struct("line", "size"), place == F.col("first")
    return found.groupBy("_id", "_hash").agg(
        F.collect_set(F.when(~is_first, pair)).alias("_later"), F.collect_set(F.when(is_first, pair)).alias("_first"))


def _lines_of(pairs: str) -> Column:
    return F.flatten(F.transform(F.coalesce(F.col(pairs), F.array().cast(NO_PAIRS)),
                                 lambda p: F.sequence(p["line"], p["line"] + p["size"] - 1)))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             removed: str = "n_removed_lines") -> DataFrame:
    """The documents without passages of several lines that an earlier document has.

    Earlier is by the key as text, then by place in the document. Every row
    stays, with its other columns, and gets the number of lines removed; a text
    may end up empty. Null texts stay null. Rows that agree in key and text
    count as one document and keep the same lines. Where passages overlap, a
    line stays if it belongs to the first place of two neighbouring lines that
    occur again.
    """
    named = keyed(docs, key, text)
    found = named.join(repeated_pairs(named, key, text), ["_id", "_hash"], "left").withColumn(
        "_gone", once(F.array_except(_lines_of("_later"), _lines_of("_first"))))
    lines = F.when(F.size("_gone") > 0, F.split(text, "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    return found.withColumn("_lines", once(lines)).withColumns({
        removed: F.size("_gone"),
        text: F.when(F.col("_lines").isNull(), F.col(text)).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")),
    }).drop("_id", "_hash", "_later", "_first", "_gone", "_lines")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its remaining text and the number of lines removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_removed_lines", "text")
