"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it left and returns a new
DataFrame; ``run`` writes every stage's result to the shared checkpoint folder
and reads it back, so a lost executor never costs more than the running stage.
Documents need the columns doc_id, text and lang; others pass through, and
``n_chars`` follows the text where it changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.bpe import encode_and_decode, read_tokenizer
from stockmart.llm.decontamination import remove_contaminated
from stockmart.llm.jaccard_join import keep_one_of_each
from stockmart.llm.line_dedup import remove_repeated_passages
from stockmart.llm.quality_rules import rate
from stockmart.llm.text import words
from stockmart.session import fresh_workdir


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject: very short, repetitive or unlike prose."""
    return rate(docs, verdict="_verdict").where("_verdict.kept").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of several lines that an earlier document has, and documents that lose all their words so."""
    found = remove_repeated_passages(docs, removed="_removed_lines").where(
        (F.col("_removed_lines") == 0) | (F.size(words("text")) > 0))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree by 0.8 or more."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark table, also with other names or numbers."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids, and whether they decode to the same text."""
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = encode_and_decode(docs, definition, decoded="_decoded")
    return found.withColumn("round_trip", F.col("_decoded") == F.coalesce("text", F.lit(""))).drop("_decoded")


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_workdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
