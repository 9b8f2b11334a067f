"""Token counts of texts, without keeping the tokens.

Texts reach the tokenizer in batches of about equal bytes, so that one batch of
long texts needs no more memory than one of short texts. A long text is counted
in pieces, cut where white space follows another character: byte-level
tokenizers always end a word there, so the pieces' counts add up exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.bpe import read_tokenizer

PIECE_CHARS = 32_768
BATCH_BYTES = 1_000_000
CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])[ \n]")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of at least ``size`` characters (the last may be shorter), cut at safe places."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(texts: list[str | None], size: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``size`` bytes: the row of each piece, and the pieces."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for part in pieces(text or ""):
            rows.append(row)
            parts.append(part)
            held += len(part) if part.isascii() else len(part.encode())
            if held >= size:
                yield rows, parts
                rows, parts, held = [], [], 0
    if parts:
        yield rows, parts


def token_count_column(spark: SparkSession, definition: str, text: Column) -> Column:
    """The number of tokens of each text; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for rows, parts in balanced(batch.to_pylist()):
                encoded = tokenizer.encode_batch_fast(parts, add_special_tokens=False)
                np.add.at(counts, rows, [len(e) for e in encoded])
            yield pa.array(counts)

    return count(text)


def count_tokens(
    docs: DataFrame, definition: str, text: str = "text", n_tokens: str = "n_tokens"
) -> DataFrame:
    """Add the token count of each text, as the given byte-level tokenizer has it.

    Every row stays, with its other columns; a column already named like the new
    one is replaced. A null text counts as empty.
    """
    return docs.withColumn(n_tokens, token_count_column(docs.sparkSession, definition, F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, definition).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
