"""Byte-level BPE: texts to token ids, and token ids back to texts.

The merge loop keeps the symbols of a word in a doubly linked list and the
possible merges in a priority queue ordered by (rank, position). A merge only
relinks its neighbours; queue entries that a merge has made stale are skipped
when they come up. A word of n bytes costs O(n log n), however long it is.

Spark partitions the texts; each task keeps the ids of words it has met in a
bounded cache. The tokenizer file is read once on the driver and shipped with
the function, so executors need no copy of it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level tokenizers split a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts of ASCII characters only, which Python's own patterns split faster.
ASCII_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
CACHED_WORDS = 400_000
CACHED_LENGTH = 64
ROWS_AT_ONCE = 500


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE(dict[str, bytes]):
    """A vocabulary with its merge ranks, as a byte-level tokenizer file states them.

    As a dictionary it gives the ids of a word as packed 32-bit integers, and keeps
    those of short words.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, alphabet = spec["model"], byte_alphabet()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.first = [0] * 256
        for char, byte in alphabet.items():
            self.first[byte] = vocab[char]
        self.strings = {
            i: bytes(alphabet[c] for c in token) for token, i in vocab.items() if token not in added
        } | {i: token.encode() for token, i in added.items()}
        self.special = {token: np.int32(i).tobytes() for token, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.split = (
            regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None
        )

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word after every applicable merge, lowest rank first.

        ``ranks[i]`` is the rank of the pair that starts at symbol i now; a queue
        entry with another rank is stale.
        """
        ids, size, rank_of = [self.first[b] for b in word], len(word), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [*map(rank_of, zip(ids, ids[1:])), None]
        queue = [rank * size + i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), size)
            if ranks[i] != rank:
                continue
            gone = after[i]
            ids[i] = new = self.merged[rank]
            ids[gone], ranks[gone], ranks[i] = -1, None, None
            after[i] = follows = after[gone]
            if follows < size:
                before[follows] = i
                ranks[i] = rank = rank_of((new, ids[follows]))
                if rank is not None:
                    heappush(queue, rank * size + i)
            if (leads := before[i]) >= 0:
                ranks[leads] = rank = rank_of((ids[leads], new))
                if rank is not None:
                    heappush(queue, rank * size + leads)
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        found = np.array(self.merge(word.encode()), np.int32).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed. Special tokens in the text become their own ids."""
        find = (ASCII_WORDS if text.isascii() else WORDS).findall
        if self.split is None:
            return b"".join(map(self.__getitem__, find(text)))
        return b"".join(
            self.special.get(part) or b"".join(map(self.__getitem__, find(part)))
            for part in self.split.split(text)
        )

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", errors="replace")


_loaded: dict[str, ByteBPE] = {}


def _tokenizer(definition: str) -> ByteBPE:
    """One tokenizer for each worker process, whatever number of batches it gets."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = ByteBPE(definition)
    return _loaded[key]


def read_tokenizer(path: str) -> str:
    """The tokenizer definition in a .json file that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def round_trip_column(spark: SparkSession, definition: str, text: Column) -> Column:
    """A struct with the token ids of each text and the text that these decode to; null counts as empty.

    One function does both, so that each task needs one Python worker with one tokenizer. It goes
    through a batch in small parts, as ids and texts of a whole batch would be held several times.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                packed = [bpe.encode(t.as_py() or "") for t in batch.slice(start, ROWS_AT_ONCE)]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
                ids = np.frombuffer(b"".join(packed), np.int32)
                decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, ids), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return round_trip(text)


def encode_and_decode(
    docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids",
    decoded: str = "decoded_text",
) -> DataFrame:
    """Add the token ids of each text and the text that they decode to.

    Every row stays, with its other columns; columns already named like the two
    new ones are replaced. A null text counts as empty: no ids, empty decoded text.
    """
    both = docs.withColumn("_round_trip", round_trip_column(docs.sparkSession, definition, F.col(text)))
    return both.withColumn(ids, F.col("_round_trip.ids")).withColumn(
        decoded, F.col("_round_trip.decoded")).drop("_round_trip")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
