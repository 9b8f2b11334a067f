"""Substring dedup: passages that a document shares with an earlier one are removed.

The suffixes of all documents, cut at the repeat length, form one suffix tree.
It is split by prefix into groups of a size that a task can hold. A node at
full depth is known by a 64-bit hash of the words on its path, so a group
carries 8 bytes for each suffix and not its words: sorted, the suffixes below one node
are neighbours, and its smallest document keeps the passage. Overlapping
repeats join to maximal ones.

Each batch of documents first builds its own tree and hands on one suffix for
each node, so a passage that a third of all documents share reaches its group
once for each batch. Two different passages are taken as equal with a
probability of (number of suffixes) / 2^64 each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockmart.llm.packing import back_to_batches, each_batch, numbered, pack, unpack
from stockmart.llm.text import once, word_hashes, words

BATCH_WORDS = 4_000_000
GROUP_WORDS = 4_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
LAST = np.iinfo(np.int64).max


def suffixes(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each suffix of at least ``width`` words starts, and the hash of its first ``width`` words.

    ``hashes`` holds the words of several documents, which begin at ``starts``.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    powers = np.cumprod(np.full(n, BASE, np.uint64))
    inverse = np.cumprod(np.full(n, pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    found = (sums[width:] - sums[:-width]) * inverse[: n - width + 1]
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    ends = np.append(starts[1:], n)
    inside = np.zeros(n + 1, np.int64)
    whole = ends - starts >= width
    np.add.at(inside, starts[whole], 1)
    np.add.at(inside, ends[whole] - width + 1, -1)
    at = np.flatnonzero(np.cumsum(inside)[: n - width + 1])
    return at, found[at] ^ (found[at] >> np.uint64(29))


def smallest_document(nodes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each suffix the smallest document below its node."""
    order = np.lexsort((documents, nodes))
    ordered = nodes[order]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(order) else np.empty(0, bool)
    least = np.empty(len(nodes), np.int64)
    if len(order):
        least[order] = documents[order][first][np.cumsum(first) - 1]
    return least


def _flagged(document: np.ndarray, place: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """For places in documents, in order: a row for each document with its places."""
    begin = np.flatnonzero(np.diff(document, prepend=-1))
    which = document[begin]
    places = pa.ListArray.from_arrays(pa.array(np.append(begin, len(place)), pa.int32()), pa.array(place, pa.int32()))
    return pa.record_batch({"id": pa.array(ids[which]), "key": pa.array(keys[which]), "places": places})


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes, document starts, ids and keys of at most about BATCH_WORDS words at once."""
    for batch in batches:
        found = batch.column("words")
        values, ends = found.flatten().to_numpy(zero_copy_only=False).view(np.uint64), found.offsets.to_numpy()
        ends = (ends - ends[0]).astype(np.int64)
        ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "key"))
        row = 0
        while row < len(found):
            until = max(row + 1, int(np.searchsorted(ends, ends[row] + BATCH_WORDS, side="right")) - 1)
            yield values[ends[row] : ends[until]], ends[row:until] - ends[row], ids[row:until], keys[row:until]
            row = until


def repeated_places(docs: DataFrame, width: int, groups: int) -> DataFrame:
    """For rows (id, key, words): where windows start that a document with a smaller id has too.

    A document can have two rows in the result: places found in its own batch, and those
    found across batches. Each group answers a batch with one row for all its documents.
    """
    schema = "id long, key long, places array<int>"

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, starts, ids, keys in _batches(batches):
            at, nodes = suffixes(hashes, starts, width)
            document = np.searchsorted(starts, at, side="right") - 1
            again = smallest_document(nodes, ids[document]) < ids[document]
            yield _flagged(document[again], (at - starts[document])[again], ids, keys)

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (hashes, starts, ids, keys) in numbered(_batches(batches)):
            at, nodes = suffixes(hashes, starts, width)
            document = np.searchsorted(starts, at, side="right") - 1
            own = smallest_document(nodes, ids[document]) == ids[document]
            document, place, nodes = document[own], (at - starts[document])[own], nodes[own]
            group = (nodes % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            numbers, begin = np.unique(group[order], return_index=True)
            for g, part in zip(numbers.tolist(), np.split(order, begin[1:])):
                present, which = np.unique(document[part], return_inverse=True)
                yield pa.record_batch({
                    "batch": pa.array([number]), "group": pa.array([g], pa.int32()), "nodes": pa.array([nodes[part].tobytes()], pa.binary()),
                    **{name: pa.array([pack(x)], pa.binary()) for name, x in (
                        ("document", which), ("place", place[part]), ("ids", ids[present]), ("keys", keys[present]))}})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held.setdefault(row["group"], []).append(row)
        for parts in held.values():
            documents = [unpack(p["document"]) for p in parts]
            owner = np.concatenate([unpack(p["ids"])[d] for p, d in zip(parts, documents)])
            again = smallest_document(np.concatenate([np.frombuffer(p["nodes"], np.uint64) for p in parts]), owner) < owner
            for p, d, own in zip(parts, documents, np.split(again, np.cumsum([len(d) for d in documents])[:-1])):
                if own.any():
                    present, which = np.unique(d[own], return_inverse=True)
                    yield pa.record_batch({"batch": pa.array([p["batch"]]), **{name: pa.array([pack(x)], pa.binary()) for name, x in (
                        ("document", which), ("place", unpack(p["place"])[own]),
                        ("ids", unpack(p["ids"])[present]), ("keys", unpack(p["keys"])[present]))}})

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for answers in each_batch(batches):
            documents = [unpack(a["document"]) for a in answers]
            ids, keys = (np.concatenate([unpack(a[c])[d] for a, d in zip(answers, documents)]) for c in ("ids", "keys"))
            place = np.concatenate([unpack(a["place"]) for a in answers])
            order = np.lexsort((place, keys, ids))
            ids, keys = ids[order], keys[order]
            new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])])
            yield _flagged(np.cumsum(new) - 1, place[order], ids[new], keys[new])

    shared = docs.mapInArrow(
        subtrees, "batch long, group int, nodes binary, document binary, place binary, ids binary, keys binary"
    ).repartitionById(groups, F.col("group"))
    answers = shared.mapInArrow(across, "batch long, document binary, place binary, ids binary, keys binary")
    return docs.mapInArrow(within, schema).union(back_to_batches(answers).mapInArrow(gathered, schema))


@F.arrow_udf(StructType().add("text", "string").add("removed", "long"))
def _without(found: pa.Array, places: pa.Array, width: pa.Array) -> pa.Array:
    texts, removed = [], []
    for own, at, w in zip(found, places, width.to_pylist()):
        own, at = own.as_py(), at.values.to_numpy() if at.is_valid else None
        if own is None:
            texts.append(None)
            removed.append(0)
            continue
        edges = np.zeros(len(own) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + w, -1)
        keep = np.cumsum(edges)[:-1] == 0
        texts.append(" ".join(compress(own, keep)))
        removed.append(int(len(own) - keep.sum()))
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])


def remove_repeated_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13,
                               kept: str = "kept_text") -> DataFrame:
    """Add the words left after removing every passage that a smaller key's document has too.

    A passage is ``width`` words or more. New columns: ``kept`` (words joined by
    one blank), ``n_words`` and ``n_removed``; columns already so named are
    replaced. Null texts have no words. Rows without a key count as the last
    documents; rows that share a key never lose words to each other.
    """
    own = docs.withColumns({
        "_id": F.coalesce(F.col(key).cast("long"), F.lit(int(LAST))), "_key": F.xxhash64(F.coalesce(text, F.lit("")))})
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    groups = int(chars // (6 * GROUP_WORDS)) + 1
    hashed = own.select(F.col("_id").alias("id"), F.col("_key").alias("key"), word_hashes(words(text)).alias("words"))
    places = repeated_places(hashed, width, groups).groupBy(F.col("id").alias("_id"), F.col("key").alias("_key")).agg(
        F.flatten(F.collect_list("places")).alias("_places"))
    found = own.join(places, ["_id", "_key"], "left").withColumn("_words", once(words(text)))
    hit: Column = F.col("_places").isNotNull()
    left = found.withColumn("_left", _without(F.when(hit, F.col("_words")), F.col("_places"), F.lit(width)))
    return left.withColumns({
        kept: F.when(hit, F.col("_left.text")).otherwise(F.array_join("_words", " ")),
        "n_words": F.size("_words").cast("long"), "n_removed": F.col("_left.removed"),
    }).drop("_id", "_key", "_places", "_words", "_left")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats of an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
