"""SimHash near duplicates: documents whose fingerprints differ in few bits, found with BK-trees.

A document's fingerprint has a bit set where more than half of its hashed word
n-grams have it set. Copies share a fingerprint, so only distinct ones are
compared. Fingerprints are cut into one block of bits more than may differ;
two near ones then agree in some block, and those that agree form a shard.

Each shard gets a BK-tree: a node's children are keyed by their Hamming
distance to it, and a search follows only edges within the radius of its own
distance. A large shard is dealt into parts with a tree each, and every tree is
sent to all parts of its shard. All trees together grow with the corpus, so
they travel through the shuffle and not through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockmart.llm.components import components
from stockmart.llm.text import lookup
from stockmart.session import checkpoint_dir

BITS = 64
SEED = 42
# Fingerprints in one tree, and pairs of query and node that a search looks at together.
TREE_SIZE = 1 << 15
FRONTIER = 1 << 20


def fingerprint(text: bytes, width: int) -> int:
    """The fingerprint of a UTF-8 text as a signed integer; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED)
                       for a, b in zip([0, *ends], ends[width - 1 :])], ">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), FRONTIER // BITS):
        part = hashes[start : start + FRONTIER // BITS]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """For each row: id and fingerprint."""
    @F.arrow_udf(T.LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", width) for t in texts], pa.int64())

    return docs.select(F.col(key).alias("id"), hashed(F.col(text).cast("binary")).alias("fingerprint"))


class Forest:
    """BK-trees over the distinct unsigned fingerprints of several shards; the first of a shard is its root."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.shards, self.roots, of = np.unique(shard, return_index=True, return_inverse=True)
        at = self.roots[of]
        waiting = np.setdiff1d(np.arange(len(prints)), self.roots)
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            edge = self.edge(at[waiting], np.bitwise_count(prints[waiting] ^ prints[at[waiting]]))
            new, first, of = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(waiting[first])
            at[waiting] = waiting[first][of]
            waiting = np.delete(waiting, first)
        edges, children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    @staticmethod
    def edge(node: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """A node's edges as numbers in a row, by distance."""
        return node * (BITS + 1) + distance

    def search(self, shard: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) within the radius, in batches."""
        place = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
        found = np.flatnonzero(self.shards[place] == shard)
        pending = [(found, self.roots[place[found]])]
        while pending:
            query, node = pending.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            start = np.searchsorted(self.edges, self.edge(node, np.maximum(distance - radius, 0)))
            n = np.searchsorted(self.edges, self.edge(node, np.minimum(distance + radius, BITS)), "right") - start
            if n.any():
                steps = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                pending.append((np.repeat(query, n), self.children[np.repeat(start, n) + steps]))


def united(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links (a, b) connect; a group's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while ((up := label[label]) != label).any():
            label = up


def shard_links(rows: pa.Table, radius: int) -> pa.RecordBatch:
    """Links in whole shards: from each fingerprint to the first of those it is connected with there."""
    shard, prints = rows.column("shard").to_numpy(), rows.column("fingerprint").to_numpy().view(np.uint64)
    in_tree, asks = (rows.column(c).to_numpy() for c in ("in_tree", "asks"))
    nodes, queries = np.flatnonzero(in_tree), np.flatnonzero(asks)
    label = np.arange(len(prints))
    if len(nodes):
        forest = Forest(shard[nodes], prints[nodes])
        for query, node in forest.search(shard[queries], prints[queries], radius):
            label = united(label, queries[query], nodes[node])
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.record_batch({"a": prints[linked].view(np.int64), "b": prints[label[linked]].view(np.int64)})


def links(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other."""
    blocks = radius + 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    keys = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - b), BITS - b + a).alias("bits"))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    entries = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / tree_size)
    dealt = lookup(entries, sizes, ["key"], "inner").withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    cells = dealt.select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("shard"), "fingerprint",
        F.expr("part <= other").alias("in_tree"), F.expr("part >= other").alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            last = int(np.searchsorted(held.column("shard").to_numpy(), held.column("shard")[-1].as_py()))
            if last >= tree_size:
                yield shard_links(held.slice(0, last), radius)
                held = held.slice(last)
        if held:
            yield shard_links(held, radius)

    return cells.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, radius: int = 2) -> DataFrame:
    """For each row: its key, its fingerprint in hex and the smallest key of its component.

    Documents link where their fingerprints differ in ``radius`` bits or fewer. Words are
    lower-cased in A-Z only; fewer than ``width`` words are one n-gram. Texts without words,
    or null, have fingerprint zero, which links like any other. Repeated rows stay and share
    a component; a null key keeps its row, and a component with null keys alone has none.
    """
    checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, key, text, width).checkpoint()
    firsts = marks.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    found = components(links(firsts, radius)).toDF("fingerprint", "component").checkpoint()
    members = firsts.join(found, "fingerprint")
    least = members.groupBy("component").agg(F.min("first").alias("least"))
    linked = lookup(members, least, ["component"]).select("fingerprint", "least")
    table = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return lookup(marks, table, ["fingerprint"]).select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document: 3-word n-grams, two differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
