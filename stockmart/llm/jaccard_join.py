"""N-gram Jaccard join: documents whose sets of word n-grams are nearly equal.

The n-grams of a document are hashed into groups. Two sets that are similar
enough differ in at most k of them, so of the k + 1 fullest groups of each, one
holds exactly the same n-grams in both. Documents meet in a block for each such
group's content, and no similar pair is missed. Blocks that share a document
form a neighbourhood; every similar pair lies inside one.

Each neighbourhood is searched with a tree over count vectors: its leaves are
boxes of points, and the sum of coordinate minima bounds the overlap, first of a
point with a box, then of two points. Pairs that pass are verified on their full
n-grams, unless links found before already connect them. A search returns at
most one link for each document, however many pairs of a group are similar.
Large neighbourhoods are dealt into parts, and each two parts are searched on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockmart.llm.components import components
from stockmart.llm.text import ascii_lower, lookup, word_hashes, words
from stockmart.session import checkpoint_dir

COORDINATES = 128
LEAF = 32
# N-grams that one part of a neighbourhood holds: 8 MB.
PART_NGRAMS = 1_000_000
MIX = np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct n-grams of a document's word hashes; a shorter document is one n-gram."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    found = hashes[: len(hashes) - width + 1]
    for k in range(1, width):
        found = mixed(found) + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mixed(found))


def most_differing(size: int, other: int, percent: int) -> int:
    """How many n-grams at most are in one of two similar sets and not in the other."""
    return (size + other) * (100 - percent) // (100 + percent)


def size_band(size: int, percent: int) -> tuple[int, int, int]:
    """The band of a set size: its number, first size and first size of the next.

    A band is wide enough that similar sets lie in one band or in two neighbouring ones.
    """
    number, first = 0, 1
    while (following := first * 125 // percent + 1) <= size:
        number, first = number + 1, following
    return number, first, following


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar sets share at least one.

    In each band where the set can meet similar ones, its n-grams are dealt into
    more groups than can differ. Of two similar sets with at most k differing
    groups, the first k + 1 group contents in any common order have one in
    common. Full groups come first, since unlike sets seldom agree in them.
    The lowest bit of a key tells the two neighbouring bands apart.
    """
    size, keys = len(grams), []
    largest = size * 100 // percent
    own, _, following = size_band(size, percent)
    for band, end in ((own, following), (own + 1, following * 125 // percent + 1)):
        if band > own and largest < following:
            continue
        groups = most_differing(end - 1, end - 1, percent) * 17 // 16 + 3
        group = (grams % np.uint64(groups)).astype(np.int64)
        parts = mixed(grams + np.uint64(band))
        low = np.bincount(group, (parts & np.uint64(0xFFFFFFFF)).astype(np.float64), groups)
        high = np.bincount(group, (parts >> np.uint64(32)).astype(np.float64), groups)
        content = mixed(low.astype(np.uint64)) + mixed(high.astype(np.uint64) + MIX)
        content = mixed(mixed(content + np.arange(groups, dtype=np.uint64)) + np.uint64(band))
        first = np.lexsort((content, -np.bincount(group, minlength=groups)))
        chosen = content[first[: most_differing(size, min(largest, end - 1), percent) + 1]]
        keys.append(chosen << np.uint64(1) | np.uint64(band % 2))
    return np.concatenate(keys).view(np.int64)


def _document_words(text: str) -> Column:
    return word_hashes(words(ascii_lower(text)))


def _ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The n-gram set of each array of word hashes."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
    ends = ends - ends[0]
    return (ngrams(values[a:b], width) for a, b in zip(ends, ends[1:]))


def counts(grams: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its n-grams each coordinate gets."""
    return np.bincount((grams >> np.uint64(40)).astype(np.int64) % COORDINATES, minlength=COORDINATES).astype(np.int32)


def can_overlap(most: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap of at most ``most`` reaches the similarity, for these sums of two set sizes."""
    return most * (100 + percent) >= percent * sizes


def first_meetings(keys: np.ndarray, blocks: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """For sets in the order of their keys: the blocks each is the first in, and the firsts it meets, with their bands."""
    owner = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    every = np.concatenate([np.empty(0, np.int64), *blocks])
    found, begin, which = np.unique(every, return_index=True, return_inverse=True)
    lead = owner[begin][which]
    later = lead != owner
    links = np.unique(np.stack([owner[later], lead[later], every[later] & 1]), axis=1)
    begin = np.sort(begin)
    places = np.arange(1, len(blocks))
    cut = np.searchsorted(links[0], places)
    return (np.split(every[begin], np.searchsorted(owner[begin], places)),
            np.split(keys[links[1]], cut), np.split(links[2], cut))


def described(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """For each row: key, set size and two hashes of the whole set, and the blocks it takes part in.

    Of each batch only the first document of a block names it in ``blocks``; the others name
    that document in ``met``. So a block has at most one entry for each batch, however common it is.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = lambda s, by: int((mixed(s + np.uint64(by))).sum(dtype=np.uint64).view(np.int64))
        for batch in batches:
            batch = batch.sort_by("key")  # null keys come last
            rows, blocks, seen = [], [], set()
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for own, grams in zip(part.column("key").to_pylist(), _ngram_sets(part.column("words"), width)):
                    rows.append((own, len(grams), total(grams, 1), total(grams, 2)))
                    takes_part = len(grams) and own is not None and rows[-1][1:] not in seen
                    blocks.append(block_keys(grams, percent) if takes_part else np.empty(0, np.int64))
                    seen.add(rows[-1][1:])
            if not rows:
                continue
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            lists = first_meetings(columns[0].fill_null(0).to_numpy(), blocks)
            yield pa.record_batch(
                [*columns, *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                names=["key", "size", "sum1", "sum2", "blocks", "met", "bands"])

    return docs.select(F.col(key).cast("long").alias("key"), _document_words(text).alias("words")).mapInArrow(
        describe, "key long, size long, sum1 long, sum2 long, blocks array<long>, met array<long>, bands array<long>")


def meetings(sets: DataFrame) -> DataFrame:
    """Which documents share a block: (a, b, band), where a is the first document of the block or of a batch in it."""
    entries = sets.select("key", F.explode("blocks").alias("block"))
    least = F.min("key").over(Window.partitionBy("block"))
    across = entries.withColumn("least", least).where("key != least").select("least", "key", F.expr("block & 1"))
    within = sets.select("key", F.explode(F.arrays_zip("met", "bands")).alias("m")).select("m.met", "key", "m.bands")
    return across.union(within).toDF("a", "b", "band").distinct()


def search(keys: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A link from each set to the smallest key it reaches here; with two parts, only pairs across them are compared."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([counts(s) for s in sets])
    order = np.lexsort((points[:, 1], points[:, 0], sizes))
    keys, parts, sizes, points, sets = keys[order], parts[order], sizes[order], points[order], [sets[i] for i in order]
    starts = np.arange(0, len(sets), LEAF)
    boxes, smallest = np.maximum.reduceat(points, starts), sizes[starts]
    across, group = parts.min() != parts.max(), np.arange(len(sets))
    for i in range(1, len(sets)):
        leaves = np.flatnonzero(can_overlap(np.minimum(boxes[: i // LEAF + 1], points[i]).sum(1), smallest[: i // LEAF + 1] + sizes[i], percent))
        others = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        others = others[others < i]
        others = others[(group[others] != group[i]) & ((parts[others] != parts[i]) | (not across))]
        others = others[can_overlap(np.minimum(points[others], points[i]).sum(1), sizes[others] + sizes[i], percent)]
        if not len(others):
            continue
        grams = np.concatenate([sets[j] for j in others])
        found = sets[i][np.minimum(np.searchsorted(sets[i], grams), len(sets[i]) - 1)] == grams
        common = np.add.reduceat(found, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        for j in others[can_overlap(common, sizes[others] + sizes[i], percent)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
    smallest_key = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest_key, group, keys)
    return [(a, b) for a, b in zip(keys.tolist(), smallest_key[group].tolist()) if a != b]


def similar_pairs(members: DataFrame, docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Links (a, b) inside each neighbourhood, for members (node, size, neighbourhood)."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                grams = pa.array([s.tobytes() for s in _ngram_sets(part.column("words"), width)], pa.binary())
                yield pa.record_batch({"key": part.column("key"), "places": part.column("places"), "grams": grams})

    def links_of(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        found = search(table.column("key").to_numpy(), sets, table.column("part").to_numpy(), percent)
        return pa.table({side: pa.array([link[i] for link in found], pa.int64()) for i, side in enumerate("ab")})

    sums = members.groupBy("neighbourhood").agg(
        F.count("*").alias("n"), F.ceil(F.sum("size") / PART_NGRAMS).cast("int").alias("parts")).where("n > 1").drop("n")
    dealt = lookup(members, sums, ["neighbourhood"], "inner").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    # With one part it is searched alone; otherwise each two parts meet, a part's own pairs too.
    places = dealt.groupBy("node").agg(F.collect_list(F.struct("neighbourhood", "parts", "part")).alias("places"))
    # Texts travel smaller than the hashes of their words.
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sets = texts.join(places.withColumnRenamed("node", "key"), "key").select(
        "key", "places", _document_words("text").alias("words")).mapInArrow(
        sets_of, "key long, places array<struct<neighbourhood:long,parts:int,part:int>>, grams binary")
    placed = sets.select("key", "grams", F.explode("places").alias("place")).select("key", "grams", "place.*")
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.groupBy("neighbourhood", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")).applyInArrow(
        links_of, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                    size: str = "n_shingles", component: str = "component_id") -> DataFrame:
    """For each row: its key, number of distinct n-grams, and the smallest key reachable by links.

    Two documents link when their n-gram sets (letters A-Z in lower case) have
    at least ``percent`` of their union in common. A text of fewer than
    ``width`` words is one n-gram; null texts and texts without words have none and link with nothing. Keys
    are integers; rows that share one are taken as linked where either is. A
    null key gets a null component unless an equal text has a key.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sets = described(docs, key, text, width, percent).checkpoint()
    classes = sets.where("size > 0").groupBy("size", "sum1", "sum2").agg(F.min("key").alias("node"))
    # A document takes part once for each of its bands, so neighbourhoods don't run on from size to size.
    met = meetings(sets).checkpoint()
    place = lambda side: F.xxhash64(side, "band")
    near = components(met.select(place("a").alias("a"), place("b").alias("b"))).toDF("place", "neighbourhood")
    ends = met.select(F.col("a").alias("key"), "band").union(met.select("b", "band")).distinct()
    # Of equal sets in a neighbourhood one is compared.
    members = ends.withColumn("place", place("key")).join(near, "place").join(
        sets.where("size > 0").select("key", "size", "sum1", "sum2"), "key").join(
        classes, ["size", "sum1", "sum2"]).select("node", "size", "neighbourhood").distinct()
    found = components(similar_pairs(members, docs, key, text, width, percent))
    resolved = classes.join(found, "node", "left").select(
        "size", "sum1", "sum2", F.coalesce("component", "node").alias("component"))
    return sets.select("key", "size", "sum1", "sum2").join(resolved, ["size", "sum1", "sum2"], "left").select(
        F.col("key").alias(key), F.col("size").alias(size), F.coalesce("component", "key").alias(component))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest key stays.

    Documents without words and rows without a key all stay.
    """
    found = near_duplicates(docs, key, text, size="_size", component="_component")
    copies = found.where(f"_size > 0 and {key} != _component").select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by three-word shingles at a similarity of 0.9 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, width=3, percent=90)
