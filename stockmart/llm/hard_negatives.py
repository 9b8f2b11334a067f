"""Hard-negative mining: for each anchor and close positive, the rows of other labels that score just below.

Scores are integer inner products. Anchors in groups meet all rows in strips;
each pairing of a group and a strip is one tile. A tile holds its anchors and
reads its rows once, and returns only scores that can still be among an
anchor's first ones: first the positives, then for each positive's window the
best negatives.

What the tiles return is shuffled by anchor and sorted by (anchor, descending
score, id), as ``repartitionAndSortWithinPartitions`` does for pairs. One
iterator reads that order: a positive opens its window, and each negative goes
to the open windows that its score lies in. It never holds an anchor's rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockmart.session import checkpoint_dir

# Anchors in a group: with 100 components about 26 MB, and as much again for the scores kept.
GROUP_ANCHORS = 1 << 16
# Components in a packed slice of rows, and anchors scored against it at once.
SLICE_COMPONENTS = 1 << 19
BLOCK_ANCHORS = 1 << 10
LOWEST, HIGHEST = -(2**53), 2**53


def packed(rows: DataFrame, scale: int) -> DataFrame:
    """Rows (id, label, vector, windows) in slices: their columns as bytes, components as integers.

    ``windows`` has the lowest and highest score that counts, window after window.
    """
    most = SLICE_COMPONENTS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max((len(v) for v in batch.column("vector")), default=0)
            step = max(1, most // max(width, 1))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                values = part.column("vector")
                lengths = np.diff(values.offsets.to_numpy())
                vectors = np.zeros((len(lengths), width))
                vectors[np.arange(width) < lengths[:, None]] = np.floor(scale * values.flatten().to_numpy())
                small = vectors.astype(np.int16)
                yield pa.record_batch({
                    "n": pa.array([part.num_rows]),
                    "ids": pa.array([part.column("id").to_numpy().tobytes()]),
                    "labels": pa.array([part.column("label").to_numpy().tobytes()]),
                    "vectors": pa.array([(small if (small == vectors).all() else vectors).tobytes()]),
                    "small": pa.array([bool((small == vectors).all())]),
                    "windows": pa.array([part.column("windows").flatten().to_numpy().tobytes()]),
                })

    return rows.select("id", "label", "vector", "windows").mapInArrow(
        pack, "n long, ids binary, labels binary, vectors binary, small boolean, windows binary")


def unpacked(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, labels, vectors as doubles, and windows of each slice."""
    for row in batch.to_pylist():
        vectors = np.frombuffer(row["vectors"], np.int16 if row["small"] else np.float64)
        yield (np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64),
               vectors.reshape(row["n"], -1).astype(np.float64),
               np.frombuffer(row["windows"], np.int64).reshape(row["n"], -1, 2))


def widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors of any two lengths."""
    width = max(a.shape[1], b.shape[1])
    a, b = widened(a, width), widened(b, width)
    bound = math.sqrt(float((a * a).sum(1).max()) * float((b * b).sum(1).max()))
    if bound >= HIGHEST:
        raise OverflowError("the scores need more than 53 bits; choose a smaller scale")
    exact = np.float32 if bound < 2**24 else np.float64
    return a.astype(exact) @ b.astype(exact).T


class Block:
    """Some anchors with, for each of their windows, the best scores so far."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: np.ndarray, same: bool, most: int):
        self.ids, self.labels, self.vectors, self.same, self.most = ids, labels, vectors, same, most
        self.lowest, self.highest = windows[:, :, 0].copy(), windows[:, :, 1]
        self.kept = np.empty((3, 0), np.int64)  # anchor's place, score, id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors, vectors)
        fits = np.zeros(scores.shape, bool)
        for low, high in zip(self.lowest.T, self.highest.T):
            fits |= (scores >= low[:, None].astype(scores.dtype)) & (scores <= high[:, None].astype(scores.dtype))
        fits &= (self.labels[:, None] == labels) == self.same
        if self.same:
            fits &= self.ids[:, None] != ids
        place, row = np.nonzero(fits)
        if len(place):
            self.keep(np.hstack([self.kept, [place, scores[place, row].astype(np.int64), ids[row]]]))

    def keep(self, found: np.ndarray) -> None:
        """Keep the first ``most`` scores of each window, ties by smaller id, and raise its lowest score."""
        place, score, _ = found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        start = np.searchsorted(place, place)
        wanted = np.zeros(len(place), bool)
        for w in range(self.lowest.shape[1]):
            inside = (score >= self.lowest[place, w]) & (score <= self.highest[place, w])
            before = np.concatenate([[0], np.cumsum(inside)])
            rank = before[1:] - before[start]
            wanted |= inside & (rank <= self.most)
            last = inside & (rank == self.most)
            self.lowest[place[last], w] = score[last]
        self.kept = found[:, wanted]


def best_scores(anchors: DataFrame, rows: DataFrame, strips: int, groups: int, scale: int, same: bool, most: int) -> DataFrame:
    """For each anchor's windows, the best scores in each strip of rows: anchor, score, id.

    ``same`` says whether rows have the anchor's label or another one. The best
    of all rows are among them, with others that better strips supersede.
    """
    spread = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n))
    tile = lambda group, strip: (group * strips + strip).alias("tile")
    slices = packed(anchors, scale).select(
        "*", spread(groups).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("strip"), F.lit(False).alias("is_row"),
    ).union(packed(rows.withColumn("windows", F.array().cast("array<long>")), scale).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), spread(strips).alias("strip"), F.lit(True).alias("is_row")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(blocks: list[Block]) -> Iterator[pa.RecordBatch]:
            for b in blocks:
                yield pa.record_batch({"anchor": b.ids[b.kept[0]], "score": b.kept[1], "id": b.kept[2]})

        slices = ((tile, is_row, data) for batch in batches for tile, is_row, data in zip(
            batch.column("tile").to_pylist(), batch.column("is_row").to_pylist(), unpacked(batch)))
        for _, members in groupby(slices, key=lambda s: s[0]):
            blocks = []
            for _, is_row, (ids, labels, vectors, windows) in members:
                if is_row:
                    for block in blocks:
                        block.add(ids, labels, vectors)
                else:
                    blocks += [Block(ids[i : i + BLOCK_ANCHORS], labels[i : i + BLOCK_ANCHORS], vectors[i : i + BLOCK_ANCHORS],
                                     windows[i : i + BLOCK_ANCHORS], same, most) for i in range(0, len(ids), BLOCK_ANCHORS)]
            yield from results(blocks)

    return slices.withColumn("tile", tile(F.col("group"), F.col("strip"))).repartitionById(
        groups * strips, F.col("tile").cast("int")).sortWithinPartitions("tile", "is_row").select(
        "tile", "is_row", "n", "ids", "labels", "vectors", "small", "windows").mapInArrow(search, "anchor long, score long, id long")


def emitted(rows: Iterator[tuple], most: int, low: int, high: int) -> Iterator[tuple]:
    """Negatives of each positive from rows (anchor, score, is_negative, id) in the order of the shuffle."""
    anchor, windows = None, []
    for row_anchor, score, is_negative, key in rows:
        if row_anchor != anchor:
            anchor, windows = row_anchor, []
        if not is_negative:
            windows.append([key, score, 0])
            continue
        for window in windows:
            positive, best, rank = window
            if rank < most and low * best <= 100 * score <= high * best:
                window[2] += 1
                yield anchor, positive, rank + 1, key, best, score


def hard_negatives(rows: DataFrame, is_anchor: Callable[[str], object], positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives for rows of (id, label, vector); ``is_anchor`` makes a condition of the id column.

    Components count as floor(scale * x). An anchor's positives are its first rows of the same
    label, by descending score, then id. For each, the result has the first rows of other labels
    whose score is between ``low`` and ``high`` percent of the positive's.

    Rows with a null id or label, or a null or non-finite vector or component, take no part. Missing
    components of shorter vectors count as zero. Repeated rows count each on their own, but an id is
    an anchor once, by its smallest label and vector, and never its own positive. Scores of more than
    53 bits end the job. A positive with a negative score has no window.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    anchors = rows.where(is_anchor("id")).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    # Anchors travel to every strip and rows to every group: strips grow with the root of the rows.
    n, n_anchors = rows.count(), anchors.count()
    tiles = {"strips": math.isqrt(n // 2000) + 1, "groups": n_anchors // GROUP_ANCHORS + 1, "scale": scale}

    everything = anchors.withColumn("windows", F.array(F.lit(LOWEST), F.lit(HIGHEST)))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    close = best_scores(everything, rows, same=True, most=positives, **tiles).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place").checkpoint()

    hundredth = lambda x: ((x - F.pmod(x, F.lit(100))) / 100).cast("long")  # rounded down
    bounds = close.select("anchor", (-hundredth(-low * F.col("score"))).alias("from"), hundredth(high * F.col("score")).alias("to"))
    windows = bounds.groupBy("anchor").agg(F.collect_set(F.array("from", "to")).alias("windows")).select(
        F.col("anchor").alias("id"), F.array_sort("windows").alias("windows"))
    padded = F.flatten(F.slice(F.concat("windows", F.array_repeat(F.array(F.lit(HIGHEST), F.lit(LOWEST)), positives)), 1, positives))
    searching = anchors.join(windows, "id").withColumn("windows", padded)
    others = best_scores(searching, rows, same=False, most=negatives, **tiles)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "is_negative", "id"))))
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        found = emitted(ordered, negatives, low, high)
        while part := [row for _, row in zip(range(10_000), found)]:
            yield pa.record_batch([pa.array(c, pa.int32() if name == "rank" else pa.int64()) for name, c in zip(names, zip(*part))], names)

    pairs = close.withColumn("is_negative", F.lit(False)).union(others.withColumn("is_negative", F.lit(True)))
    return pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "is_negative", "id").mapInArrow(
        mine, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; one label in seven is moved on first, as a label error."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")),
                          lambda key: F.col(key) % 100 == 0)
