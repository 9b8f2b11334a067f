"""Quality classifier: logistic regression on hashed word n-grams.

A text's words (runs of letters and digits, or of other signs) and its pairs of
neighbouring words are hashed to ``BUCKETS`` features, whose counts are scaled
to length 1. Training makes follow-the-regularised-leader updates, one document
at a time, on at most about ``MAX_TRAINING`` labelled documents, which one task
holds. The fitted weights are a few megabytes whatever the corpus size; every
task scores its own documents with them as sparse dot products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.text import word_hashes, words

BUCKETS = 1 << 20
MAX_TRAINING = 20_000
EPOCHS = 3
# Words whose features are made together: about 20 MB.
SLICE_WORDS = 1 << 18


@dataclass(frozen=True)
class Rates:
    """Settings of the updates: learning rate, its smoothing, and the two penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def feature_words(text: Column | str) -> Column:
    """Hashes of the words of a text, with signs apart from letters and digits."""
    text = F.col(text) if isinstance(text, str) else text
    return word_hashes(words(F.regexp_replace(text, r"([^\p{L}\p{N}\s]+)", " $1 ")))


def features(found: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a batch of word-hash arrays: row, feature and value of each nonzero, by row.

    Feature 0 is the constant 1 that every row has, so no row is empty.
    """
    sizes = np.diff(found.offsets.to_numpy())
    hashes = found.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    rows = np.repeat(np.arange(len(found)), sizes)
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    pairs = (pairs ^ (pairs >> np.uint64(29)))[rows[:-1] == rows[1:]]
    bucket = lambda h: (h % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    keys, counts = np.unique(
        np.concatenate([rows * BUCKETS + bucket(hashes),
                        rows[1:][rows[:-1] == rows[1:]] * BUCKETS + bucket(pairs)]),
        return_counts=True)
    of, values = keys // BUCKETS, counts.astype(np.float64)
    values /= np.sqrt(np.bincount(of, values**2, len(found)))[of]
    of = np.concatenate([of, np.arange(len(found))])
    order = np.argsort(of, kind="stable")
    index = np.concatenate([keys % BUCKETS, np.zeros(len(found), np.int64)])
    return of[order], index[order], np.concatenate([values, np.ones(len(found))])[order]


def slices(found: pa.Array) -> Iterator[pa.Array]:
    """The rows of a batch of word-hash arrays in parts of about ``SLICE_WORDS`` words."""
    starts = found.offsets.to_numpy()[:-1]
    cuts = np.flatnonzero(np.diff((starts - starts[:1]) // SLICE_WORDS)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(found)]):
        yield found.slice(a, b - a)


def fit(examples: list[tuple[np.ndarray, np.ndarray, float]], rates: Rates, epochs: int) -> np.ndarray:
    """The weights after ``epochs`` passes of per-example updates."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - rates.l1, 0)
        return -shrunk / ((rates.beta + np.sqrt(n)) / rates.alpha + rates.l2)

    for _ in range(epochs):
        for index, values, label in examples:
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            more = ni + gradient**2
            z[index] = zi + gradient - (np.sqrt(more) - np.sqrt(ni)) / rates.alpha * w
            n[index] = more
    return weights(z, n).astype(np.float32)


def train(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
          rates: Rates = Rates(), epochs: int = EPOCHS) -> np.ndarray:
    """Weights fitted to the rows' 0/1 labels, taken in the order of a hash of their key.

    The caller bounds the number of rows (see ``training_sample``). Rows without
    a label are left out; without any rows all weights are 0, and every score 0.5.
    """
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = iter(batch.column("label").to_pylist())
            for part in slices(batch.column("words")):
                rows, index, values = features(part)
                starts = np.searchsorted(rows, np.arange(len(part) + 1))
                examples += [(index[a:b].astype(np.int32), values[a:b].astype(np.float32), next(labels))
                             for a, b in zip(starts, starts[1:])]
        yield pa.record_batch({"weights": pa.array([fit(examples, rates, epochs).tobytes()], pa.binary())})

    usable = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(key, text).alias("place"), feature_words(text).alias("words"),
        F.col(label).cast("double").alias("label"))
    ordered = usable.repartition(1).sortWithinPartitions("place").select("words", "label")
    found = ordered.mapInArrow(update, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(BUCKETS, np.float32)


def training_sample(labels: DataFrame, key: str = "doc_id", label: str = "label",
                    most: int = MAX_TRAINING) -> DataFrame:
    """About ``most`` keys with their label, chosen by a hash of the key; all where there are fewer.

    A key labelled more than once takes its lowest label.
    """
    single = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(
        F.min(label).alias(label))
    share = min(1.0, most / max(single.count(), 1))
    return single.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability of label 1. Null and empty texts get that of a text without words.

    Every row stays, with its other columns; one already named like the new column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def dot(found: pa.Array) -> pa.Array:
        sums = [np.empty(0)]
        for part in slices(found):
            rows, index, values = features(part)
            sums.append(np.bincount(rows, shared.value[index] * values, len(part)))
        return pa.array(1 / (1 + np.exp(-np.concatenate(sums))))

    return docs.withColumn(name, dot(feature_words(text)))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones.

    A quarter of the documents, by a checksum of their id, is held out: their
    labels are never used.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    sample = training_sample(labels, label="quality")
    weights = train(docs.join(F.broadcast(sample), "doc_id"), label="quality")
    return score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
