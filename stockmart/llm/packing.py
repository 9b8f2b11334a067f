"""Integer arrays as bytes that a shuffle compresses well, and answers that find back to the batch that asked."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, all first bytes first: slowly growing numbers become runs of zeros."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    steps = (steps << 1) ^ (steps >> 63)  # small negative numbers are small too
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The int64 array that ``pack`` was given."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    steps = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64))


def numbered(parts: Iterable) -> Iterator[tuple[int, object]]:
    """A task's parts, each with a number that no part of another task has."""
    return enumerate(parts, TaskContext.get().partitionId() << 32)


def back_to_batches(answers: DataFrame) -> DataFrame:
    """Bring the rows of each ``batch`` together, one after another."""
    return answers.repartition("batch").sortWithinPartitions("batch")


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row after the other, so that long binary values are not copied for all rows at once."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def each_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one ``batch`` after the other, where they stand together."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, own in groupby(rows, key=lambda row: row["batch"]):
        yield list(own)
