"""Hard negatives against scoring and sorting all rows for each anchor in plain Python."""

import math
import random

import pytest

from conftest import data
from stockmart.llm import hard_negatives as mining


def plain_negatives(rows, is_anchor, positives=5, negatives=10):
    usable = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows
              if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    anchors = {}
    for i, l, v in usable:
        if is_anchor(i):
            anchors[i] = min(anchors.get(i, (l, v)), (l, v))
    out = []
    for a, (label, vector) in anchors.items():
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in usable)
        for p, pid, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, pid, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def made_rows(n=700, seed=4):
    """Made-up vectors in clumps, with ties, zero and opposed vectors, other lengths and unusable rows."""
    rng = random.Random(seed)
    clumps = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    rows = [(i, rng.randrange(3), [round(x + rng.uniform(-0.3, 0.3), 1) for x in rng.choice(clumps)]) for i in range(n)]
    rows += [(800, 1, [0.0] * 6), (820, 2, []), (840, 1, [1.0]), (860, 0, [-1.0] * 6), (880, 5, [0.5] * 6), (900, 1, [0.3] * 8)]
    rows += [(920, None, [1.0]), (940, 1, None), (None, 1, [1.0]), (960, 1, [None, 1.0]), (961, 0, [math.nan]), (962, 0, [math.inf])]
    return rows + rows[40:44] + [(20, 0, [0.1] * 6)]


SCHEMA = "id long, label int, vector array<double>"


@pytest.mark.parametrize("slice_size,groups", [(2**19, 2**16), (60, 7)])
def test_equals_sorting_all_rows(spark, monkeypatch, slice_size, groups):
    monkeypatch.setattr(mining, "SLICE_COMPONENTS", slice_size)
    monkeypatch.setattr(mining, "GROUP_ANCHORS", groups)
    rows = made_rows()
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda key: mining.F.col(key) % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 20 == 0)


def test_empty_table_and_no_anchor(spark):
    docs = spark.createDataFrame(made_rows()[:30], SCHEMA)
    assert mining.hard_negatives(docs.limit(0), lambda key: mining.F.col(key) % 20 == 0).count() == 0
    assert mining.hard_negatives(docs, lambda key: mining.F.col(key) < 0).count() == 0


def test_large_components(spark):
    rows = [(i, i % 2, [1000.5 * i, 3.0]) for i in range(30)]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda key: mining.F.col(key) % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_embeddings_table(spark):
    root = data("sf0.001")
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 and r.label is not None else r.label, r.embedding)
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert sorted(map(tuple, mining.mined_negatives(spark, root).collect())) == plain_negatives(rows, lambda i: i % 100 == 0)
