"""Base scores against plain counts, probabilities that sum to one, and held-out texts, all on made-up words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockmart.llm.language_model import CONTEXTS, SAMPLES, Group, Restaurants, customers, fit, score_texts, seat
from stockmart.llm.packing import pack, unpack

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    follow = {w: rng.sample(range(300), 3) for w in range(300)}
    found = []
    for i in range(400):
        w, text = rng.randrange(300), []
        for _ in range(rng.randint(0, 80)):
            text.append(f"W{w}" if rng.random() < 0.95 else f"new{rng.random()}")
            w = rng.choice(follow[w])
        found.append((i, " ".join(text)))
    return [*found, (500, None), (501, ""), (None, "W1 \n w1"), found[0], (502, "W7 " * 30_000)]


def test_scores(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    found = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    tokens = [[*WORD.findall((t or "").lower()), None] for _, t in rows]
    counts = Counter(w for (i, _), t in zip(rows, tokens) if i is not None and i % 5 for w in t)
    n, v = sum(counts.values()), len(counts)
    plain = sorted((str(i), len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 4))
                   for (i, _), t in zip(rows, tokens))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == plain
    assert {r.train_tokens for r in found} == {n}
    held_out = [r for r in found if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 400]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.score == r.base_score == 0 for r in score_texts(docs, F.lit(False)).collect())


def test_probabilities_sum_to_one(spark, rows):
    docs = spark.createDataFrame(rows, "key long, text string").na.fill(0).selectExpr(
        "key as id", "key", "transform(filter(split(text, ' '), w -> w != ''), w -> xxhash64(w)) as words")
    model, r = customers(docs, 3), Restaurants()
    totals = fit(model, r)
    sums = np.zeros((SAMPLES, CONTEXTS))
    parents = np.zeros(SAMPLES)
    for row in model.collect():
        group = Group(row.asDict(), totals, r)
        for s, (tables, guests, parent) in enumerate(group.seatings()):
            sums[s] += np.bincount(group.context, group.count - r.discount * tables, CONTEXTS)
            parents[s] += (guests - r.parent_discount * parent).sum()
    for s, total in enumerate(totals["samples"]):
        share = (parents[s] + r.parent_strength + r.parent_discount * total[-1]) / (r.parent_strength + total[-2])
        assert share == pytest.approx(1)
        every = (sums[s] + (r.strength + r.discount * total[:CONTEXTS]) * share) / (r.strength + totals["customers"])
        assert every == pytest.approx(np.ones(CONTEXTS))


def test_a_task_holds_one_group_of_words(spark, rows):
    docs = spark.createDataFrame(rows, "key long, text string").na.fill(0).selectExpr(
        "key as id", "key", "transform(filter(split(text, ' '), w -> w != ''), w -> xxhash64(w)) as words")
    held = customers(docs, 12).select("group", F.spark_partition_id().alias("task")).collect()
    assert len({r.group for r in held}) == len({r.task for r in held}) == len(held) == 12


def test_seating_long_queues_equals_seating_one_by_one():
    rng, weight, discount, n = np.random.default_rng(1), 3.0, 0.5, 400
    fast = seat(np.full(4000, n), np.full(4000, weight), discount, rng).mean()
    slow = np.ones(4000)
    for seated in range(1, n):
        slow += rng.random(4000) * (weight + seated - discount * slow) < weight
    assert fast == pytest.approx(slow.mean(), rel=0.02)


def test_packing():
    for values in ([], [5], [-(2**63), 2**63 - 1, 0], list(range(1000)), [3, -1, 7, 7]):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values
