"""Held-out accuracy of the classifier on made-up texts, and odd rows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockmart.llm import quality_classifier
from stockmart.llm.quality_classifier import BUCKETS, Rates, fit, score, train, training_sample


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    made = lambda: "".join(rng.choices("etaonirs", k=5))
    rows = []
    for i in range(1200):
        good = i % 3 != 0
        text = " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else made() for _ in range(60))
        rows.append((i, text if good else text.replace(" ", "$$$ "), int(good), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, score string")


def test_held_out_accuracy(docs):
    weights = train(docs.where("doc_id < 800"))
    found = score(docs.where("doc_id >= 800"), weights).collect()
    assert len(found) == 400
    assert np.mean([(r.score >= 0.5) == r.label for r in found]) > 0.98


def test_odd_rows_and_no_labels(spark, docs):
    odd = spark.createDataFrame(
        [(1, None, 1), (1, "", 1), (None, "a " * 200_000, None), (2, "$ \n", 0)], "doc_id long, text string, label int")
    weights = train(odd)
    found = score(odd, weights).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert found[0].score == found[1].score
    assert score(odd.limit(0), weights).count() == 0
    assert {r.score for r in score(odd, train(odd.limit(0))).collect()} == {0.5}
    assert len(weights) == BUCKETS


def test_sample_is_bounded_and_takes_the_lowest_label(docs):
    assert training_sample(docs).count() == 1200
    assert 400 < training_sample(docs, most=600).count() < 800
    twice = docs.union(docs.withColumn("label", F.lit(0)))
    assert training_sample(twice).agg(F.sum("label")).first()[0] == 0


def test_fit_equals_a_plain_update_loop():
    rng, rates = random.Random(6), Rates()
    examples = [({rng.randrange(30): rng.random() for _ in range(5)}, rng.randrange(2)) for _ in range(80)]
    z, n = {}, {}

    def weight(i):
        if abs(z.get(i, 0)) <= rates.l1:
            return 0.0
        return -(z[i] - math.copysign(rates.l1, z[i])) / ((rates.beta + math.sqrt(n[i])) / rates.alpha + rates.l2)

    for _ in range(2):
        for found, label in examples:
            w = {i: weight(i) for i in found}
            error = 1 / (1 + math.exp(-sum(w[i] * x for i, x in found.items()))) - label
            for i, x in found.items():
                step = (math.sqrt(n.get(i, 0) + (error * x) ** 2) - math.sqrt(n.get(i, 0))) / rates.alpha
                z[i] = z.get(i, 0) + error * x - step * w[i]
                n[i] = n.get(i, 0) + (error * x) ** 2
    weights = fit([(np.array([*f]), np.array([*f.values()]), label) for f, label in examples], rates, 2)
    assert weights[:30] == pytest.approx([weight(i) for i in range(30)], abs=1e-6)


def test_features_do_not_depend_on_slices(monkeypatch):
    found = pa.array([[1, 2, 3], [], [4] * 9, [5, 6], [], [7]], pa.list_(pa.int64()))
    whole = quality_classifier.features(found)
    monkeypatch.setattr(quality_classifier, "SLICE_WORDS", 4)
    parts = list(quality_classifier.slices(found))
    assert len(parts) == 2 and sum(map(len, parts)) == len(found)
    values = [v for part in parts for v in quality_classifier.features(part)[2]]
    assert values == pytest.approx(list(whole[2]))
