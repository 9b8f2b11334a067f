"""Fingerprints bit by bit, and components against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from conftest import data
from stockmart.llm.simhash import Forest, document_groups, fingerprint, links, near_duplicates
from stockmart.llm.components import components


def plain_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=2):
    """Smallest id reachable, for a list of (id, fingerprint)."""
    root = {i: i for i, _ in prints}
    find = lambda i: i if root[i] == i else find(root[i])
    for i, x in prints:
        for j, y in prints:
            if i < j and ((x ^ y) & (1 << 64) - 1).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i, _ in prints}


def test_tree_search_finds_all_within_the_radius():
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    prints = np.unique(np.concatenate([base ^ (1 << rng.integers(0, 62, 40)) ^ (1 << rng.integers(0, 62, 40)) for _ in range(20)]))
    prints, shard = prints.view(np.uint64), rng.integers(0, 3, len(prints))
    forest = Forest(shard, prints)
    asked = np.append(shard, 9)
    found = {(int(q), int(n)) for a, b in forest.search(asked, np.append(prints, prints[:1]), 3) for q, n in zip(a, b)}
    assert found == {(i, j) for i in range(len(prints)) for j in range(len(prints))
                     if shard[i] == shard[j] and np.bitwise_count(prints[i] ^ prints[j]) <= 3}


@pytest.mark.parametrize("tree_size", [7, 1000])
def test_links_connect_all_near_fingerprints(spark, tree_size):
    # made-up clusters with hundreds of fingerprints around one, so that shards are dealt into parts
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(prints)[:3]:
        prints |= {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(150)}
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    found = {r.node: r.component for r in components(
        links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2, tree_size)).collect()}
    expected = plain_components([(p, p) for p in signed])
    assert {p: found.get(p, p) for p in signed} == expected


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "é É"), (906, "É é"), (907, "x " * 200_000)]
    for size in (2, 3, 10, 40, 300):
        for _ in range(5):
            text = [f"w{rng.randrange(500)}" for _ in range(size)]
            for _ in range(8):
                rows.append((len(rows), " ".join(text)))
                text[rng.randrange(size)] = "other"
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id int, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    groups = plain_components(prints)
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints}


def test_repeated_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c d e")], "doc_id long, text string")
    found = sorted(near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents_table(spark):
    root = data("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in texts.items()]
    groups = plain_components(prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in document_groups(spark, root).collect()} == {
        i: (f"{p:016x}", groups[i]) for i, p in prints}
