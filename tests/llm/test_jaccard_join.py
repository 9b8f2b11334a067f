"""Components of near-duplicate documents against a comparison of all pairs."""

import random
import re

import pytest

from stockmart.llm.components import components
from stockmart.llm.jaccard_join import keep_one_of_each, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_components(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        n = min(width, len(w))
        sets[i] = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if n else set()
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_rows():
    """Made-up texts of many lengths with chains of ever more distant copies."""
    rng = random.Random(11)
    rows, i = [], 0
    for size in [1, 2, 3, 5, 12, 20, 33, 60, 61, 100, 150, 400, 1500]:
        for _ in range(3):
            text = [rng.choice("abcdefghij") + str(rng.randint(0, 30)) for _ in range(size)]
            for _ in range(7):
                rows.append((i, " ".join(text)))
                i += rng.randint(1, 3)
                for _ in range(rng.randint(0, max(1, size // 50))):
                    text[rng.randrange(len(text))] = rng.choice("xyz")
    rng.shuffle(rows)
    return [*rows, (9001, None), (9002, ""), (9003, " \n"), (9004, "Only Two"), (9005, "only two")]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_equals_comparison_of_all_pairs(spark, width, percent):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width=width, percent=percent).collect()}
    assert found == plain_components(rows, width, percent)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f g", 1), (2, "A b c d e f g", 1), (2, "A b c d e f g", 1), (7, "h i", 1), (8, None, 1), (None, "a b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 2, 7, 8]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(200, 400)] + [(5, 5), (399, 500)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 1 for i in [1, *range(200, 400), 500]}
