"""Removed passages against a plain search for every window."""

import random
import re

from stockmart.llm import substring_dedup
from stockmart.llm.substring_dedup import remove_repeated_substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, width):
    first, found = {}, []
    split = [(i if i is not None else 1 << 62, WORD.findall(t or "")) for i, t in rows]
    for i, w in split:
        for j in range(len(w) - width + 1):
            k = tuple(w[j : j + width])
            first[k] = min(first.get(k, i), i)
    for i, w in split:
        gone = {j + k for j in range(len(w) - width + 1) if first[tuple(w[j : j + width])] < i for k in range(width)}
        found.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return found


def test_equals_plain_search(spark):
    rng = random.Random(2)
    made = lambda n: [f"w{rng.randint(0, 4000)}" for _ in range(n)]
    shared = [made(n) for n in (12, 13, 14, 40, 300)]
    rows = []
    for i in range(120):
        text = made(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            text += rng.choice(shared) + made(rng.randint(0, 20))
        rows.append((i * 7 % 120, "\n ".join(text)))
    rows += [(200, None), (201, ""), (202, "a " * 20_000), (203, "a " * 15), (5, rows[3][1]), (None, rows[4][1]), rows[7],
             (300, "é\x0b東京 " * 13), (301, "é 東京\t" * 13)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as n_words").repartition(3)
    found = remove_repeated_substrings(docs).collect()
    expected = sorted((str(i), str(t), *x) for (i, t), x in zip(rows, plain(rows, 13)))
    assert sorted((str(r.doc_id), str(r.text), r.n_words, r.n_removed, r.kept_text) for r in found) == expected
    assert remove_repeated_substrings(docs.limit(0)).count() == 0


def test_small_batches_and_many_groups_give_the_same(spark):
    passage = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(i, f"x{i} {passage} y{i}") for i in range(50)], "doc_id long, text string")
    hashed = docs.selectExpr("doc_id as id", "doc_id as key", "transform(split(text, ' '), w -> xxhash64(w)) as words")
    for groups in (1, 7):
        found = substring_dedup.repeated_places(hashed.repartition(6), 13, groups).collect()
        places = sorted((r.id, p) for r in found for p in r.places)
        assert places == [(i, p) for i in range(1, 50) for p in range(1, 89)]
