"""The filter audit against applying the filters one after another in plain Python."""

import itertools
import re

from conftest import data
from stockmart.llm.filter_audit import audited_documents, failure_cells, interactions

FAILS = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
    "D": lambda text, words: bool(re.search(r"[#$%&*|]", text)),
}


def plain_audit(docs, labels):
    """(part, order, step) -> the eight figures, by walking each order over all documents."""
    good = {i for i, quality, toxic in labels if quality == 1}
    toxic = {i for i, quality, toxic in labels if toxic == 1}
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {letter for letter, rule in FAILS.items() if rule(text, words)}
        if i is not None and first[text] < i:
            found.add("E")
        fails.append((i, part or "", found))
    out = {}
    for part in {p for _, p, _ in fails}:
        for order in itertools.permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            gone = []
            for step, letter in enumerate(order, 1):
                lost = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                out[part, "".join(order), step] = [
                    len(left), len(lost), sum(letter in f for _, f in gone),
                    sum(p == part and f == {letter} for _, p, f in fails),
                    sum(i in good for i, _ in lost), sum(i in toxic for i, _ in lost)]
                gone += lost
    shapley = {}
    for (part, order, step), figures in out.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + figures[1]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def rows(df):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in df.collect()}


def test_equals_filtering_in_every_order(spark):
    # made-up texts at the limits of each filter, with repeats, nulls and other scripts
    many = " ".join(f"word{i}" for i in range(100))
    texts = [None, "", " \t\n", many, many, many + " #", "A" * 10 + "b" * 90, "A" * 11 + "b" * 89, "É" * 50, "a|b",
             " ".join(f"w{i % 80}" for i in range(100)), " ".join(f"w{i % 79}" for i in range(100)), " ".join("ab" * 60),
             "many words " * 5000, many.upper(), "A é" * 3]
    docs = [(i, text, ("en", None, "de")[i % 3]) for i, text in enumerate(texts * 2)] + [(3, many, "en"), (None, many, "en")]
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 40, 3)] + [(3, 0, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 7, "x") for d in docs], "doc_id long, text string, lang string, mask int, digest string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert rows(interactions(failure_cells(table, marks))) == plain_audit(docs, labels)
    assert interactions(failure_cells(table.limit(0), marks)).count() == 0


def test_documents_table(spark):
    root = data("sf0.001")
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    assert rows(audited_documents(spark, root)) == plain_audit(docs, labels)
