"""Repeated passages across documents, on lines made up for the test."""

import random
import re

from stockmart.llm.line_dedup import remove_repeated_passages


def passage(name, n):
    return [f"{name} line {i}" for i in range(n)]


def test_shared_passage_is_kept_once_wherever_it_stands(spark):
    shared = passage("shared", 60)
    rows = [(i, "\n".join(passage(f"own{i}", i) + shared + passage(f"end{i}", 3)), "x") for i in range(1, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed_lines string")
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[1].text == rows[0][1] and found[1].n_removed_lines == 0
    for i in range(2, 9):
        left = found[i].text.split("\n")
        assert found[i].n_removed_lines == 60
        assert len(left) + found[i].n_removed_lines == len(rows[i - 1][1].split("\n"))
        assert [x for x in left if not x.startswith("shared")] == passage(f"own{i}", i) + passage(f"end{i}", 3)


def test_odd_rows_keep_their_text(spark):
    texts = [None, "", "\n\n\n\n", "one line", "one line", "same\nagain\nand\nagain"]
    docs = spark.createDataFrame(
        [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "p\nq")], "doc_id long, text string")
    found = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["p\nq", *texts, texts[5]]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_short_passages_are_found_between_other_lines(spark):
    rows = [(i, "\n".join(passage(f"own{i}", 3) + passage(f"shared{i // 2}", 2 + i // 2 % 4) + passage(f"end{i}", 3)))
            for i in range(10, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in remove_repeated_passages(docs).collect():
        n = 2 + r.doc_id // 2 % 4
        assert r.n_removed_lines == (n if r.doc_id % 2 else 0)
        assert r.text.split("\n")[-3:] == passage(f"end{r.doc_id}", 3)


def without_repeats(texts):
    """The rule in plain Python, for texts in order."""
    first, seen, pairs = {}, set(), []
    for d, text in enumerate(texts):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        for a, b in zip(full, full[1:]):
            passage = tuple(lines[a : b + 1])
            pairs.append((d, a, b, passage))
            seen.update([passage] if passage in first else [])
            first.setdefault(passage, (d, a))
    later = {(d, i) for d, a, b, p in pairs if first[p] != (d, a) for i in range(a, b + 1)}
    stay = {(d, i) for d, a, b, p in pairs if first[p] == (d, a) and p in seen for i in range(a, b + 1)}
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in later - stay) for d, t in enumerate(texts)]


def test_equals_the_rule_in_plain_python(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choice(["", " ", *"abcdefghijklmnop"]) for _ in range(rng.randint(1, 25))) for _ in range(80)]
    texts.append("\n".join(f"a{i % 97}" if i % 5 else "" for i in range(15_000)))
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == without_repeats(texts)


def test_texts_are_shuffled_once(spark, workdir):
    rows = [(i, "\n".join(passage("shared", 3) + passage(f"own{i}", 2))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{workdir}/docs")
    found = remove_repeated_passages(spark.read.parquet(f"{workdir}/docs"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#", plan)
