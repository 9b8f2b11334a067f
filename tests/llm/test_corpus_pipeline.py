"""The whole pipeline on made-up documents, one kind for each stage."""

import random

from corpus_pipeline import STAGES, drop_repeated_passages, run
from stockmart.llm.quality_rules import COMMON_WORDS


def prose(rng, n=150):
    """Invented prose in short lines."""
    text = [rng.choice(COMMON_WORDS["en"]) if rng.random() < 0.4 else "".join(rng.choices("etaonirs", k=6)) for _ in range(n)]
    return "\n".join(" ".join(text[i : i + 10]) + "." for i in range(0, n, 10))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    clean = [prose(rng) for _ in range(60)]
    asked, shared = prose(rng, 30).replace("\n", " "), prose(rng, 400)
    near = clean[0].replace("the", "teh", 1)
    rows = [(i, t, "en") for i, t in enumerate(clean)]
    rows += [(100, near, "en"), (101, "$$ ## " * 200, "en"), (102, f"{prose(rng)}\n{asked}", "en"), (103, None, None),
             (104, f"{prose(rng)}\n{shared}", "en"), (105, f"{prose(rng, 300)}\n{shared}", "en")]
    docs = spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    # The near copy loses its repeated lines first; what is left of it may stay.
    assert set(found) - {100} == {*range(60), 104, 105}
    assert 100 not in found or len(found[100].text) < len(near)
    assert all(r.round_trip and r.n_chars == len(r.text) and (r.token_ids or not r.text) for r in found.values())
    assert len(found[105].text) + len(found[104].text) < len(rows[-1][1]) + len(rows[-2][1]) - len(shared) / 2
    assert not set(found[5].text.split("\n")) - set(clean[5].split("\n"))


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_exact_copies_do_not_stay_as_empty_documents(spark):
    text = prose(random.Random(2))
    rows = [(1, text), (2, text), (3, f"{text}\nOne more line."), (4, ""), (5, None)]
    left = drop_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r.doc_id for r in left} == {1, 3, 4, 5}
