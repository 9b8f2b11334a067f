"""Counts of the quality rules against plain Python, and verdicts on made-up prose and junk."""

import random
import re

import pytest

from stockmart.llm.quality_rules import COMMON_WORDS, rate

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "a b c a b c", "x y\nx y\n\nx y\nz", "a a a a a", "# * | x<y>", "naïve 東京\x0bb\x0cc d e"]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def prose(rng, lang, n):
    """Invented prose: function words of a language among made-up words."""
    made = ["".join(rng.choices("etaonirs", k=rng.randint(3, 9))) for _ in range(n)]
    text = [rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.4 else w for w in made]
    return " ".join(w.capitalize() + "." if i % 12 == 11 else w for i, w in enumerate(text))


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, lang, 200), lang, "clean", 1) for i, lang in enumerate(["en", "fr"] * 30)]
    junk = prose(rng, "en", 200)
    rows += [
        (100, re.sub(r"(\w+)", r"\1###", junk), "en", "junk", 1),
        (101, " | ".join(junk.replace("the", "zz").split()), None, "junk", 1),
        (102, junk.upper().replace(" ", "!! "), "fr", "junk", 1),
        (103, "spam " * 500, "en", "junk", 1),
        (104, prose(rng, "en", 49), "en", "short", 1),
        (105, prose(rng, "fr", 30_000), "fr", "clean", 1),
    ]
    rows += [(200 + i, text, "en", "odd", 1) for i, text in enumerate([*ODD, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kind string, quality int")
    return rate(docs).collect()


def test_counts_equal_plain_python(rated):
    for r in rated:
        if r.doc_id not in (103, 105):
            q = r.quality
            found = (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words)
            assert found == plain_counts(r.text), r.text


def test_prose_stays_and_junk_goes(rated):
    assert len(rated) == 60 + 6 + 2 * len(ODD)
    for r in rated:
        assert r.quality.kept == (r.kind == "clean"), (r.doc_id, r.quality)


def test_empty_table_and_null_languages(spark):
    docs = spark.createDataFrame([(1, "a b " * 10, None)], "doc_id long, text string, lang string")
    assert not rate(docs).first().quality.kept
    assert rate(docs.limit(0)).count() == 0


def test_other_languages_are_not_held_against_known_ones(spark):
    rng = random.Random(6)
    made = " ".join("".join(rng.choices("אבגדהוזחטיכלמנ", k=rng.randint(3, 9))) for _ in range(500))
    rows = [(i, prose(rng, "en", 200), "en") for i in range(20)] + [(50, made, "he"), (51, made, "en")]
    kept = rate(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("quality.kept").collect()
    assert {r.doc_id for r in kept} == {*range(20), 50}


def test_texts_are_not_translated_character_by_character(spark, capsys):
    rate(spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")).explain()
    assert "translate(" not in capsys.readouterr().out
