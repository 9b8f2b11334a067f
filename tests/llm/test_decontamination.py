"""Benchmark questions in documents: copied, with other values, and with muddled ones."""

import re

import pytest

from stockmart.llm.decontamination import benchmark_matches, remove_contaminated

ASKED = ("The farmer told Maria that 12 crates hold 30 kg of apples each, so Maria sold 12 crates to "
         "the shop and asked Peter to count the rest.")
OTHER = ASKED.replace("Maria", "Aisha").replace("12", "7").replace("30", "45").replace("Peter", "Tom")
MUDDLED = ASKED.replace("Maria sold 12", "Peter sold 30")
CLEAN = "The farmer sold apples to the shop and nobody asked how many crates were left at the end of it."


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, ASKED), (2, None), (3, "too short"), (4, "")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_finds_copies_and_other_values_but_not_muddled_ones(spark, benchmark):
    rows = [(1, f"Before it. {ASKED} After it."), (2, f"{CLEAN}\n{OTHER}"), (3, MUDDLED), (4, CLEAN), (5, None),
            (6, ""), (7, "Word " * 50_000), (None, ASKED.upper()), (1, f"Before it. {ASKED} After it."), (8, OTHER * 2)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    found = benchmark_matches(docs, benchmark).collect()
    assert {r.doc_id for r in found} == {None, 1, 2, 8}
    assert all(r.item_id == 1 and r.matching_words >= 13 for r in found)
    kept = remove_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]
    assert kept.columns == docs.columns


def test_empty_tables(spark, benchmark):
    docs = spark.createDataFrame([(1, ASKED)], "doc_id long, text string")
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 1


def found_in(spark, asked, text):
    docs = spark.createDataFrame([(1, f"Some other words stand before it. {text} And some more come after it.")], "doc_id long, text string")
    return benchmark_matches(docs, spark.createDataFrame([(1, asked)], "item_id long, text string")).collect()


TOM = "Tom has 5 red apples. Tom buys 7 more at noon. Tom eats 2 of them. How many does Tom have?"
JULIA = "On the way home Julia Roberts bought thirty-five pears, ate 3 and gave the rest to her sister in town."


@pytest.mark.parametrize("asked, text", [
    (TOM, TOM.replace("Tom", "Ann").replace("7", "eighteen")),
    (JULIA, JULIA.replace("Julia Roberts", "Anna").replace("thirty-five", "60")),
    ("Der Bauer hat zwölf Kisten und verkauft davon vier an den Laden im Dorf.",
     "Der Bauer hat dreiundzwanzig Kisten und verkauft davon sieben an den Laden im Dorf."),
])
def test_finds_names_and_numbers_of_any_length_and_place(spark, asked, text):
    assert (1, 6) in [(r.item_id, r.first_word) for r in found_in(spark, asked, text)]


TRAINS = "Two trains leave the town at noon and meet again after two hours on the same track."
SERIES = "Find the next number: " + ", ".join(str(3 * i) for i in range(1, 21))
CRATES = "The shop got 12 crates of pears and 15 crates of plums, so how many crates did it get in all?"


@pytest.mark.parametrize("asked, text", [
    (TRAINS, f"Question - {TRAINS}"),
    (SERIES, SERIES),
    (CRATES, CRATES.replace("12", "20").replace("15", "20")),
])
def test_finds_copies_with_marked_many_or_equal_values(spark, asked, text):
    assert {r.item_id for r in found_in(spark, asked, text)} == {1}


def test_other_series_are_no_copies(spark):
    assert not found_in(spark, SERIES, "Find the next number: " + ", ".join(str(2**i) for i in range(1, 21)))


def test_windows_are_joined_by_one_number(spark, benchmark, capsys):
    docs = spark.createDataFrame([(1, ASKED)], "doc_id long, text string")
    benchmark_matches(docs, benchmark).explain()
    assert re.search(r"BroadcastHashJoin \[window#\d+L\], \[window#\d+L\]", capsys.readouterr().out)
