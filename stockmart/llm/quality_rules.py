"""Quality rules: does a text's make-up look like prose in its language?

Two histograms describe a document: its characters by class (lower case, upper
case, digits, blanks, punctuation, the rest) and its words by common word (the
function words below, and all others). Both are compared with the mean
histograms of the corpus in the same language by Jensen-Shannon distance. Junk
such as symbol-ridden text, tables, capitals or one word over and over lies far
from every language's mean. Histograms of short texts scatter, so the distances
only count from a minimum length on, and short texts are allowed more of it.

Everything is a DataFrame expression on one row, but for the mean histograms:
one aggregation with a row for each language below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.text import SPACES, once, words

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", r"\s+", r"[.,;:!?'\"()\-]+"]
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A text of n words is too far from a language when its two distances add up to more than
# MAX_DISTANCE + SHORT_ALLOWANCE / sqrt(n): the histograms of short texts scatter.
MAX_DISTANCE = 0.3
SHORT_ALLOWANCE = 1.2


def sorted_windows(found: Column, width: int = 3) -> Column:
    """Every window of ``width`` words as (hash, start), sorted, so that equal windows are neighbours.

    ``found`` must be a column of the input, not an expression, as it is read many times.
    """
    last = F.size(found) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[F.get(found, i + k) for k in range(width)]).alias("h"), i.alias("at")))
    return F.sort_array(windows)


def _shifted(positions: str, by: int) -> Column:
    return F.transform(positions, lambda i: i + by)


def _count(joined: str, word: str) -> Column:
    """How often a word occurs among words that each stand between two blanks of their own."""
    left = F.length(F.replace(F.col(joined), F.lit(f" {word} "), F.lit("")))
    return ((F.length(joined) - left) / (len(word) + 2)).cast("int")


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_base``: the counts that the simple rules use, as one struct."""
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.ltrim(x, F.lit(SPACES)) != "")
    found = docs.withColumn("_words", once(words(text))).withColumn("_lines", once(lines))
    found = found.withColumn("_windows", once(sorted_windows(F.col("_words"))))
    windows = F.col("_windows")
    twice = F.filter(windows, lambda w, i: (F.get(windows, i + 1)["h"] == w["h"])
                     | F.coalesce(F.get(windows, i - 1)["h"] == w["h"], F.lit(False)))
    found = found.withColumn("_at", once(F.transform(twice, lambda w: w["at"])))
    covered = F.array_union(F.array_union("_at", _shifted("_at", 1)), _shifted("_at", 2))
    return found.withColumn("_base", once(F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(value) - F.length(F.regexp_replace(value, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    ))).drop("_words", "_lines", "_windows", "_at")


def histograms(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_classes`` and ``_common``: shares of character classes and of common words."""
    value = F.coalesce(F.col(text), F.lit(""))
    size = F.length(value)
    # Each class is taken out of what the classes before it left, which soon is little.
    found, sizes = docs.withColumn("_left", value), [size]
    for n, pattern in enumerate(CLASSES):
        found = found.withColumn("_left", once(F.regexp_replace("_left", pattern, ""))).withColumn(f"_left{n}", F.length("_left"))
        sizes.append(F.col(f"_left{n}"))
    counts = F.array(*[(before - after).cast("double") for before, after in zip(sizes, sizes[1:])])
    every = list(dict.fromkeys(w for found in COMMON_WORDS.values() for w in found))
    found = (
        found.withColumn("_counts", once(counts))
        .drop("_left", *[f"_left{n}" for n in range(len(CLASSES))])
        .withColumn("_plain", once(F.array_remove(F.split(F.lower(value), f"[{SPACES}.,;:!?'\"()]+"), "")))
        .withColumn("_known", once(F.filter("_plain", lambda w: w.isin(every))))
        .withColumn("_joined", once(F.concat(F.lit(" "), F.array_join("_known", "  "), F.lit(" "))))
    )
    rest = size - F.aggregate("_counts", F.lit(0.0), lambda a, x: a + x)
    each = [_count("_joined", word) for word in every]
    return found.withColumn(
        "_classes", once(F.transform(F.concat("_counts", F.array(rest)), lambda x: x / F.greatest(size, F.lit(1))))
    ).withColumn(
        "_common", once(F.transform(F.array(*each, F.size("_plain") - F.size("_known")),
                                    lambda x: x / F.greatest(F.size("_plain"), F.lit(1)))),
    ).drop("_counts", "_plain", "_known", "_joined")


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def language_references(described: DataFrame, lang: str = "lang") -> DataFrame:
    """One row: for each known language the mean histograms of its documents of full length."""
    size = {"_classes": len(CLASSES) + 1,
            "_common": len({w for found in COMMON_WORDS.values() for w in found}) + 1}
    usable = described.where((F.col("_base.n_words") >= MIN_WORDS) & F.col(lang).isin(list(COMMON_WORDS)))
    means = usable.groupBy(F.col(lang).alias("_of")).agg(*[
        F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(n)]).alias(f"_mean{column}")
        for column, n in size.items()])
    return means.agg(F.collect_list(F.struct("_of", "_mean_classes", "_mean_common")).alias("_references"))


def rate(docs: DataFrame, text: str = "text", lang: str = "lang", verdict: str = "quality") -> DataFrame:
    """Add a struct with the counts, the two distances, and whether to keep the document.

    Rejected are texts of fewer than 50 words (null and empty ones too), texts
    with over half of their words in repeated three-word windows, and texts too far from every
    language's mean histograms. The distances only count where the text's own language has
    a mean: clean texts in other languages, or in an unknown one, lie far from all of them. Rows keep their other columns; one
    already named like the verdict is replaced.
    """
    described = histograms(base_counts(docs, text), text)
    sized = docs.select(text, lang).withColumn("_base", F.struct(F.size(words(text)).alias("n_words")))
    references = language_references(histograms(sized, text), lang)
    nearest = lambda own, mean: F.coalesce(F.array_min(
        F.transform("_references", lambda r: distance(F.col(own), r[mean]))), F.lit(0.0))
    base = F.col("_base")
    failed = (base["n_words"] < MIN_WORDS) | (
        100 * base["n_repeat_words"] > MAX_REPEATED_PERCENT * base["n_words"])
    rated = described.join(F.broadcast(references)).withColumns({
        "_class_distance": once(nearest("_classes", "_mean_classes")),
        "_word_distance": once(nearest("_common", "_mean_common")),
    })
    allowed = MAX_DISTANCE + SHORT_ALLOWANCE / F.sqrt(F.greatest(base["n_words"], F.lit(1)))
    known = F.coalesce(F.exists("_references", lambda r: r["_of"] == F.col(lang)), F.lit(False))
    near = ~known | (F.col("_class_distance") + F.col("_word_distance") <= allowed)
    return rated.withColumn(verdict, F.struct(
        "_base.*", failed.alias("base_failed"), F.col("_class_distance").alias("class_distance"),
        F.col("_word_distance").alias("word_distance"), (~failed & near).alias("kept"),
    )).drop("_base", "_classes", "_common", "_references", "_class_distance", "_word_distance")


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' counts, distances and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return rate(docs).select("doc_id", "quality.*")
