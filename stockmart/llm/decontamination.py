"""Benchmark decontamination that also finds questions with other names and numbers.

Texts become templates: numbers, units and names turn into typed placeholders,
other words are lower-cased, punctuation goes. Windows of template words are
hash-joined with those of the benchmark. A match only counts where the slots
agree: along one alignment, each number or name of the benchmark item must
stand for the same value in the document throughout.

Each text has two templates. In the first, every word has its own place and a
capital that opens a sentence is no name. In the second it is one, and names or
numbers of several words take one place, so that 'Anna' can stand for 'Julia
Roberts'. Windows that are mostly slots fit too much; they are joined by their
words as they are.

Everything is DataFrame expressions; the benchmark's windows are broadcast only
when they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm.text import keyed, once, words

WINDOW = 8  # a power of two
ENOUGH = 13  # matching words that give an item away, or half of a shorter item
MAX_SLOTS = 4  # in a window that is joined by its template
BROADCAST_WINDOWS = 2_000_000  # 16 bytes each
NUMBER, UNIT, NAME, OPENING = 1, 2, 3, 4

_GERMAN_ONES = ["ein", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"]
_GERMAN_TENS = ["zwanzig", "dreißig", "vierzig", "fünfzig", "sechzig", "siebzig", "achtzig", "neunzig"]
# Without the words that are articles too, such as un and eine.
NUMBER_WORDS = sorted({
    *"""zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split(),
    *"""null eins zehn elf zwölf dreizehn vierzehn fünfzehn sechzehn siebzehn achtzehn neunzehn hundert tausend million
    millionen milliarde milliarden""".split(), *_GERMAN_ONES[1:], *_GERMAN_TENS,
    *[f"{one}und{ten}" for one in _GERMAN_ONES for ten in _GERMAN_TENS],
    *[f"{one}{many}" for one in _GERMAN_ONES for many in ("hundert", "tausend")],
    *"""zéro deux trois quatre cinq six sept huit neuf dix onze douze treize quatorze quinze seize vingt vingts trente
    quarante cinquante soixante septante huitante nonante cent cents mille million millions milliard milliards""".split(),
    *"""cero uno dos tres cuatro cinco seis siete ocho nueve diez once doce trece catorce quince dieciséis diecisiete
    dieciocho diecinueve veinte veintiuno veintiún veintidós veintitrés veinticuatro veinticinco veintiséis veintisiete
    veintiocho veintinueve treinta cuarenta cincuenta sesenta setenta ochenta noventa cien ciento doscientos trescientos
    cuatrocientos quinientos seiscientos setecientos ochocientos novecientos mil millón millones""".split(),
} - {"cents"})
UNITS = ["mm", "cm", "m", "km", "g", "kg", "l", "ml", "inch", "inches", "feet", "miles", "metres", "meters",
         "pounds", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "years",
         "cents", "dollars", "euros", "percent", "%", "$", "€"]


def plain_words(text: Column | str) -> Column:
    """The words without punctuation; a ^ marks capitals that only open a sentence."""
    text = F.col(text) if isinstance(text, str) else text
    marked = F.regexp_replace(F.replace(text, F.lit("^"), F.lit(" ")), r"(^\s*|[.!?][\s\"')]+|\n\s*)(\p{Lu})", "$1^$2")
    for sign in "%$€":
        marked = F.replace(marked, F.lit(sign), F.lit(f" {sign} "))
    parts = F.split(marked, r"[^\p{L}\p{M}\p{N}.,:%$€^]+|[.,:](?!\p{Nd})|(?<!\p{Nd})[.,:]")
    return F.array_remove(F.coalesce(parts, F.array().cast("array<string>")), "")


def bare(word: Column) -> Column:
    """The word in lower case and without its mark."""
    return F.lower(F.ltrim(word, F.lit("^")))


def template(word: Column, small: Column) -> Column:
    """NUMBER, UNIT or NAME; the hash of any other word. ``small`` is the bare word."""
    ordinary = (word >= "a") & (word < "{") & ~small.isin(NUMBER_WORDS + UNITS)  # most words, told without patterns
    return (
        F.when(ordinary, F.xxhash64(small))
        .when(word.rlike(r"^\p{Nd}") | small.isin(NUMBER_WORDS), F.lit(NUMBER))
        .when(small.isin(UNITS), F.lit(UNIT))
        .when(word.rlike(r"^\p{Lu}\p{Ll}"), F.lit(NAME))
        .otherwise(F.xxhash64(small))
    )


def _is_slot(code: Column) -> Column:
    return code.between(NUMBER, NAME)


def with_templates(texts: DataFrame, text: str) -> DataFrame:
    """Add ``_words``, ``_plain`` (the first template), and ``_joined`` with ``_places`` (the second, and where its words begin)."""
    named = F.zip_with("_plain", "_words", lambda code, word: F.when(
        ~_is_slot(code) & word.startswith("^"), F.lit(OPENING)).otherwise(code))
    before = lambda i: F.coalesce(F.get("_named", i - 1), F.lit(0))
    goes_on = lambda code, i: _is_slot(code) & F.when(code == NAME, before(i).isin(NAME, OPENING)).when(
        code == NUMBER, (before(i) == NUMBER) & ~F.get("_words", i).rlike(r"^\p{Nd}")).otherwise(False)
    places = F.filter(F.transform("_named", lambda code, i: F.when(~goes_on(code, i), i)), lambda i: i.isNotNull())
    joined = F.transform(F.filter("_named", lambda code, i: ~goes_on(code, i)),
                         lambda code: F.when(code == OPENING, F.lit(NAME)).otherwise(code))
    return (
        texts.withColumn("_words", once(plain_words(text)))
        .withColumn("_small", once(F.transform("_words", bare)))
        .withColumn("_plain", once(F.zip_with("_words", "_small", template)))
        .withColumn("_named", once(named))
        .withColumn("_places", once(places))
        .withColumn("_joined", once(joined)).drop("_named")
    )


def _count_windows(codes: str) -> Column:
    return F.greatest(F.size(codes) - (WINDOW - 1), F.lit(0))


def _with_window_hashes(texts: DataFrame, codes: str, name: str, seed: int) -> DataFrame:
    """Add the hash of each window: neighbours are hashed in pairs, then pairs of pairs, up to the whole window."""
    found, width = texts.withColumn(name, F.col(codes)), 1
    while width < WINDOW:
        pair = (lambda a, b: F.xxhash64(a, b)) if 2 * width < WINDOW else (lambda a, b: F.xxhash64(a, b, F.lit(seed)))
        found = found.withColumn(name, once(F.zip_with(name, F.slice(name, width + 1, F.size(name)), pair)))
        width *= 2
    return found.withColumn(name, F.slice(name, F.lit(1), _count_windows(codes)))


def _crowded_starts() -> Column:
    """Where windows with more than ``MAX_SLOTS`` slots start: they begin up to the first of so many slots and end from the last on."""
    last = F.size("_words") - WINDOW
    begin = lambda at, k: F.greatest(F.get("_slots", k + MAX_SLOTS) - WINDOW + 1, F.lit(0))
    near = F.filter(F.transform("_slots", lambda at, k: F.struct(begin(at, k).alias("a"), F.least(at, last).alias("b"))),
                    lambda p: p["a"] <= p["b"])
    return F.array_distinct(F.flatten(F.transform(near, lambda p: F.sequence(p["a"], p["b"]))))


def template_windows(texts: DataFrame, text: str, keep: list[str], asked: bool = False) -> DataFrame:
    """One row for each window: the ``keep`` columns, ``joined`` (of the second template), ``at`` and ``window`` (its hash).

    Crowded windows come by their words; those of the benchmark (``asked``) by nothing else.
    """
    slots = F.filter(F.transform("_plain", lambda code, i: F.when(_is_slot(code), i)), lambda i: i.isNotNull())
    found = with_templates(texts, text).withColumn("_slots", once(slots)).withColumn("_crowded", once(_crowded_starts()))
    found = _with_window_hashes(_with_window_hashes(found, "_plain", "_first", 1), "_joined", "_second", 2)
    hashes = [F.col("_first"), F.col("_second")]
    if asked:
        few = lambda codes: lambda h, at: F.when(
            F.size(F.filter(F.slice(codes, at + 1, WINDOW), _is_slot)) <= MAX_SLOTS, h)
        hashes = [F.transform(h, few(codes)) for h, codes in zip(hashes, ("_plain", "_joined"))]
    by_words = F.transform("_crowded", lambda at: F.xxhash64(F.slice("_small", at + 1, WINDOW)))
    # Only hashes become rows; what else a row needs follows from its position, for the few that match.
    every = found.select(
        *keep, "_crowded", _count_windows("_plain").alias("_n_first"), _count_windows("_joined").alias("_n_second"),
        once(F.concat(*hashes, by_words)).alias("_hashes"))
    second, rest = F.col("_n") - F.col("_n_first"), F.col("_n") - F.col("_n_first") - F.col("_n_second")
    return every.select("*", F.posexplode("_hashes").alias("_n", "window")).where("window is not null").select(
        *keep, ((second >= 0) & (rest < 0)).alias("joined"),
        F.when(second < 0, F.col("_n")).when(rest < 0, second).otherwise(F.get("_crowded", rest)).alias("at"), "window")


def _tokens(joined: str) -> Column:
    """Template code, words and place of each word of the template that ``joined`` names."""
    until = lambda n: F.coalesce(F.get("_places", n + 1), F.size("_words"))
    value = lambda at, end: F.array_join(F.transform(F.slice("_words", at + 1, end - at), bare), " ")
    return F.when(F.col(joined), F.transform("_places", lambda at, n: F.struct(
        F.get("_joined", n).alias("code"), value(at, until(n)).alias("value"), at.alias("at")))).otherwise(
        F.transform("_plain", lambda code, n: F.struct(
            code.alias("code"), bare(F.get("_words", n)).alias("value"), n.alias("at"))))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each benchmark item and alignment found in a document.

    Columns: ``_id`` and ``_hash`` (see ``keyed``), the document key, the item,
    the first matching word and the number of matching words. Null and short texts match
    nothing; items of fewer than 8 words are too short to tell and are not searched.
    """
    items = benchmark.select(F.col(item).alias("_item"), F.col(item_text).alias("_asked")).where(
        "_asked is not null").distinct()
    asked = template_windows(items, "_asked", ["_item"], asked=True).select("_item", F.col("at").alias("_asked_at"), "window")
    asked = F.broadcast(asked) if asked.count() <= BROADCAST_WINDOWS else asked
    slim = keyed(docs.select(key, text), key, text)
    joined = template_windows(slim, text, ["_id", "_hash"]).join(asked, "window")
    aligned = joined.groupBy("_id", "_hash", "_item", "joined", (F.col("at") - F.col("_asked_at")).alias("shift")).agg(
        F.min("_asked_at").alias("start"), F.max("_asked_at").alias("end"),
        F.count_distinct("_asked_at").alias("n"))
    forms = items.withColumn("joined", F.explode(F.array(F.lit(False), F.lit(True))))
    asked_tokens = with_templates(forms, "_asked").select("_item", "joined", once(_tokens("joined")).alias("_item_tokens"))
    matching = F.least(F.col("end") - F.col("start") + WINDOW, F.col("n") * WINDOW)
    enough = F.least(F.lit(ENOUGH), F.greatest(F.lit(WINDOW), F.ceil(F.size("_item_tokens") / 2)))
    long_enough = aligned.join(asked_tokens, ["_item", "joined"]).where(matching >= enough)
    with_tokens = with_templates(
        long_enough.join(slim.dropDuplicates(["_id", "_hash"]), ["_id", "_hash"]), text).withColumn(
        "_tokens", once(_tokens("joined")))
    pairs = F.filter(
        F.transform(F.sequence("start", F.col("end") + WINDOW - 1), lambda i: F.struct(
            F.get("_item_tokens", i).alias("a"), F.get("_tokens", i + F.col("shift")).alias("b"))),
        lambda p: _is_slot(p["a"]["code"]) & (p["a"]["code"] == p["b"]["code"]))
    slots = with_tokens.withColumn("_slots", once(F.array_distinct(F.transform(pairs, lambda p: F.struct(
        p["a"]["value"].alias("a"), p["b"]["value"].alias("b"))))))
    one_value_each = F.size("_slots") == F.size(F.array_distinct("_slots.a"))
    return slots.where(one_value_each).groupBy(
        "_id", "_hash", key, F.col("_item").alias(item),
        F.get("_tokens", (F.col("start") + F.col("shift")).cast("int"))["at"].alias("first_word")).agg(
        F.max(matching).alias("matching_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = benchmark_matches(docs, benchmark, key, text).select("_id", "_hash").distinct()
    return keyed(docs, key, text).join(found, ["_id", "_hash"], "left_anti").drop("_id", "_hash")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, where it starts and how many words match."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_matches(docs, benchmark).drop("_id", "_hash")
