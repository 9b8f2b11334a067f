"""Column expressions and joins that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SALTS = 8


def words(text: Column | str) -> Column:
    """The words of a text: runs without blanks, tabs or line ends. Null gives no words."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def once(value: Column | str) -> Column:
    """The same value, computed once for each row.

    Spark copies deterministic expressions into the filters and lambdas that
    read them, where they would run again for every use or even every element.
    """
    return F.when(F.monotonically_increasing_id() >= 0, F.col(value) if isinstance(value, str) else value)


def ascii_lower(text: Column | str) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def word_hashes(found: Column) -> Column:
    """A 64-bit hash of each word of an array."""
    return F.transform(found, lambda w: F.xxhash64(w))


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left",
           salts: int = SALTS) -> DataFrame:
    """Join ``rows`` to a smaller ``table`` with unique keys, however uneven the keys of ``rows`` are.

    Each table row is repeated for every salt, and each of ``rows`` takes one salt,
    so the rows of one frequent key are spread over that many tasks.
    """
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    copies = table.withColumn("_salt", F.explode(F.array(*map(F.lit, range(salts)))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``_id`` and ``_hash``, which together name a row by its key and text.

    Rows that agree in both are repeats of one document and are treated alike.
    """
    return docs.withColumns({
        "_id": F.coalesce(F.col(key).cast("string"), F.lit("")),
        "_hash": F.xxhash64(F.coalesce(F.col(text), F.lit(""))),
    })
