"""Data-quality checks. Each returns the offending rows; a check passes when there are none.

* ``not_null``: one failure per row whose column is NULL.
* ``unique``: one failure per non-NULL value that occurs more than once.
* ``relationships``: one failure per child row whose non-NULL value is missing
  from the parent column (an anti join against the parent's distinct values).
* ``accepted_values``: one failure per distinct non-NULL value outside the list.

The ``*_count`` forms return a one-row DataFrame with the failure count, so
many checks can be unioned and evaluated by a single action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def unique_failures(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Repeated non-NULL values (or combinations) with their number of occurrences."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = df
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    return (
        present.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def relationship_failures(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()
    ).distinct()
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def accepted_values_failures(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _count(failures: DataFrame) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures"))


def not_null_count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))


def unique_count(df: DataFrame, col: str) -> DataFrame:
    return _count(unique_failures(df, col))


def relationship_count(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Failures of a relationship, from the rows counted per value before they meet the parent."""
    counted = child.groupBy(col).agg(F.count("*").alias("_rows"))
    return relationship_failures(counted, col, parent, parent_col).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def accepted_values_count(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return _count(accepted_values_failures(df, col, values))
