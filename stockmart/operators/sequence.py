"""Gap-free row numbers 1..N in a total order, read off the positions of rows in sorted files.

A global ``row_number()`` would move every row into one task. Instead the rows
are written once, sorted: range partitioning by all order columns gives each
task the rows between two bounds, and each task writes its rows in order. A
row's number is then the number of rows in earlier files plus its position in
its own file, which Parquet readers know. Reading the numbers costs no shuffle
and no further sort, and what made the rows is not computed again.

The ranges follow the whole order, not its first column alone, so rows that
share a frequent leading key are still spread over tasks, and text keys and
NULLs are ranged like numbers. The numbers depend only on the order and not on
how many files there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.session import fresh_workdir

_FILE = "_seq_file"
_ROW = "_seq_row"
_BEFORE = "_seq_before"


def with_sequence(df: DataFrame, id_col: str, order: Sequence[str], folder: str | None = None) -> DataFrame:
    """``df`` with ``id_col`` (BIGINT) numbering its rows 1..N by ``order`` (ascending, NULLs last).

    The sorted rows are written to ``folder``, which must be new and must stay
    as long as the result is read; by default it lies in the session's shared
    checkpoint folder.
    """
    rows = _sorted_rows(df, order, folder)
    return rows.join(_in_earlier_files(rows, F.count("*")), _FILE).withColumn(
        id_col, F.col(_BEFORE) + F.col(_ROW) + 1).drop(_FILE, _ROW, _BEFORE)


def with_total_before(
    df: DataFrame, total_col: str, value: str, order: Sequence[str], folder: str | None = None
) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows before each row by ``order``, 0 for the first.

    Rows are written as for :func:`with_sequence`; each file is summed up on its own, starting
    from the total of the files before it.
    """
    rows = _sorted_rows(df, order, folder)
    earlier = Window.partitionBy(_FILE).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
    here = F.coalesce(F.sum(value).over(earlier), F.lit(0))
    return rows.withColumn(total_col, here).join(_in_earlier_files(rows, F.sum(value)), _FILE).withColumn(
        total_col, F.col(total_col) + F.col(_BEFORE)).drop(_FILE, _ROW, _BEFORE)


def _sorted_rows(df: DataFrame, order: Sequence[str], folder: str | None) -> DataFrame:
    """The rows written in order and read back, each with its file and its position there."""
    folder = folder or fresh_workdir(df.sparkSession, "sorted")
    by = [F.col(c).asc_nulls_last() for c in order]
    df.repartitionByRange(*by).sortWithinPartitions(*by).write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(
        "*", F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_ROW))


def _in_earlier_files(rows: DataFrame, amount: Column) -> DataFrame:
    """For each file, the amount in the files before it: one small row per task that wrote them.

    Files are in order of their task's number; a task that wrote several named them in order.
    """
    sums = rows.groupBy(_FILE).agg(amount.alias(_BEFORE))
    files = sorted(sums.where(F.col(_BEFORE).isNotNull()).collect(), key=lambda f: (int(f[0].split("-")[1]), f[0]))
    before = [(f[0], total - f[1]) for f, total in zip(files, accumulate(f[1] for f in files))]
    return F.broadcast(rows.sparkSession.createDataFrame(before, sums.schema))
