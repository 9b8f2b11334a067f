"""Type-2 history ("check" strategy): close changed versions, open new ones.

One run compares the current rows of a table with the open versions of its
history on the key:

* a key with no open version opens ``[T, NULL)``;
* an open version whose tracked columns differ (null-safely, so a change to or
  from NULL counts) closes at ``T`` and a new version opens at ``T``;
* a change in an untracked column does nothing;
* a key missing from the current rows stays open.

Closed versions pass through untouched. The open versions and the current
rows meet in one full outer join; each joined row yields its one or two output
versions through ``explode`` in the same pass, so the join is computed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.functions.cleaning import md5_key, timestamp_text

def run_time_literal(run_time: dt.datetime) -> Column:
    """A run time as TIMESTAMP_NTZ, independent of any time zone."""
    return F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _opened(key: str, data_cols: Sequence[str], run_time: Column) -> Column:
    return F.struct(
        *[F.col(f"c.{c}").alias(c) for c in data_cols],
        md5_key("|", F.col(f"c.{key}"), timestamp_text(run_time)).alias("scd_id"),
        run_time.alias("updated_at"),
        run_time.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def snapshot_run(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_time: dt.datetime,
) -> DataFrame:
    """The whole history after one run at ``run_time`` over ``current``."""
    data_cols = list(current.columns)
    t = run_time_literal(run_time)
    if history is None:
        c = current.alias("c")
        return c.select(_opened(key, data_cols, t).alias("v")).select("v.*")

    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).withColumn("_h", F.lit(True))
    cur = current.withColumn("_c", F.lit(True))
    j = open_.alias("h").join(cur.alias("c"), F.col(f"h.{key}") == F.col(f"c.{key}"), "full_outer")

    has_h = F.col("h._h").isNotNull()
    has_c = F.col("c._c").isNotNull()
    changed = F.lit(False)
    for col in tracked:
        changed = changed | ~F.col(f"h.{col}").eqNullSafe(F.col(f"c.{col}"))

    kept = F.struct(
        *[F.col(f"h.{c}").alias(c) for c in data_cols],
        F.col("h.scd_id").alias("scd_id"),
        F.col("h.updated_at").alias("updated_at"),
        F.col("h.valid_from").alias("valid_from"),
        F.when(has_c & changed, t).otherwise(F.col("h.valid_to")).alias("valid_to"),
    )
    opened = _opened(key, data_cols, t)
    versions = F.filter(
        F.array(
            F.when(has_h, kept),
            F.when(has_c & (~has_h | changed), opened),
        ),
        lambda v: v.isNotNull(),
    )
    touched = j.select(F.explode(versions).alias("v")).select("v.*")
    return closed.select(*touched.columns).unionByName(touched)
