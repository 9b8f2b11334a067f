"""Approximate statistics with stated error bounds.

These use Spark's mergeable sketches, which combine map-side and keep a fixed
memory per group however large the group is:

* distinct counts: the DataSketches HyperLogLog sketch (``hll_sketch_agg``)
  with 2^14 buckets, a relative standard error near 0.8%, so estimates stay
  well within 5%; it starts in a compact list mode, so small groups are cheap
  and exact;
* percentiles: the Greenwald-Khanna quantile summary (``percentile_approx``)
  with accuracy 10,000, a rank error of at most 0.01% of the group.

Heavy hitters need no sketch: summing units per product is a combinable
aggregate, exact, and already reduced per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HLL_LG_K = 14
PERCENTILE_ACCURACY = 10_000


def approx_stores_supplied(receipts: DataFrame) -> DataFrame:
    """Estimated distinct stores and exact line count per vendor, product and order date."""
    return receipts.groupBy("vendor_id", "product_id", "po_date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("store_id", HLL_LG_K)), F.lit(0))
        .cast("double").alias("stores_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def lead_time_percentiles(receipts: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile lead time (days, signed) per vendor."""
    lead = F.datediff("receiving_date", "po_date")
    return (
        receipts.withColumn("_lead", lead)
        .where(F.col("_lead").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.percentile_approx("_lead", [0.5, 0.9], PERCENTILE_ACCURACY).alias("q"),
        )
        .select(
            "vendor_id",
            "lines",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
        )
    )


def sales_heavy_hitters(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all units sold, with their units and share.

    The total is a scalar subquery, computed once.
    """
    per_product = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    )
    total = sales.agg(F.sum(F.col("quantity").cast("bigint"))).scalar()
    return (
        per_product.withColumn("total", total)
        .where(F.col("units") >= F.lit(share) * F.col("total"))
        .select(
            "product_id",
            F.col("units").cast("double").alias("units_estimate"),
            (F.col("units") / F.col("total")).alias("share_estimate"),
        )
    )


def _sketchable(df: DataFrame, c: str):
    """Integers go into the sketch as they are, all else as text behind a fixed sign:
    the sketch would leave out empty text."""
    if isinstance(df.schema[c].dataType, (T.IntegerType, T.LongType)):
        return F.col(c)
    return F.concat(F.lit("="), F.col(c).cast("string"))


def distinct_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL values per column and the exact row count, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), HLL_LG_K)), F.lit(0))
        .alias(f"d_{c}")
        for c in df.columns
    ]
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("d")) for c in df.columns]
    )
    return df.agg(*aggs).select(F.col("_rows").alias("row_count"), F.explode(rows).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        F.col("c.d").cast("double").alias("distinct_estimate"),
        "row_count",
    )


def raw_distinct_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [distinct_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
