"""Connected components of a graph given as links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.llm.text import lookup
from stockmart.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): each linked node with the smallest node it can reach, as (node, component).

    Every step points each node's neighbours to the smallest of them, first
    larger neighbours, then smaller ones, until all links of a component point
    to one node. The number of steps grows with the logarithm of the longest
    chain. Each step's links go to the shared checkpoint folder, so a lost
    executor costs no more than the running step.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    for _ in count():
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = lookup(both, least, ["a"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = lookup(larger, least, ["a"]).where("b != m").select("b", F.col("m"))
        edges = smaller.union(least).toDF("a", "b").distinct().checkpoint()
