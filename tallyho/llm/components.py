"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, longs).

    The component is its smallest node. Alternates the large-star and
    small-star steps (Kiveris et al., 2014): every node tells its larger, then
    its smaller neighbours about the smallest node it knows, until the graph
    is one star per component. Minima are combined before each shuffle and
    joins on a hub with very many links are plain sort-merge joins, which
    adaptive execution splits. Each step is checkpointed to shared storage.
    """
    links = (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            large.join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest)
            .filter("a <> b")
            .distinct()
            .checkpoint()
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
