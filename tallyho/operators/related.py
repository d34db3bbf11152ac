"""The most similar sets: for every category, the others that share most of its pages.

Categories are compared only if they share a page, but a page with very many
categories must not form all pairs of them. Such crowded pages are left out at
first. What the other pages give, and the smallest categories of each crowded
page, bounds each category's k-th best similarity from below. A category is
then searched on its crowded pages only if so few shared pages could still
reach that bound, and there only against categories of a fitting size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.ranking import top_k_per_group
from tallyho.sources.sinks import materialize

CROWDED = 64  # categories on a page


def jaccard(shared: Column, n: Column, other_n: Column) -> Column:
    return shared / (n + other_n - shared)


def _pairs(a: DataFrame, b: DataFrame, shared: int) -> DataFrame:
    """Ordered pairs of different categories on the same page, each page counting ``shared``."""
    others = b.select("doc_id", F.col("category").alias("other"))
    met = a.select("doc_id", "category").join(others, "doc_id").filter(F.col("category") != F.col("other"))
    return met.select(F.least("category", "other").alias("a"), F.greatest("category", "other").alias("b"), F.lit(shared).alias("shared"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    columns = ["shared", "jaccard"]
    return pairs.select(F.col("a").alias("category"), F.col("b").alias("other_category"), *columns).union(
        pairs.select("b", "a", *columns)
    )


def related_sets(spark: SparkSession, links: DataFrame, folder: str, k: int = 5, crowded: int = CROWDED) -> DataFrame:
    """``category, rank, other_category, shared, jaccard``: the ``k`` others with
    the highest Jaccard similarity (ties: by name), exact for any ``crowded``.

    ``links`` has ``doc_id, category``; repeated links count once. Categories
    that share no page with another have no row.
    """
    distinct = materialize(spark, links.select("doc_id", "category").distinct(), folder + "/links")
    sizes = materialize(spark, distinct.groupBy("category").agg(F.count("*").alias("n")), folder + "/sizes")
    full = materialize(spark, distinct.groupBy("doc_id").agg(F.count("*").alias("d")).filter(F.col("d") > crowded), folder + "/crowded")
    light = distinct.join(full, "doc_id", "left_anti")
    heavy = materialize(spark, distinct.join(full, "doc_id").join(sizes, "category").select("doc_id", "category", "n"), folder + "/crowded_links")
    held = materialize(spark, heavy.groupBy("category").agg(F.collect_list("doc_id").alias("pages")), folder + "/crowded_pages")

    def judged(counted: DataFrame) -> DataFrame:
        """Adds what pairs share on crowded pages, and their similarity."""
        for side in ("a", "b"):
            about = sizes.join(held, "category", "left").select(F.col("category").alias(side), F.col("n").alias(f"n_{side}"), F.col("pages").alias(f"pages_{side}"))
            counted = counted.join(about, side)
        both = F.coalesce(F.size(F.array_intersect("pages_a", "pages_b")), F.lit(0))
        both = F.when(F.col("pages_a").isNull() | F.col("pages_b").isNull(), 0).otherwise(both)
        counted = counted.select("a", "b", (F.col("shared") + both).alias("shared"), "n_a", "n_b")
        return counted.withColumn("jaccard", jaccard(F.col("shared"), F.col("n_a"), F.col("n_b"))).select("a", "b", "shared", "jaccard")

    smallest = top_k_per_group(heavy, k + 1, ["doc_id"], [F.asc("n"), F.asc("category")])
    near = _pairs(light, light, 1).union(_pairs(heavy, smallest, 0).distinct())
    # A page gives each pair in both orders: count it once.
    known = near.groupBy("a", "b").agg((F.sum("shared") / 2).cast("long").alias("shared"))
    known = materialize(spark, judged(known), folder + "/near")

    ranked = top_k_per_group(_both_ways(known), k, ["category"], [F.desc("jaccard"), F.asc("other_category")])
    bound = ranked.filter(F.col("rank") == k).select("category", F.col("jaccard").alias("bound"))
    at_most = F.size("pages")  # an unknown partner shares crowded pages only
    open_ = (
        held.join(sizes, "category").join(bound, "category", "left").withColumn("bound", F.coalesce("bound", F.lit(0.0)))
        .filter((F.col("n") > 1) & (at_most / F.col("n") >= F.col("bound")))
        .select("category", F.explode("pages").alias("doc_id"), "n", at_most.alias("most"), "bound")
    )
    others = heavy.select("doc_id", F.col("category").alias("other"), F.col("n").alias("other_n"))
    most = F.least("most", "other_n")
    fits = (F.col("category") != F.col("other")) & (jaccard(most, F.col("n"), F.col("other_n")) >= F.col("bound"))
    probed = open_.join(others, "doc_id").filter(fits).select(F.least("category", "other").alias("a"), F.greatest("category", "other").alias("b"))
    missing = probed.distinct().join(known, ["a", "b"], "left_anti").withColumn("shared", F.lit(0).cast("long"))
    every = _both_ways(known.union(judged(missing)))
    best = top_k_per_group(every, k, ["category"], [F.desc("jaccard"), F.asc("other_category")])
    return best.select("category", "rank", "other_category", "shared", "jaccard")
