"""Category link statistics and the (document, category) search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.ranking import top_k


def category_counts(links: DataFrame) -> DataFrame:
    """Link rows per category string (repeats and empty names included)."""
    return links.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def name_variants(counts: DataFrame) -> DataFrame:
    """Categories whose names differ only in letter case or surrounding
    spaces: ``category_key`` (lower-cased, spaces trimmed), each spelling
    with its link rows ``n``, the number of ``spellings`` under the key and
    their ``key_links``. Keys with a single spelling are left out. The
    window runs over distinct category names, a handful per key."""
    key = Window.partitionBy("category_key")
    keyed = counts.withColumn("category_key", F.lower(F.trim(F.col("category"))))
    grouped = keyed.select(
        "category_key", "category", "n",
        F.count(F.lit(1)).over(key).alias("spellings"),
        F.sum("n").over(key).alias("key_links"),
    )
    return grouped.filter(F.col("spellings") >= 2)


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counts, k, [F.desc("n"), F.asc("category")]).select("rank", "category", "n")


def _cumulative(values: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` with how many rows hold each and how many
    hold it or less. A count column has few distinct values (at most about
    sqrt(2 * total)), so the running sum runs over a small table."""
    freq = values.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return freq.withColumn("_cum", F.sum("_c").over(w))


def lower_quantile(cum: DataFrame, col: str, p: float, total: Column) -> Column:
    """Smallest value v with at least p * total rows <= v."""
    return F.min(F.when(F.col("_cum") >= F.lit(p) * total, F.col(col)))


def _statistic_rows(df: DataFrame, names: list[str], cols: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("statistic"), F.col(c).cast("double").alias("value"))
                      for n, c in zip(names, cols)])
    return df.select(F.explode(pairs).alias("_s")).select("_s.statistic", "_s.value")


def count_summary(counts: DataFrame, col: str = "n") -> DataFrame:
    """count, mean, sample stddev, min, 25%, 50%, 75% (each the smallest value
    with at least p of the values at or below it) and max, one row each."""
    cum = _cumulative(counts, col).withColumn("_total", F.sum("_c").over(Window.partitionBy()))
    quart = cum.agg(*[lower_quantile(cum, col, p, F.col("_total")).alias(f"q{i}")
                      for i, p in enumerate([0.25, 0.5, 0.75])])
    basic = counts.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("stddev"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )
    head = _statistic_rows(basic, ["count", "mean", "stddev", "min"], ["count", "mean", "stddev", "min"])
    middle = _statistic_rows(quart, ["25%", "50%", "75%"], ["q0", "q1", "q2"])
    tail = _statistic_rows(basic, ["max"], ["max"])
    return head.unionByName(middle).unionByName(tail)


def categories_per_page(links: DataFrame) -> DataFrame:
    """pages, max, mean, exact median and sample stddev of link rows per page."""
    per_page = links.groupBy("doc_id").agg(F.count(F.lit(1)).alias("k"))
    cum = _cumulative(per_page, "k").withColumn("_pages", F.sum("_c").over(Window.partitionBy()))
    lo_rank = F.floor((F.col("_pages") + 1) / 2)
    hi_rank = F.ceil((F.col("_pages") + 1) / 2)
    lo = F.min(F.when(F.col("_cum") >= lo_rank, F.col("k")))
    hi = F.min(F.when(F.col("_cum") >= hi_rank, F.col("k")))
    median = cum.agg(((lo + hi) / 2.0).alias("median"))
    basic = per_page.agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("k").alias("max"),
        F.avg("k").alias("mean"),
        F.stddev_samp("k").alias("stddev"),
    )
    # Two one-row results side by side: stack them and take each column's value.
    stacked = basic.unionByName(median, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in ["pages", "max", "mean", "median", "stddev"]])


def approx_quartiles(counts: DataFrame, col: str = "n", accuracy: int = 10000) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch; the rank error is
    at most total / accuracy."""
    q = counts.agg(F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)).alias("p"), F.col("_q").alias("value")))
        .alias("_z")
    ).select(F.col("_z.p").alias("p"), F.col("_z.value").cast("bigint").alias("value"))


def link_pairs(links: DataFrame) -> DataFrame:
    """Distinct (doc_id, category) pairs with how many link rows repeat them."""
    return links.groupBy("doc_id", "category").agg(F.count(F.lit(1)).alias("n_links"))


def category_index(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Every document vector entry paired with each of its categories."""
    return vectors.join(link_pairs(links), "doc_id").select("doc_id", "category", "pos", "weight", "n_links")
