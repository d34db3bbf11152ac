"""Naive Bayes over thousands of categories.

Every category competes for every page, so scoring is a matrix product: word
counts of the pages times log-counts of the categories. Both are dealt into
blocks, and each task multiplies one block of pages with one block of
categories and keeps the best few of each page.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.ranking import top_k_per_group
from tallyho.session import ship_with_tasks

CATEGORIES = 256  # in a block, about: 256 columns of 20,000 words are 40 MB
PAGES = 4096  # in a block, about


def category_words(counts: DataFrame, links: DataFrame) -> DataFrame:
    """``category, pos, n``: how often each vocabulary word occurs in the pages of each category.

    ``counts`` has ``doc_id, pos, count``; ``links`` has distinct ``doc_id, category``.
    """
    return counts.join(links, "doc_id").groupBy("category", "pos").agg(F.sum("count").alias("n"))


def category_sizes(words: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """``category, pages, tokens`` for every category linked to one of ``pages`` (distinct ``doc_id``)."""
    linked = links.join(pages, "doc_id").groupBy("category").agg(F.count("*").alias("pages"))
    return linked.join(words.groupBy("category").agg(F.sum("n").alias("tokens")), "category")


def _best_of_block(size: int, k: int):
    def score(pages: pa.Table, categories: pa.Table) -> pa.Table:
        doc_ids, names, scores = [], [], []
        if pages.num_rows and categories.num_rows:
            categories = categories.take(pa.array(sorted(range(categories.num_rows), key=categories.column("category").to_pylist().__getitem__)))
            category = categories.column("category").to_pylist()
            gains = np.zeros((size, len(category)))
            for i, (pos, n) in enumerate(zip(categories.column("pos"), categories.column("n"), strict=True)):
                gains[pos.values.to_numpy(), i] = np.log1p(n.values.to_numpy())
            prior = categories.column("prior").to_numpy()
            per_token = np.log(categories.column("tokens").to_numpy() + float(size))
            for doc_id, pos, n in zip(pages.column("doc_id"), pages.column("pos"), pages.column("n"), strict=True):
                count = n.values.to_numpy().astype(float)
                score = prior - count.sum() * per_token + count @ gains[pos.values.to_numpy()]
                for i in np.argsort(-np.round(score, 6), kind="stable")[:k]:
                    doc_ids.append(doc_id.as_py())
                    names.append(category[i])
                    scores.append(float(score[i]))
        return pa.table({"doc_id": pa.array(doc_ids, pa.string()), "category": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return score


def likeliest_categories(counts: DataFrame, words: DataFrame, sizes: DataFrame, vocabulary: int, k: int = 3) -> DataFrame:
    """``doc_id, rank, category, score``: the ``k`` likeliest categories of each page in ``counts``.

    The score is the log of the category's share of all links, plus the log of
    each token's smoothed share of the category's tokens. Ties (to six
    decimals) go to the category that sorts first.
    """
    n_categories, links = sizes.agg(F.count("*"), F.sum("pages")).first()
    blocks = -(-n_categories // CATEGORIES)
    vectors = counts.groupBy("doc_id").agg(F.collect_list(F.struct("pos", F.col("count").alias("n"))).alias("e"))
    parts = -(-vectors.count() // PAGES)
    if not blocks or not parts:
        return counts.select("doc_id", F.lit(0).alias("rank"), F.lit("").alias("category"), F.lit(0.0).alias("score")).limit(0)

    def dealt(df: DataFrame, key: str, own: tuple[str, int], every: tuple[str, int]) -> DataFrame:
        df = df.withColumn(own[0], F.pmod(F.xxhash64(key), F.lit(own[1])).cast("int"))
        return df.withColumn(every[0], F.explode(F.sequence(F.lit(0), F.lit(every[1] - 1))))

    pages = vectors.select("doc_id", F.col("e.pos").alias("pos"), F.col("e.n").alias("n"))
    entries = words.groupBy("category").agg(F.collect_list(F.struct("pos", "n")).alias("e"))
    prior = F.log(F.col("pages") / F.lit(links)).alias("prior")
    model = entries.join(sizes, "category").select("category", F.col("e.pos").alias("pos"), F.col("e.n").alias("n"), prior, "tokens")
    page_blocks = dealt(pages, "doc_id", ("part", parts), ("block", blocks)).groupBy("part", "block")
    category_blocks = dealt(model, "category", ("block", blocks), ("part", parts)).groupBy("part", "block")
    best = page_blocks.cogroup(category_blocks).applyInArrow(_best_of_block(vocabulary, k), "doc_id string, category string, score double")
    order = [F.desc(F.round("score", 6)), F.asc("category")]
    return top_k_per_group(best, k, ["doc_id"], order).select("doc_id", "rank", "category", "score")


ship_with_tasks(sys.modules[__name__])
