"""Bounded-memory estimates: frequent words and approximate neighbours.

Frequent words use the two-pass heavy-hitter method: a word holding at least
a fraction f of all tokens holds at least f of the tokens of some partition,
so each task proposes only its locally frequent words (at most 1/f of them),
and a second pass counts just those candidates exactly.

Approximate neighbours start from champion lists: the documents in which one of a
query's heaviest words weighs most. Their scores tell which of the query's common
words no better document can do with alone, and those words' lists are not read.
"""

from __future__ import annotations

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.neighbors import ranking_score
from tallyho.operators.ranking import top_k_per_group
from tallyho.session import output_dir, ship_with_tasks
from tallyho.sources.sinks import materialize

TOTAL_MARK = "\u0000total"  # candidate row that carries a partition's token total


def _local_heavy_words(fraction: float):
    """Each task's proposals, from a summary of bounded size.

    Above ``held`` words, the count of the middle one is taken off all counts
    and words without a rest are forgotten. Every such step takes that much
    from half of ``held`` words, so ``lost`` stays below a tenth of
    ``fraction`` of the task's tokens, and no frequent word goes missing."""
    held = int(20 / fraction)

    def run(batches):
        counts: dict[str, int] = {}
        total = lost = 0
        for batch in batches:
            flat = pc.list_flatten(batch.column("tokens"))
            total += len(flat)
            if len(flat) == 0:
                continue
            vc = pc.value_counts(flat)
            for word, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[word] = counts.get(word, 0) + n
            if len(counts) > held:
                cut = sorted(counts.values(), reverse=True)[held // 2]
                counts = {w: n - cut for w, n in counts.items() if n > cut}
                lost += cut
        keep = [w for w, n in counts.items() if n + lost >= fraction * total]
        words = keep + [TOTAL_MARK]
        ns = [counts[w] for w in keep] + [total]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(ns, pa.int64())],
                                         names=["word", "local"])

    return run


def heavy_words(token_rows: DataFrame, fraction: float = 0.001, limit: int = 100) -> DataFrame:
    """Words holding at least ``fraction`` of all tokens, most frequent first
    (at most ``limit``), with exact counts as ``count_estimate``.

    ``token_rows`` has a ``tokens`` array column. A task remembers at most
    20 / ``fraction`` words between batches and proposes little more than
    1 / ``fraction`` of them."""
    spark = token_rows.sparkSession
    proposals = token_rows.select("tokens").mapInArrow(_local_heavy_words(fraction), "word string, local bigint")
    proposals = materialize(spark, proposals, output_dir(spark, "heavy-words"))
    total = proposals.filter(F.col("word") == TOTAL_MARK).agg(F.sum("local")).first()[0] or 0
    candidates = proposals.filter(F.col("word") != TOTAL_MARK).select("word").distinct()
    occ = token_rows.select(F.explode("tokens").alias("word"))
    exact = occ.join(candidates, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("count_estimate"))
    frequent = exact.filter(F.col("count_estimate") >= F.lit(fraction * total))
    return frequent.orderBy(F.desc("count_estimate"), F.asc("word")).limit(limit)


def champion_candidates(vectors: DataFrame, queries: DataFrame, words: int, champions: int) -> DataFrame:
    """``query_id, doc_id``: for each of a query's ``words`` heaviest words, the
    ``champions`` documents in which the word weighs most. A query has at most
    ``words * champions`` candidates, however large the index is."""
    heaviest = top_k_per_group(queries, words, ["query_id"], [F.desc("weight"), F.asc("pos")]).select("query_id", "pos")
    asked = vectors.join(heaviest.select("pos").distinct(), "pos", "left_semi")
    lists = top_k_per_group(asked, champions, ["pos"], [F.desc("weight"), F.asc("doc_id")]).select("pos", "doc_id")
    return heaviest.join(lists, "pos").select("query_id", "doc_id").distinct()


def candidate_scores(vectors: DataFrame, queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """``query_id, doc_id, score``: the dot products of the given pairs that share a word."""
    wanted = queries.select("query_id", "pos", F.col("weight").alias("_qw"))
    return (
        vectors.join(candidates, "doc_id")
        .join(wanted, ["query_id", "pos"])
        .groupBy("query_id", "doc_id")
        .agg(F.sum(F.col("weight") * F.col("_qw")).alias("score"))
    )


def words_to_follow(vectors: DataFrame, queries: DataFrame, scores: DataFrame, k: int, margin: float) -> DataFrame:
    """``query_id, pos``: the query words of which every document must have one to
    score more than ``margin`` times the query's k-th best of ``scores``.

    The commonest words are left out, as many as cannot add up to that score even
    in a document where each has its highest weight. With fewer than ``k`` scores
    no word is left out."""
    kth = top_k_per_group(scores, k, ["query_id"], [F.desc("score")]).filter(F.col("rank") == k)
    known = vectors.groupBy("pos").agg(F.max("weight").alias("highest"), F.count("*").alias("documents"))
    asked = queries.join(F.broadcast(known), "pos").join(kth.select("query_id", F.col("score").alias("beat")), "query_id", "left")
    commonest = Window.partitionBy("query_id").orderBy(F.desc("documents"), "pos")  # at most one row a vocabulary word
    reached = F.sum(F.col("weight") * F.col("highest")).over(commonest)
    return asked.withColumn("reached", reached).filter(F.col("reached") > margin * F.coalesce("beat", F.lit(0.0))).select("query_id", "pos")


def approx_knn_neighbors(vectors: DataFrame, links: DataFrame, queries: DataFrame, folder: str, k: int = 10,
                         words: int = 16, champions: int = 20, margin: float = 1.0) -> DataFrame:
    """Per query, the k best (document, category) link rows with a positive score,
    ranked as the exact search ranks them.

    The champions of a query's heaviest words give it a score to beat. Then all
    documents with one of the words that are needed for ``margin`` times that
    score are looked at, however many there are. A document is missed only if its
    score lies between the score to beat and ``margin`` times it: 1 misses none,
    more is faster. First scores are written under ``folder``."""
    spark = vectors.sparkSession
    index_vectors = vectors.join(links.select("doc_id").distinct(), "doc_id", "left_semi")
    first = candidate_scores(index_vectors, queries, champion_candidates(index_vectors, queries, words, champions))
    first = materialize(spark, first, f"{folder}/champions")
    follow = words_to_follow(index_vectors, queries, first, k, margin)
    others = index_vectors.join(follow, "pos").select("query_id", "doc_id").distinct()
    others = others.join(first, ["query_id", "doc_id"], "left_anti")
    scores = first.unionByName(candidate_scores(index_vectors, queries, others))
    order = [F.desc(ranking_score(F.col("score"))), F.asc("doc_id")]
    best_docs = top_k_per_group(scores, k, ["query_id"], order).drop("rank")
    rows = best_docs.join(links.select("doc_id", "category"), "doc_id")
    return top_k_per_group(rows, k, ["query_id"], [*order, F.asc("category")]).select(
        "query_id", "rank", "doc_id", "category", "score"
    )


ship_with_tasks(sys.modules[__name__])
