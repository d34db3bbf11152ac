"""Grouping the pages of the corpus into topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import topics as T
from tallyho.operators.ranking import top_k_per_group
from tallyho.operators.text import VOCABULARY_SIZE
from tallyho.plans.text import fit_page_index
from tallyho.session import output_dir
from tallyho.sources.sinks import materialize
from tallyho.sources.tables import Tables


def cluster_pages(spark: SparkSession, tables: Tables, out: str | None = None, k: int = 20) -> DataFrame:
    """The topic of every page, by its TF-IDF vector alone.

    ``<out>/means`` keeps the topics' mean vectors, to assign new pages;
    ``<out>/topics`` has each topic's size and its ten heaviest words.
    """
    folder = output_dir(spark, "cluster_pages", out)
    index = fit_page_index(spark, tables, folder)
    units = materialize(spark, T.unit_vectors(index.vectors), f"{folder}/units")
    found = materialize(spark, T.assign_topics(units, VOCABULARY_SIZE, k), f"{folder}/clusters")
    means = materialize(spark, T.topic_means(units, found), f"{folder}/means")
    named = means.join(F.broadcast(index.vocabulary.select("pos", "word")), "pos")
    heaviest = top_k_per_group(named, 10, ["cluster"], [F.desc("weight"), F.asc("word")])
    words = F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda w: w["word"])
    heaviest.groupBy("cluster", "documents").agg(words.alias("words")).write.mode("overwrite").parquet(f"{folder}/topics")
    return found
