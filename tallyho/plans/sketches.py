"""Approximate jobs for inputs too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import sketches as K
from tallyho.operators import text as X
from tallyho.plans.search import _index, _queries
from tallyho.plans.text import _parsed
from tallyho.session import output_dir
from tallyho.sources.links import parse_links
from tallyho.sources.tables import Tables, read_table

MARGIN = 1.2


def approx_top_words(spark: SparkSession, tables: Tables, fraction: float = 0.001, limit: int = 100) -> DataFrame:
    """Up to ``limit`` most frequent words, every word above ``fraction`` of
    all tokens included and none below it, each count exact."""
    return K.heavy_words(X.tokenize(_parsed(spark, tables)), fraction, limit)


def approx_knn_neighbors(spark: SparkSession, tables: Tables, k: int = 10, margin: float = MARGIN) -> DataFrame:
    """The ``k`` nearest index rows of every query; documents scoring up to ``margin``
    times the first candidates' k-th best may be missed."""
    index = _index(spark, tables, "approx_knn_neighbors")
    links = parse_links(read_table(spark, tables, "category_lines"))
    folder = output_dir(spark, "approx_knn_neighbors")
    return K.approx_knn_neighbors(index.vectors, links, _queries(spark, tables, index), folder, k, margin=margin)
