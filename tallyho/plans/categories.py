"""Category-link jobs: parsing, counts, summaries and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import categories as C
from tallyho.operators import tagging
from tallyho.operators import text as X
from tallyho.operators.importance import link_importance
from tallyho.operators.related import related_sets
from tallyho.plans.text import fit_page_index, fit_page_vocabulary
from tallyho.session import output_dir
from tallyho.sources.sinks import materialize
from tallyho.sources.links import parse_links, parse_links_csv
from tallyho.sources.tables import Tables, read_table

LINKS = "category_lines"


def _links(spark: SparkSession, tables: Tables) -> DataFrame:
    return parse_links(read_table(spark, tables, LINKS))


def parse_category_links(spark: SparkSession, tables: Tables) -> DataFrame:
    return _links(spark, tables)


def read_category_csv(spark: SparkSession, tables: Tables) -> DataFrame:
    return parse_links_csv(read_table(spark, tables, LINKS))


def category_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    return C.category_counts(_links(spark, tables))


def category_name_variants(spark: SparkSession, tables: Tables) -> DataFrame:
    """Link counts of categories spelled in several ways (case, surrounding
    spaces), to size the duplicates a case-blind count would merge."""
    return C.name_variants(C.category_counts(_links(spark, tables)))


def category_count_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    return C.count_summary(C.category_counts(_links(spark, tables)))


def top_categories(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    return C.top_categories(C.category_counts(_links(spark, tables)), k)


def categories_per_page_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    return C.categories_per_page(_links(spark, tables))


def approx_category_count_quartiles(spark: SparkSession, tables: Tables) -> DataFrame:
    return C.approx_quartiles(C.category_counts(_links(spark, tables)))


def category_index(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    index = fit_page_index(spark, tables, output_dir(spark, "category_index", out))
    return C.category_index(index.vectors, _links(spark, tables))


def _named_links(spark: SparkSession, tables: Tables) -> DataFrame:
    return _links(spark, tables).filter(F.col("category") != "").select("doc_id", "category").distinct()


def related_categories(spark: SparkSession, tables: Tables, out: str | None = None, k: int = 5) -> DataFrame:
    """For every category the ``k`` others that share the most pages relative to
    their size (Jaccard similarity), to spot overlapping categories."""
    return related_sets(spark, _named_links(spark, tables), output_dir(spark, "related_categories", out), k)


def page_category_importance(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """How central every page and category is in the link file; links from important neighbours weigh more."""
    links = _named_links(spark, tables).withColumnRenamed("doc_id", "page")
    folder = output_dir(spark, "page_category_importance", out)
    return link_importance(spark, materialize(spark, links, folder + "/named"), folder)


def tag_uncategorised_pages(spark: SparkSession, tables: Tables, out: str | None = None, k: int = 3) -> DataFrame:
    """The ``k`` likeliest categories of every page that has none, by naive Bayes
    over the words of the pages that have some.

    The statistics are written to ``<out>/category_words`` (category, pos, n) and
    ``<out>/categories`` (category, pages, tokens), for tagging later pages."""
    folder = output_dir(spark, "tag_uncategorised_pages", out)
    bag, vocabulary = fit_page_vocabulary(spark, tables, folder)
    counts = materialize(spark, X.term_counts(bag, vocabulary), folder + "/term_counts")
    links = materialize(spark, _named_links(spark, tables), folder + "/links")
    words = materialize(spark, tagging.category_words(counts, links), folder + "/category_words")
    sizes = tagging.category_sizes(words, links, counts.select("doc_id").distinct())
    sizes = materialize(spark, sizes, folder + "/categories")
    untagged = counts.join(links, "doc_id", "left_anti")
    return tagging.likeliest_categories(untagged, words, sizes, vocabulary.count(), k)
