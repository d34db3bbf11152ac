"""Page-corpus jobs: parsing, tokens, word counts, vocabulary, TF, IDF, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import phrases
from tallyho.operators import text as X
from tallyho.operators.ranking import top_k
from tallyho.session import output_dir
from tallyho.sources.sinks import materialize
from tallyho.sources.tables import Tables, read_path, read_table, spread
from tallyho.sources.tagged import dropped_tagged_lines, parse_tagged_lines

PAGES = "page_lines"


def _page_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    return spread(read_table(spark, tables, PAGES), spark)


def _parsed(spark: SparkSession, tables: Tables) -> DataFrame:
    return parse_tagged_lines(_page_lines(spark, tables))


def fit_page_index(spark: SparkSession, tables: Tables, folder: str, rule: X.TokenRule = X.keep_all,
                   size: int = X.VOCABULARY_SIZE) -> X.TextIndex:
    """Vocabulary, TF, IDF and TF-IDF of the page corpus, written under ``folder``.
    N, the idf numerator, counts every page line, invalid ones too."""
    lines = _page_lines(spark, tables)
    n_lines = lines.count()
    return X.fit_index(spark, parse_tagged_lines(lines), n_lines, folder, size=size, rule=rule)


def fit_page_vocabulary(spark: SparkSession, tables: Tables, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bag of words and vocabulary of the page corpus, written under ``folder``."""
    return X.fit_vocabulary(spark, _parsed(spark, tables), folder)


def parse_tagged_documents(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Parsed ``line_id, doc_id, text`` written to ``<out>/documents``."""
    folder = output_dir(spark, "parse_tagged_documents", out)
    return materialize(spark, _parsed(spark, tables), folder + "/documents")


def parse_tagged_documents_from_path(spark: SparkSession, source: str, out: str) -> DataFrame:
    return materialize(spark, parse_tagged_lines(read_path(spark, source)), out.rstrip("/") + "/documents")


def page_line_report(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Line, parse and id statistics of the corpus; dropped lines are written
    to ``<out>/quarantine``."""
    folder = output_dir(spark, "page_line_report", out)
    lines = read_table(spark, tables, PAGES)
    dropped_tagged_lines(lines).write.mode("overwrite").parquet(folder + "/quarantine")
    parsed = parse_tagged_lines(lines)
    per_id = parsed.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum((F.col("text") == "").cast("int")).alias("_empty"),
    )
    stats = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("parsed"),
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("_rows") >= 2, True)).alias("shared_ids"),
        F.coalesce(F.sum("_empty"), F.lit(0)).cast("bigint").alias("empty_texts"),
    )
    total = lines.agg(F.count(F.lit(1)).alias("lines"))
    stacked = total.unionByName(stats, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for c in ["lines", "parsed", "documents", "shared_ids", "empty_texts"]])
    return row.select(
        "lines", "parsed", (F.col("lines") - F.col("parsed")).alias("dropped"), "documents", "shared_ids", "empty_texts"
    )


def tokenize_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    return X.tokenize(_parsed(spark, tables)).select("line_id", "doc_id", "tokens")


def word_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    occ = X.occurrences(_parsed(spark, tables))
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    best = top_k(word_counts(spark, tables), k, [F.desc("count"), F.asc("word")])
    return best.select("rank", "word", "count")


def characteristic_phrases(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Two-word phrases whose words stand together far more often than by chance.

    The counts of all pairs are kept in ``<out>/pairs``."""
    folder = output_dir(spark, "characteristic_phrases", out)
    counts = materialize(spark, phrases.pair_counts(X.tokenize(_parsed(spark, tables))), folder + "/pairs")
    return phrases.characteristic_phrases(counts, read_table(spark, tables, "stop_words"))


def build_vocabulary(spark: SparkSession, tables: Tables, out: str | None = None,
                     size: int = X.VOCABULARY_SIZE) -> DataFrame:
    """The numbered vocabulary, written to ``<out>/vocabulary``."""
    folder = output_dir(spark, "build_vocabulary", out)
    _, vocab = X.fit_vocabulary(spark, _parsed(spark, tables), folder, size)
    return vocab


def vocabulary_tail(spark: SparkSession, tables: Tables, k: int = 20) -> DataFrame:
    vocab = build_vocabulary(spark, tables)
    return top_k(vocab, k, [F.desc("pos")]).select("pos", "word", "count")


def _tf(spark: SparkSession, tables: Tables, job: str) -> tuple[DataFrame, DataFrame]:
    folder = output_dir(spark, job)
    bag, vocab = X.fit_vocabulary(spark, _parsed(spark, tables), folder)
    return X.term_counts(bag, vocab), vocab


def term_frequency(spark: SparkSession, tables: Tables) -> DataFrame:
    counts, _ = _tf(spark, tables, "term_frequency")
    return X.term_frequency(counts)


def term_presence(spark: SparkSession, tables: Tables) -> DataFrame:
    counts, _ = _tf(spark, tables, "term_presence")
    return counts.select("doc_id", "pos", F.lit(1).alias("present"))


def document_positions(spark: SparkSession, tables: Tables) -> DataFrame:
    counts, _ = _tf(spark, tables, "document_positions")
    return X.document_positions(counts)


def inverse_document_frequency(spark: SparkSession, tables: Tables) -> DataFrame:
    index = fit_page_index(spark, tables, output_dir(spark, "inverse_document_frequency"))
    return index.idf


def tf_idf(spark: SparkSession, tables: Tables) -> DataFrame:
    return fit_page_index(spark, tables, output_dir(spark, "tf_idf")).vectors


def build_tfidf_index(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Fit the search index and write it: ``<out>/vocabulary``, ``<out>/idf``
    and ``<out>/vectors`` (plus the intermediate bag and tf tables)."""
    return fit_page_index(spark, tables, output_dir(spark, "build_tfidf_index", out)).vectors


def build_tfidf_index_from_path(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """``build_tfidf_index`` over one corpus path (Parquet lines or text files)."""
    return fit_page_index(spark, {PAGES: corpus}, out.rstrip("/")).vectors


def export_vector_lines(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Dense ``doc_id,v0,...`` lines of every TF-IDF vector, written as text to ``<out>/lines``.

    A line is some 80 KB long, mostly zeros. So only the sparse vectors are kept as
    a table: the returned lines are made from them again, one at a time, because
    a columnar reader would hold thousands of them at once."""
    folder = output_dir(spark, "export_vector_lines", out)
    index = fit_page_index(spark, tables, folder)
    lines = X.dense_lines(index.vectors, index.vocabulary.count())
    lines.select("line").write.mode("overwrite").text(folder + "/lines")
    return lines
