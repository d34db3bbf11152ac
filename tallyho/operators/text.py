"""Text features: tokens, word counts, vocabulary, sparse TF, IDF and TF-IDF.

Vectors are stored in long form (``doc_id, pos, value``): a 20,000-wide dense
vector per document would dwarf the corpus, while the long form holds only
the words a document contains.

The corpus is tokenised once into a per-document bag of words
(``doc_id, word, count``). Word counts, the vocabulary and term counts are
all derived from the bag, so no later step re-reads or re-tokenises text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.text import porter_step1, tokens
from tallyho.operators.ranking import top_k
from tallyho.sources.sinks import materialize

VOCABULARY_SIZE = 20000

# A token rule rewrites rows that have a ``word`` (occurrences, or words with
# their counts): removing stop words, stemming, or nothing.
TokenRule = Callable[[DataFrame], DataFrame]


def keep_all(occurrences: DataFrame) -> DataFrame:
    return occurrences


keep_all.merges = False


def drop_words(stop_words: DataFrame) -> TokenRule:
    """Remove every token equal to a listed word (a broadcast anti-join; the
    list is a small fixed dictionary)."""
    listed = F.broadcast(stop_words.select("word").distinct())

    def rule(occurrences: DataFrame) -> DataFrame:
        return occurrences.join(listed, "word", "left_anti")

    rule.merges = False  # different words stay different
    return rule


def stem_words(occurrences: DataFrame) -> DataFrame:
    """Replace every token by its Porter step-1 stem."""
    return occurrences.withColumn("word", porter_step1(F.col("word")))


def tokenize(parsed: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tokens``: lower-case ASCII words in text order."""
    return parsed.withColumn("tokens", tokens(F.col(text)))


def occurrences(parsed: DataFrame, key: str = "doc_id", text: str = "text",
                rule: TokenRule = keep_all) -> DataFrame:
    """One ``(key, word)`` row per token occurrence."""
    occ = parsed.select(key, F.explode(tokens(F.col(text))).alias("word"))
    return rule(occ)


def bag_of_words(parsed: DataFrame, key: str = "doc_id", text: str = "text",
                 rule: TokenRule = keep_all) -> DataFrame:
    """``key, word, count``: the words of every document with their counts.
    Lines sharing a key are pooled. Counting is partial per task, so a hot
    word or a key repeated on many lines is combined before the shuffle. A
    rule that can turn different words into one is applied before they are
    counted, so that they are shuffled and counted once; any other rule is
    applied once to each distinct word of a document."""
    merges = getattr(rule, "merges", True)
    words = occurrences(parsed, key, text, rule if merges else keep_all)
    bag = words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))
    return bag if merges else rule(bag).select(key, "word", "count")


def word_counts(bag: DataFrame) -> DataFrame:
    return bag.groupBy("word").agg(F.sum("count").alias("count"))


def count_floor(counts: DataFrame, size: int) -> int:
    """A count c such that the ``size`` most frequent words all have
    count >= c, and few other words do: the largest power of two with at
    least ``size`` words at or above it (1 when the corpus has fewer words).

    Words are grouped by floor(log2(count)), at most 64 groups, so only a
    tiny histogram reaches the driver."""
    levels = counts.groupBy(F.floor(F.log2("count")).alias("level")).agg(F.count(F.lit(1)).alias("words"))
    above = 0
    for row in sorted(levels.collect(), key=lambda r: -r.level):
        above += row.words
        if above >= size:
            return 2 ** int(row.level)
    return 1


def vocabulary(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent words, ties by word, numbered from 0.

    Words below ``count_floor`` cannot be among the ``size`` best and are
    filtered out first; the rest go through a bounded top-k
    (``TakeOrderedAndProject``), so the final merge sees a few times ``size``
    rows however many partitions the counts have. The result is at most
    ``size`` rows and can be broadcast to every task. ``counts`` is read
    twice and should be a written table."""
    floor = count_floor(counts, size)
    candidates = counts.filter(F.col("count") >= floor)
    best = top_k(candidates, size, [F.desc("count"), F.asc("word")], rank="_rank")
    return best.select("word", (F.col("_rank") - 1).alias("pos"), "count")


def term_counts(bag: DataFrame, vocab: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, pos, count`` for words in the vocabulary (a broadcast join with
    the bounded vocabulary; hot words need no shuffle)."""
    v = F.broadcast(vocab.select("word", "pos"))
    return bag.join(v, "word").select(key, "pos", "count")


def term_frequency(counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """count / in-vocabulary tokens of the document; keys without any
    vocabulary word have no rows. Each key holds at most one row per
    vocabulary word, so the per-key window is bounded."""
    m = F.sum("count").over(Window.partitionBy(key))
    return counts.select(key, "pos", (F.col("count") / m).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    return tf.groupBy("pos").agg(F.count(F.lit(1)).alias("df"))


def inverse_document_frequency(tf: DataFrame, n_docs: int) -> DataFrame:
    """``pos, df, idf`` with the unsmoothed idf = ln(N / df)."""
    return document_frequency(tf).withColumn("idf", F.log(F.lit(float(n_docs)) / F.col("df")))


def tf_idf(tf: DataFrame, idf: DataFrame, key: str = "doc_id") -> DataFrame:
    """weight = tf * idf, no further normalisation (idf is one row per
    vocabulary position, so it is broadcast)."""
    return tf.join(F.broadcast(idf.select("pos", "idf")), "pos").select(
        key, "pos", (F.col("tf") * F.col("idf")).alias("weight")
    )


def term_presence(tf: DataFrame, key: str = "doc_id") -> DataFrame:
    return tf.select(key, "pos", F.lit(1).alias("present"))


def document_positions(counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every in-vocabulary token position of a document, repeats included,
    ascending. Built from (pos, count) pairs, at most one per vocabulary word
    per document, and expanded only at the end."""
    pairs = counts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("pos", "count"))).alias("_p"))
    expanded = F.flatten(F.transform("_p", lambda p: F.array_repeat(p["pos"], p["count"].cast("int"))))
    return pairs.select(key, expanded.alias("positions"))


def dense_lines(vectors: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """``doc_id,v0,...,v(size-1)`` per document, zeros where absent. The zeros
    between two entries are written at once, so the work grows with the entries."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("pos", "weight")))
    entries = vectors.groupBy(key).agg(sorted_entries.alias("_e"))

    def zeros(before: Column, after: Column) -> Column:
        return F.repeat(F.lit(",0.0"), after - before - 1)

    previous = F.concat(F.array(F.lit(-1)), F.col("_e.pos"))
    values = F.transform("_e", lambda e, i: F.concat(zeros(F.get(previous, i), e["pos"]), F.lit(","), e["weight"].cast("string")))
    rest = zeros(F.array_max("_e.pos"), F.lit(size))
    return entries.select(key, F.concat(F.col(key), F.array_join(values, ""), rest).alias("line"))


@dataclass
class TextIndex:
    """A fitted corpus: vocabulary, term frequencies, idf and TF-IDF vectors."""

    vocabulary: DataFrame  # word, pos, count
    tf: DataFrame          # doc_id, pos, tf
    idf: DataFrame | None  # pos, df, idf
    vectors: DataFrame | None  # doc_id, pos, weight
    rule: TokenRule


def fit_vocabulary(spark: SparkSession, parsed: DataFrame, folder: str, size: int = VOCABULARY_SIZE,
                   rule: TokenRule = keep_all) -> tuple[DataFrame, DataFrame]:
    """Bag of words, word counts and vocabulary, written under ``folder``."""
    bag = materialize(spark, bag_of_words(parsed, rule=rule), f"{folder}/bag")
    counts = materialize(spark, word_counts(bag), f"{folder}/word_counts")
    vocab = materialize(spark, vocabulary(counts, size), f"{folder}/vocabulary")
    return bag, vocab


def fit_index(spark: SparkSession, parsed: DataFrame, n_lines: int, folder: str,
              size: int = VOCABULARY_SIZE, rule: TokenRule = keep_all, with_idf: bool = True) -> TextIndex:
    """Fit vocabulary, TF and (optionally) IDF and TF-IDF, writing each table
    under ``folder`` so later steps read them instead of recomputing."""
    bag, vocab = fit_vocabulary(spark, parsed, folder, size, rule)
    tf = materialize(spark, term_frequency(term_counts(bag, vocab)), f"{folder}/tf")
    if not with_idf:
        return TextIndex(vocab, tf, None, None, rule)
    idf = materialize(spark, inverse_document_frequency(tf, n_lines), f"{folder}/idf")
    vectors = materialize(spark, tf_idf(tf, idf), f"{folder}/vectors")
    return TextIndex(vocab, tf, idf, vectors, rule)


def read_index(spark: SparkSession, folder: str, rule: TokenRule = keep_all) -> TextIndex:
    """The index that ``fit_index`` wrote under ``folder``."""
    tables = (spark.read.parquet(f"{folder}/{name}") for name in ("vocabulary", "tf", "idf", "vectors"))
    return TextIndex(*tables, rule)


def vectorize(parsed: DataFrame, vocab: DataFrame, key: str = "doc_id", text: str = "text",
              rule: TokenRule = keep_all) -> DataFrame:
    """TF of new texts under an already fitted vocabulary."""
    return term_frequency(term_counts(bag_of_words(parsed, key, text, rule), vocab, key), key)


def query_vectors(queries: DataFrame, index: TextIndex) -> DataFrame:
    """TF-IDF of free-text queries (``query_id, text``) under the index's
    vocabulary and idf; queries with no vocabulary word have no rows."""
    tf = vectorize(queries.filter(F.col("text").isNotNull()), index.vocabulary, "query_id", "text", index.rule)
    return tf_idf(tf, index.idf, "query_id")
