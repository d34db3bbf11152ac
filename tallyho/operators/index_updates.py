"""A TF-IDF index that follows added, changed and removed pages.

The index is a folder of numbered change sets. Each keeps the words of the pages
it brought (``postings``), a log of the pages it brought or removed (``pages``),
the counts of all words after it (``words``) and, written last, the number of
pages after it (``summary``). A page's newest log entry tells which postings are
its own. Weights depend on the whole corpus and so change for every page each
time; they are worked out when the index is read.

A change set without a summary was cut off and is applied again as a whole.
Postings of replaced and removed pages stay in their files, unread by searches;
an index rebuilt from the texts is free of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import text as X
from tallyho.sources.sinks import is_written, materialize

POSTINGS = "doc_id string, word string, count bigint, version int"
PAGES = "doc_id string, live boolean, version int"
WORDS = "word string, count bigint, df bigint"


@dataclass(frozen=True)
class IndexHistory:
    spark: SparkSession
    folder: str

    def path(self, table: str, number: int) -> str:
        return f"{self.folder}/{table}/change={number}"

    def applied(self, number: int) -> bool:
        return is_written(self.spark, self.path("summary", number))

    def read(self, table: str, schema: str, changes: range) -> DataFrame:
        if not changes:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(self.path(table, i) for i in changes))

    def pages(self, number: int) -> DataFrame:
        """``doc_id, version`` of the pages present after a change set."""
        newest = self.read("pages", PAGES, range(number + 1)).groupBy("doc_id").agg(F.max(F.struct("version", "live")).alias("newest"))
        return newest.filter("newest.live").select("doc_id", "newest.version")

    def apply(self, number: int, pages: DataFrame | None = None, removed: DataFrame | None = None) -> None:
        """Adds or replaces ``pages`` (``line_id, doc_id, text``; a page's last line
        counts) and takes out the ``doc_id`` of ``removed``, unless that was done before.

        Change sets are numbered from 0 and applied in turn. One brings pages or
        removes them. Only its own texts are read, and the postings of the pages
        that it touches. Removing a page that is not there changes nothing."""
        if self.applied(number):
            return
        before, version = range(number), F.lit(number).alias("version")
        brought = self.spark.createDataFrame([], POSTINGS)
        if pages is not None:
            last = pages.groupBy("doc_id").agg(F.max("line_id").alias("line_id"))
            texts = pages.join(last, ["doc_id", "line_id"])
            brought = X.bag_of_words(texts).select("doc_id", "word", "count", version)
            touched = last.select("doc_id", F.lit(True).alias("live"), version)
        else:
            touched = removed.select("doc_id").distinct().select("doc_id", F.lit(False).alias("live"), version)
        brought = materialize(self.spark, brought, self.path("postings", number))
        touched = materialize(self.spark, touched, self.path("pages", number))

        replaced = self.pages(number - 1).join(touched.select("doc_id"), "doc_id", "left_semi")
        outdated = self.read("postings", POSTINGS, before).join(replaced, ["doc_id", "version"])
        changes = brought.select("word", "count", F.lit(1).alias("df")).unionByName(
            outdated.select("word", (-F.col("count")).alias("count"), F.lit(-1).alias("df"))
        )
        words = self.read("words", WORDS, range(max(number - 1, 0), number)).unionByName(changes)
        counts = words.groupBy("word").agg(F.sum("count").alias("count"), F.sum("df").alias("df")).filter("df > 0")
        counts.write.mode("overwrite").parquet(self.path("words", number))
        self.pages(number).agg(F.count("*").alias("pages")).write.mode("overwrite").parquet(self.path("summary", number))

    def weights(self, number: int, size: int = X.VOCABULARY_SIZE) -> DataFrame:
        """``doc_id, word, weight`` of all pages after a change set, zero weights included."""
        words = self.read("words", WORDS, range(number, number + 1))
        frequencies = words.select("word", "df")
        known = materialize(self.spark, X.vocabulary(words, size).join(frequencies, "word"), self.path("vocabulary", number))
        total = self.spark.read.parquet(self.path("summary", number)).first()["pages"]
        bag = self.read("postings", POSTINGS, range(number + 1)).join(self.pages(number), ["doc_id", "version"])
        tf = X.term_frequency(X.term_counts(bag, known))
        idf = F.ln(F.lit(float(total)) / F.col("df"))
        named = F.broadcast(known.select("pos", "word", "df"))  # at most ``size`` words
        return tf.join(named, "pos").select("doc_id", "word", (F.col("tf") * idf).alias("weight"))
