"""Benchmark passages in a corpus, found with a positional inverted index.

Every window of ten consecutive benchmark words has a rarest word by its count
in the corpus. Only these anchor words are indexed: a posting is a document, the
position of the anchor, and the nine words on either side. Postings and
benchmark positions of one anchor are lined up at it, and the words on both
sides are compared outwards. This gives exact phrases (ten or more words in a
row) and proximity matches (most of the words nearby, in any order).

Each window contains its anchor, so no occurrence is missed, while the common
words that make up most of a corpus are never joined. Only column functions,
joins and aggregations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.common import lower_ascii, saved

WINDOW = 10
NEAR = 0.8  # share of a window's words that a proximity match has nearby
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"  # all ASCII but letters and digits
TERMS_AT_ONCE = 500_000  # words sent to every task; more are handled in several passes


def words(text: Column) -> Column:
    """The words of a text; the first and last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1)


def word_number(split: Column) -> Column:
    blank = (F.element_at(split, 1) == "").cast("long") + ((F.element_at(split, -1) == "") & (F.size(split) > 1)).cast("long")
    return F.size(split) - blank


def passes(terms: DataFrame) -> list[DataFrame]:
    """``terms`` in parts that are small enough to broadcast."""
    parts = max(1, -(-terms.count() // TERMS_AT_ONCE))
    return [F.broadcast(terms.filter(F.pmod(F.xxhash64("term"), F.lit(parts)) == i)) for i in range(parts)]


def corpus_counts(docs: DataFrame, terms: DataFrame, text: str) -> DataFrame:
    """How often each of ``terms`` occurs in all texts: ``term, n``."""
    tokens = docs.select(F.explode(words(F.col(text))).alias("word")).select(lower_ascii(F.col("word")).alias("term"))
    counted = [tokens.join(part, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n")) for part in passes(terms)]
    return union(counted)


def union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def sides(all_words: Column, at: Column) -> list[Column]:
    """The up to nine words before (nearest first) and after a position (from 0)."""
    left = F.greatest(at - (WINDOW - 1), F.lit(0))
    return [
        F.reverse(F.slice(all_words, left + 1, at - left)).alias("before"),
        F.slice(all_words, at + 2, WINDOW - 1).alias("after"),
    ]


def anchors(benchmark: DataFrame, docs: DataFrame, item: str, text: str, docs_text: str) -> DataFrame:
    """``term, item_id, size, before, after``: one row per anchor position of every item."""
    items = saved(
        benchmark.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(item).cast("string").alias("item_id"),
            F.filter(F.transform(words(F.col(text)), lower_ascii), lambda w: w != "").alias("words"),
        ).filter("size(words) > 0"),
        "benchmark-words",
    )
    positions = items.select("row", F.size("words").alias("size"), F.posexplode("words").alias("pos", "term"))
    counts = corpus_counts(docs, positions.select("term").distinct(), docs_text)
    ahead = Window.partitionBy("row").orderBy("pos").rowsBetween(0, WINDOW - 1)
    rarest = (
        positions.join(counts, "term", "left")
        .withColumn("anchor", F.min(F.struct(F.coalesce("n", F.lit(0)), "term", "pos")).over(ahead))
        .filter(F.col("pos") <= F.greatest(F.col("size") - WINDOW, F.lit(0)))
        .select("row", "anchor.term", "anchor.pos")
        .distinct()
    )
    return rarest.join(items, "row").select("term", "item_id", F.size("words").alias("size"), *sides(F.col("words"), F.col("pos")))


def build_index(docs: DataFrame, terms: DataFrame, key: str, text: str) -> DataFrame:
    """Postings ``key, copy, n_words, whole, pos, term, before, after`` of all anchor terms.

    ``copy`` tells apart different texts with the same key. Every document has
    one row where ``whole`` is true, with a null term if that is no posting.
    """
    split = docs.select(F.col(key), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("copy"), words(F.col(text)).alias("words"))
    tokens = split.select(key, "copy", "words", F.posexplode("words").alias("pos", "word")).withColumn(
        "word", lower_ascii(F.col("word"))
    )
    postings = []
    for i, part in enumerate(passes(terms)):
        held = tokens.join(part, F.col("word") == F.col("term"), "left").withColumn("whole", F.lit(i == 0) & (F.col("pos") == 0))
        postings.append(held.filter(F.col("term").isNotNull() | F.col("whole")))
    near = [F.transform(side, lower_ascii).alias(name) for side, name in zip(sides(F.col("words"), F.col("pos")), ("before", "after"), strict=True)]
    return saved(
        union(postings).select(key, "copy", word_number(F.col("words")).alias("n_words"), "whole", "pos", "term", *near), "positional-index"
    )


def equal_run(a: Column, b: Column) -> Column:
    """How many of the first words of two arrays agree."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Where benchmark items occur: (documents, matches).

    Documents has ``key, copy, n_words`` for every row of ``docs``; matches has
    ``key, copy, item_id, kind, first, last``: ``phrase`` for ten or more of an
    item's words in a row (all of them, if it has fewer), else ``near``. A-Z is
    lower-cased; words are runs of ASCII letters, digits and non-ASCII
    characters. Null texts and items have no words and match nothing.
    """
    wanted = saved(anchors(benchmark, docs, item, item_text, text), "anchors")
    index = build_index(docs, wanted.select("term").distinct(), key, text)
    asked = wanted.select("term", "item_id", "size", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    least = F.least(F.col("size"), F.lit(WINDOW))
    lined_up = index.filter("term IS NOT NULL").join(asked, "term").withColumns(
        {
            "left": equal_run(F.col("item_before"), F.col("before")),
            "right": equal_run(F.col("item_after"), F.col("after")),
            "shared": 1 + F.size(F.array_intersect(F.concat("item_before", "item_after"), F.concat("before", "after"))),
        }
    )
    phrase = F.col("left") + F.col("right") + 1 >= least
    matches = lined_up.filter(phrase | (F.col("shared") >= F.ceil(least * NEAR))).select(
        key,
        "copy",
        "item_id",
        F.when(phrase, "phrase").otherwise("near").alias("kind"),
        (F.col("pos") - F.when(phrase, F.col("left")).otherwise(F.size("before"))).alias("first"),
        (F.col("pos") + F.when(phrase, F.col("right")).otherwise(F.size("after"))).alias("last"),
    )
    return index.filter("whole").select(key, "copy", "n_words"), matches


def contamination(documents: DataFrame, matches: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: ``key, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside phrases; the digest is over the ids of the
    items whose phrases occur, sorted as text and comma-joined.
    """
    matches = matches.filter("kind = 'phrase'").withColumn("id", F.coalesce(F.col(key).cast("string"), F.lit("")))
    hits = (
        matches.select("id", "copy", F.explode(F.sequence("first", "last")).alias("pos"))
        .distinct()
        .groupBy("id", "copy")
        .agg(F.count("*").alias("n_hit"))
    )
    items = matches.groupBy("id", "copy").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    found = hits.join(items, ["id", "copy"]).withColumnRenamed("copy", "found_copy")
    same = (F.coalesce(documents[key].cast("string"), F.lit("")) == F.col("id")) & (documents["copy"] == F.col("found_copy"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return documents.join(found, same, "left").select(
        documents[key],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
