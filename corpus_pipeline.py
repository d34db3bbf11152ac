"""Turns raw documents into packed training sequences, one stage after the other.

Each stage takes the documents its predecessor kept and works on all of them;
between stages they are written as Parquet. ``run`` applies all stages:

1. language      – drops texts without letters or of no clear language
2. near copies   – keeps one document of each class of near duplicates
3. benchmark     – drops documents that hold benchmark passages
4. secrets       – drops documents that hold credentials
5. packing       – packs the rest into sequences of 4,096 tokens

A stage's documents must be read from Parquet files: a row is known by its file
and its place there, so ids may be missing or repeated, and other columns may
have any names. The texts themselves are neither copied nor numbered. Every
stage takes an empty table, and rows that occur twice are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import decontaminate, language, packing, secret_scan, simhash
from tallyho.llm.common import saved
from tallyho.session import output_dir
from tallyho.sources.tables import read_table

CLEAR = 0.5  # least probability of the predicted language
ROW = "row_in_file"


def place() -> Column:
    """Where a row of a Parquet file lies; this does not depend on how files are split among tasks."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def located(docs: DataFrame) -> DataFrame:
    """Each row's place and text."""
    return docs.select(place().alias(ROW), "text")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` less the rows whose places are in ``rows``.

    The places are written first, so that Spark knows their size: a small table
    goes to all tasks and the texts stay where they are, a large one is joined
    by a shuffle.
    """
    gone = saved(rows.select(F.col(f"{ROW}.file").alias("gone_file"), F.col(f"{ROW}.row").alias("gone_row")), "removed-rows")
    doc, same = F.struct(*(docs[c] for c in docs.columns)), [F.col(f"place.{c}") == F.col(f"gone_{c}") for c in ("file", "row")]
    return docs.select(place().alias("place"), doc.alias("doc")).join(gone, same, "left_anti").select("doc.*")


def keep_clear_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a recognised language; the model learns from their own labels.

    Null texts and texts without letters go. If no document has a label, there
    is nothing to learn from, and all documents stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    guessed = language.identify(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), "text"), model)
    return guessed.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= CLEAR)).select("doc.*")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of every class of near duplicates. Null and blank texts are one class."""
    classes = simhash.near_duplicate_classes(located(docs), shingle=3, max_distance=2, key=ROW)
    return without(docs, classes.filter(F.col(ROW) != F.col("component_id")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any benchmark passage of ten words or more. Null and empty texts stay."""
    found = decontaminate.find_passages(located(docs), read_table(spark, tables, "benchmark"), key=ROW)
    return without(docs, decontaminate.contamination(*found, key=ROW).filter("contaminated"))


def drop_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in which no secret was found. Null and empty texts stay."""
    found = secret_scan.find_secrets(located(docs), output_dir(spark, "secret-ledger"), key=ROW)
    return without(docs, found.filter("size(spans) > 0"))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hands texts to Python workers in smaller batches: by the last stage,
    executors hold buffers of all stages before, and little memory is left."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token pieces of all documents and their places in the sequences. Null texts are empty."""
    with small_batches(spark):
        return packing.pack(docs, with_ids=True, known_words=1 << 17)


STAGES = [
    ("language", keep_clear_languages),
    ("near copies", keep_one_of_each_class),
    ("benchmark", drop_benchmark_passages),
    ("secrets", drop_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
