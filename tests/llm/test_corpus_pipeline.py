"""Stages of the corpus pipeline on small stored tables; all texts and credentials are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, row_in_file string, file string"


def made_up_texts(count, seed=3, letters="abcdefghij"):
    pick = random.Random(seed)
    return [" ".join("".join(pick.choices(letters, k=6)) for _ in range(30)) for _ in range(count)]


def stored(spark, folder, rows, items=()):
    """Documents in four files (columns after the text: language, two clashing names), and a benchmark."""
    rows = [(*r, "x", None)[:5] if len(r) == 3 else (*r, None, "x", None) for r in rows]
    for part in range(4):
        spark.createDataFrame(rows[part::4], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_each_class, corpus_pipeline.drop_benchmark_passages])
def test_stages_remove_the_rows_they_found_when_files_are_split_anew(spark, tmp_path, stage):
    texts = made_up_texts(12)
    docs = stored(spark, tmp_path, [(i, text) for i, text in enumerate([*texts, texts[5], texts[5]])], [(1, texts[5])])
    left = stage(spark, docs, str(tmp_path))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # all files in one task, as with a single core
    try:
        kept = sorted(r.text for r in left.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    others = texts[:5] + texts[6:]
    assert kept == sorted(texts if stage is corpus_pipeline.keep_one_of_each_class else others)
    assert left.columns == docs.columns


def test_documents_of_no_clear_language_go(spark, tmp_path):
    first, second = made_up_texts(20, 1, "abcde"), made_up_texts(20, 2, "vwxyz")
    rows = [(i, t, "aa" if i % 2 else None) for i, t in enumerate(first)] + [(i, t, "bb") for i, t in enumerate(second)]
    docs = stored(spark, tmp_path, rows + [(1, None, "aa"), (2, "", None), (3, "12 34", "bb")])
    kept = corpus_pipeline.keep_clear_languages(spark, docs, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(first + second)
    assert kept.columns == docs.columns


def test_without_labels_no_language_is_rejected(spark, tmp_path):
    docs = stored(spark, tmp_path, [(1, "abc def"), (2, None)])
    assert corpus_pipeline.keep_clear_languages(spark, docs, str(tmp_path)).count() == 2


def test_documents_with_secrets_go_even_if_ids_repeat(spark, tmp_path):
    texts = made_up_texts(6)
    docs = stored(spark, tmp_path, [(7, t) for t in texts] + [(7, f"{texts[0]} password = hunter2hunter2"), (None, None)])
    kept = corpus_pipeline.drop_secrets(spark, docs, str(tmp_path))
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", *texts])


def test_all_stages_together(spark, tmp_path):
    texts = made_up_texts(12, 8)
    bad = [texts[3], f"{texts[4]} token: 0123456789abcdef", None, "?"]
    docs = [(i, t, "aa") for i, t in enumerate([*texts, *bad])]
    stored(spark, tmp_path, docs, [(1, " ".join(texts[9].split()[5:20]))])
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept <= set(range(13)) - {9}
    assert len(kept) == 11  # one of the two copies, not the contaminated one, no secrets, no text without letters
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").isEmpty()


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    stored(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
