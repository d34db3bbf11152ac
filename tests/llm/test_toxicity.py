"""Compression by two dictionaries; all texts and the insults in them are made up for the tests."""

import random

import numpy as np

from tallyho.llm import jobs, toxicity

INSULTS = ["glorpwit", "snazzlehead", "vumpkin"]


def written_tables(spark, folder, n=900):
    pick = random.Random(4)
    words = ["".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        text, toxic = pick.choices(words, k=pick.randint(5, 80)), int(i % 6 == 0)
        if toxic:
            text.insert(pick.randrange(len(text)), pick.choice(INSULTS) + pick.choice(["", "!", ","]))
        docs.append((i, " ".join(text), "xx"))
        if i % 3 < 2:
            labels.append((i, toxic))
    odd = [(n, None, None), (n + 1, "", None), (n + 2, "?!", None), (n + 3, "la " * 200_000 + "vumpkin", None)]
    spark.createDataFrame(docs + odd, "doc_id long, text string, score string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels + [(None, 1), (7, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return {i for i in range(n) if i % 6 == 0} | {n + 3}


def test_held_out_toxic_texts_are_found(spark, tmp_path):
    toxic = written_tables(spark, tmp_path)
    rows = jobs.toxic_documents(spark, str(tmp_path)).collect()
    assert len(rows) == 904
    held = [r for r in rows if r.held_out]
    assert 150 < len(held) < 300
    assert np.mean([r.predicted == (r.doc_id in toxic) for r in held]) > 0.97
    assert np.mean([r.predicted for r in rows if r.doc_id in toxic]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    by_id = {r.doc_id: r.predicted for r in rows}
    assert [by_id[i] for i in (900, 901, 902, 903)] == [0, 0, 0, 1]  # the insult ends a text of 600,000 characters


def test_without_toxic_examples_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (1, "one two", "b"), (2, None, "c")], "doc_id long, text string, score string")
    for labels in ([], [(1, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scored = toxicity.score(docs, model)
        assert scored.columns == docs.columns
        assert [r.score for r in scored.collect()] == [0.0, 0.0, 0.0]
    assert toxicity.score(docs.limit(0), model).collect() == []


def test_shares_never_fall():
    share = toxicity.rising(np.array([0.1, 0.2, 0.3, 0.4]), np.array([1.0, 4.0, 0.0, 9.0]), np.array([10.0, 10.0, 10.0, 10.0]))
    assert share.tolist() == [0.1, 0.2, 0.2, 0.9]
