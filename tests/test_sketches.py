"""Approximate jobs against exact counts and exact neighbours."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyho.operators import sketches
from tallyho.plans import sketches as jobs
from tallyho.plans import text


def test_frequent_words_meet_their_bounds(spark, sf001):
    exact = {r.word: r["count"] for r in text.word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.count_estimate for r in jobs.approx_top_words(spark, sf001).collect()}
    assert all(exact[w] == n >= total / 1000 for w, n in got.items()) and len(got) <= 100
    assert {w for w, n in exact.items() if n > total / 100} <= got.keys()


def test_summary_forgets_rare_words_but_no_frequent_one():
    make = np.random.default_rng(1)
    batches = []
    for _ in range(50):
        rare = [f"r{i}" for i in make.integers(0, 10**9, 900)]
        batches.append(pa.RecordBatch.from_arrays([pa.array([rare + ["often"] * 100, ["seldom"] * 20])], ["tokens"]))
    counts = Counter(w for b in batches for row in b.column(0).to_pylist() for w in row)
    (found,) = sketches._local_heavy_words(0.05)(iter(batches))
    words = dict(zip(*(c.to_pylist() for c in found.columns)))
    assert words.pop(sketches.TOTAL_MARK) == sum(counts.values())
    assert "often" in words and len(words) <= 23


def test_neighbours_beyond_the_champions_are_found(spark, tmp_path):
    # "a" holds both words of the query at middling weights, so it is first in neither list.
    rows = [("a", 0, 0.6), ("a", 1, 0.6), ("b", 0, 0.9), ("c", 1, 0.9), ("d", 2, 5.0)]
    vectors = spark.createDataFrame(rows, "doc_id string, pos int, weight double")
    links = spark.createDataFrame([(d, "x") for d in "abcd"], "doc_id string, category string")
    queries = spark.createDataFrame([(1, 0, 1.0), (1, 1, 1.0)], "query_id long, pos int, weight double")
    found = sketches.approx_knn_neighbors(vectors, links, queries, str(tmp_path), k=1, words=2, champions=1)
    assert [(r.doc_id, r.score) for r in found.collect()] == [("a", 1.2)]
    assert sketches.champion_candidates(vectors, queries, words=2, champions=1).filter("doc_id = 'a'").isEmpty()
