"""Physical plan shape: pruned scans, broadcast dictionary joins, no Python UDFs."""

import re

from tallyho.operators import text as X
from tallyho.operators.trips import clean_trips
from tallyho.plans import text, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_scan_reads_only_the_line(spark, sf001):
    plan = _plan(trips.rides_per_taxi(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_vocabulary_join_is_broadcast(spark, sf001):
    plan = _plan(text.term_frequency(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan


def test_stemmed_words_are_shuffled_once(spark):
    docs = spark.createDataFrame([("a", "games")], "doc_id string, text string")
    assert _plan(X.bag_of_words(docs, rule=X.stem_words)).count("Exchange") == 1


def test_trip_lines_are_split_once(spark, sf001):
    plan = clean_trips(spark.read.parquet(f"{sf001}/trip_lines.parquet"))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("split(") == 1
