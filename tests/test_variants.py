"""Hand-worked cases of search without stop words and with stems, dense export, adaptive descent and text input."""

import bz2

import numpy as np
import pytest
from tallyho.operators import text as X
from tallyho.operators.shifts import pickup_hot_spots
from tallyho.plans import categories, regression, text

from .builders import CORPUS, LINKS, trip_line, write_lines, write_queries


@pytest.fixture
def corpus(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, "page_lines", CORPUS)
    write_lines(spark, folder, "category_lines", LINKS)
    write_queries(spark, folder, [(1, "law law LAW game"), (2, "gaming")])
    spark.createDataFrame([("law",), ("law",), ("the",)], "word string").write.parquet(folder + "/stop_words.parquet")
    return folder


def votes(rows) -> dict:
    return {(r.query_id, r.category): r.votes for r in rows.collect()}


def test_words_with_one_stem_are_counted_together(spark):
    docs = spark.createDataFrame([("a", "game games gaming law"), ("a", "gamed")], "doc_id string, text string")
    bag = {(r.doc_id, r.word): r["count"] for r in X.bag_of_words(docs, rule=X.stem_words).collect()}
    assert bag == {("a", "game"): 4, ("a", "law"): 1}


def test_stemmed_bag_of_odd_documents(spark):
    rows = [("a", "games"), ("a", "game s"), ("a", "games"), ("b", None), ("c", "1 2"), (None, "ties tied"), (None, "tie")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    bag = {(r.doc_id, r.word): r["count"] for r in X.bag_of_words(docs, rule=X.stem_words).collect()}
    assert bag == {("a", "game"): 3, ("a", "s"): 1, (None, "ti"): 2, (None, "tie"): 1}


def test_exported_lines_hold_every_position(spark, corpus):
    lines = {r.doc_id: r.line for r in text.export_vector_lines(spark, corpus, corpus + "/out").collect()}
    size = spark.read.parquet(corpus + "/out/vocabulary").count()
    weights = {d: np.zeros(size) for d in lines}
    for r in spark.read.parquet(corpus + "/out/vectors").collect():
        weights[r.doc_id][r.pos] = r.weight
    assert size == 4 and set(lines) == {"AU1", "2", "3"}
    for doc_id, line in lines.items():
        name, *values = line.split(",")
        assert name == doc_id and [float(v) for v in values] == weights[doc_id].tolist()
    assert sorted(r.value for r in spark.read.text(corpus + "/out/lines").collect()) == sorted(lines.values())


def test_bold_driver_grows_and_halves_its_rate(spark, sf001):
    got = regression.fit_daily_total_bold_driver(spark, sf001).collect()
    days = regression._driver_days(spark, sf001).collect()
    x = np.array([[d[c] for c in regression.DAY_FEATURES] for d in days])
    y = np.array([d.total for d in days])
    w, rate, previous = np.full(5, 0.1), 1e-4, None
    for row in got:
        residual = y - x @ w
        cost = float(residual @ residual)
        if previous is not None:
            rate *= 1.05 if cost < previous else 0.5 if cost > previous else 1.0
        assert (row.cost, row.learning_rate) == (pytest.approx(cost, rel=1e-6), pytest.approx(rate, rel=1e-9))
        w, previous = w + rate * (x.T @ residual) / len(y), cost
    assert len({r.learning_rate for r in got}) > 1


def test_text_files_give_what_parquet_gives(spark, tmp_path):
    write_lines(spark, str(tmp_path), "category_lines", LINKS)
    (tmp_path / "links.txt.bz2").write_bytes(bz2.compress("".join(line + "\n" for line in LINKS).encode()))
    whole = categories.category_counts(spark, {"category_lines": str(tmp_path / "links.txt.bz2")})
    assert sorted(whole.collect()) == sorted(categories.category_counts(spark, str(tmp_path)).collect())


def test_only_numbers_are_coordinates(spark):
    good = trip_line()
    rows = [(good,), (good.replace("-73.98", " -73.98 "),), (good.replace("-73.98", "\t-73.98"),), (good.replace("40.75", "40.75d"),)]
    (cell,) = pickup_hot_spots(spark.createDataFrame(rows, "value string")).collect()
    assert (cell.cell_lon, cell.cell_lat, cell.pickups) == (-7398, 4075, 2)
