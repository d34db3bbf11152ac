"""Hand-checked cases for parsing, cleaning, features and the small corpus."""

import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyho.functions.parsing import NUMBER_PATTERN, is_numeric, strict_timestamp
from tallyho.functions.text import porter_step1, tokens
from tallyho.operators import linear as L
from tallyho.operators import logistic as G
from tallyho.operators import text as X
from tallyho.plans import categories, classifier, text, trips
from tallyho.sources.links import parse_links, parse_links_csv

from .builders import CORPUS, LINKS, trip_line, write_lines, write_queries


def test_number_pattern_cases(spark):
    values = ["1", "+1.5", "-0.25", ".5", "5.", "1e5", "2E-3", " 3.60", "3.60 ", "", "NA", "abc", "1_000",
              "1d", "0x1p3", "-", "1.2.3", "e5", None, "12\r", "12\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(is_numeric(F.col("v")).alias("ok")).collect()]
    assert got == [True] * 9 + [False] * 12


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE x_", max_size=8), min_size=1, max_size=20))
def test_number_pattern_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(is_numeric(F.col("v")).alias("ok")).collect()]
    want = [re.fullmatch(NUMBER_PATTERN.replace(r"\z", r"\Z").strip("^$"), v.strip(" ")) is not None for v in values]
    assert got == want


def test_strict_timestamps(spark):
    values = ["2013-01-05 10:00:00", "2013-02-30 12:00:00", "2013-13-01 08:15:00", "01/05/2013 10:00",
              "2013-01-05T10:00:00", "", "2013-01-05 10:00:00 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(strict_timestamp(F.col("v")).alias("t")).collect()]
    assert got[0] is not None and all(v is None for v in got[1:])


def _trip_tables(spark, tmp_path, values, files=None):
    folder = str(tmp_path)
    write_lines(spark, folder, "trip_lines", values, files)
    return folder


def test_cleaning_rule(spark, tmp_path):
    base = trip_line()
    lines = [
        ",".join(base.split(",")[:16]),            # 16 fields
        base + ",extra",                           # 18 fields
        trip_line(distance="0"),
        trip_line(distance="abc"),
        trip_line(fare=""),
        trip_line(fare="0"),                       # kept: zero fare
        trip_line(distance="-1"),                  # kept: negative distance
        trip_line(distance=" 2.5 "),               # kept: padded number
        "",
    ]
    folder = _trip_tables(spark, tmp_path, lines)
    kept = sorted(r.line_id for r in trips.clean_trips(spark, folder).collect())
    assert kept == [5, 6, 7]
    reasons = {(r.reason, r.lines) for r in trips.trip_reject_report(spark, folder).collect()}
    assert reasons == {("field_count", 3), ("zero_distance", 1), ("distance_not_numeric", 1),
                       ("fare_not_numeric", 1), ("kept", 3)}


def test_total_range_and_night_flag(spark, tmp_path):
    totals = ["1", "1.01", "599.99", "600"]
    pickups = ["2013-01-05 00:59:59", "2013-01-05 01:00:00", "2013-01-05 06:00:00", "2013-01-05 06:00:01"]
    lines = [trip_line(total=t) for t in totals] + [trip_line(pickup=p) for p in pickups]
    folder = _trip_tables(spark, tmp_path, lines)
    kept = sorted(r.line_id for r in trips.regression_trips(spark, folder).collect())
    assert kept == [1, 2, 4, 5, 6, 7]
    night = {r.line_id: r.is_night for r in trips.trip_time_features(spark, folder).collect()}
    assert [night[i] for i in range(4, 8)] == [0, 1, 1, 0]


def test_earnings_ratio_of_sums(spark, tmp_path):
    lines = [trip_line(secs="60", total="10"), trip_line(secs="180", total="6"), trip_line(secs="0", total="4"),
             trip_line(hack_license="D2", secs="0", total="9")]
    folder = _trip_tables(spark, tmp_path, lines)
    rows = {r.hack_license: r.per_minute for r in trips.driver_earnings_per_minute(spark, folder).collect()}
    assert rows == {"D1": 5.0}
    top = trips.top_earning_drivers(spark, folder, out=str(tmp_path / "out")).collect()
    assert [(r.rank, r.hack_license) for r in top] == [(1, "D1")]
    saved = spark.read.text(str(tmp_path / "out" / "per_minute")).collect()
    assert [r.value for r in saved] == ["('D1', 5.0)"]


def test_tagged_parsing_and_tokens(spark, tmp_path):
    lines = CORPUS + ['<doc id="9" url="u">x</doc', 'id and url= but no tags', '<doc id="7" url="u" title="t">">Caf\u00e9 \u0130stanbul \u212a</doc>']
    folder = str(tmp_path)
    write_lines(spark, folder, "page_lines", lines)
    parsed = {r.line_id: (r.doc_id, r.text) for r in text.parse_tagged_documents(spark, folder).collect()}
    assert parsed[0] == ("AU1", "Court court law.")
    assert parsed[5] == ("9", "") and 6 not in parsed and 4 not in parsed
    toks = {r.line_id: r.tokens for r in text.tokenize_documents(spark, folder).collect()}
    assert toks[2] == ["game", "goal", "game"] and toks[3] == []
    assert toks[7] == ["caf", "stanbul"]


def test_link_parsers(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, "category_lines", ['"1","Cities_in_Ohio,_USA"', '"2", "spaced"', "nocomma", '"3",""', "7,", ",b"])
    lines = spark.read.parquet(f"{folder}/category_lines.parquet")
    naive = {r.doc_id: r.category for r in parse_links(lines).collect()}
    assert naive == {"1": "Cities_in_Ohio", "2": " spaced", "3": "", "7": "", "": "b"}
    csv = {r.doc_id: r.category for r in parse_links_csv(lines).collect()}
    assert csv["1"] == "Cities_in_Ohio,_USA" and csv["nocomma"] is None and csv["3"] == csv["7"] == "" and csv[""] == "b"


def test_porter_step1(spark):
    cases = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "agreed": "agree",
             "plastered": "plaster", "motoring": "motor", "sing": "sing", "conflated": "conflate",
             "troubled": "trouble", "sized": "size", "hopping": "hop", "falling": "fall", "fizzed": "fizz",
             "filing": "file", "happy": "happi", "sky": "sky", "game": "game", "gaming": "game",
             "gamed": "game", "games": "game", "is": "i", "as": "a", "s": "s", "by": "by",
             "bleed": "bleed", "syzygy": "syzygi", "ties": "ti", "hissing": "hiss", "iyyed": "iyi"}
    df = spark.createDataFrame([(k,) for k in cases], "w string")
    stems = {r.w: r.s for r in df.select("w", porter_step1(F.col("w")).alias("s")).collect()}
    assert stems == cases


@pytest.fixture()
def corpus(spark, tmp_path):
    folder = str(tmp_path)
    write_lines(spark, folder, "page_lines", CORPUS)
    write_lines(spark, folder, "train_lines", CORPUS)
    write_lines(spark, folder, "test_lines", CORPUS[:3])
    write_lines(spark, folder, "category_lines", LINKS)
    write_queries(spark, folder, [(1, "game"), (2, "nothing known"), (3, None)])
    return folder


def test_small_corpus_index(spark, corpus):
    index = text.fit_page_index(spark, corpus, corpus + "/index", size=3)
    vocab = {r.word: r.pos for r in index.vocabulary.collect()}
    assert vocab == {"game": 0, "court": 1, "law": 2}
    idf = {r.pos: r.idf for r in index.idf.collect()}
    assert [round(idf[p], 6) for p in range(3)] == [0.916291, 1.609438, 0.916291]
    tf = {(r.doc_id, r.pos): r.tf for r in index.tf.collect()}
    assert tf == {("AU1", 1): 2 / 3, ("AU1", 2): 1 / 3, ("2", 0): 0.5, ("2", 2): 0.5, ("3", 0): 1.0}


def test_first_logistic_step(spark, corpus):
    index = X.fit_index(spark, text._parsed(spark, corpus), 0, corpus + "/train", size=3, with_idf=False)
    tf = index.tf.select("doc_id", G.labelled_by_prefix(F.col("doc_id")).alias("label"), "pos", "tf")
    loss = G.GradientPass(spark, G.point_rows(tf), 3)
    cost, grad = loss(np.zeros(3))
    assert round(cost, 6) == 2.079442
    assert np.allclose(grad, [0.75, -1 / 3, 1 / 12])


def test_simple_regression(spark):
    pts = spark.createDataFrame([(1.0, 5.0), (2.0, 7.5), (4.0, 12.5)], "x double, y double")
    row = L.simple_ols(pts, "x", "y").first()
    assert row.slope == pytest.approx(2.5) and row.intercept == pytest.approx(2.5)
    m = L.moments(pts, "y", ["x"])
    rows = L.descend_after_step(m, start=0.1, rate=0.01, max_iter=1, tol=0.0)
    assert rows[0][1] == pytest.approx(223.71) and rows[0][2] == pytest.approx(0.326333, abs=1e-6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=5000), min_size=0, max_size=60), st.integers(min_value=1, max_value=40))
def test_vocabulary_floor_keeps_exact_top(spark, counts, size):
    rows = [(f"w{i:03d}", c) for i, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "word string, count long")
    got = [(r["word"], r["pos"], r["count"]) for r in X.vocabulary(df, size).orderBy("pos").collect()]
    best = sorted(rows, key=lambda r: (-r[1], r[0]))[:size]
    assert got == [(w, i, c) for i, (w, c) in enumerate(best)]
    floor = X.count_floor(df, size)
    assert all(c >= floor for _, c in best)
