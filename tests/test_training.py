"""Descent recurrences checked against row-by-row NumPy versions written from
their definitions, on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.operators import linear as L
from tallyho.operators import logistic as G
from tallyho.operators import trips as T
from tallyho.plans import classifier, regression
from tallyho.sources.tables import read_table


def _rowwise_after_step(x, y, b, rate, max_iter, tol):
    rows, prev = [], 0.0
    for i in range(1, max_iter + 1):
        r = y - x * b
        cost = float(np.sum(r * r))
        b = b - rate * (-np.sum(x * r) / len(x))
        rows.append((i, cost, b))
        if abs(cost - prev) <= tol:
            break
        prev = cost
    return rows


def test_fare_distance_descent_matches_rowwise(spark, sf001):
    got = regression.fit_fare_distance_gd(spark, sf001).collect()
    pts = regression._points(spark, sf001).collect()
    x = np.array([p.trip_distance for p in pts])
    y = np.array([p.fare_amount for p in pts])
    want = _rowwise_after_step(x, y, 0.1, 1.2e-8, 100, 0.01)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.cost == pytest.approx(w[1], rel=1e-9) and g.beta == pytest.approx(w[2], rel=1e-12)


def test_daily_total_descent_matches_rowwise(spark, sf001):
    for rate, max_iter in [(1.2e-9, 400), (1e-3, 60)]:
        got = regression.fit_daily_total_gd(spark, sf001, rate=rate, max_iter=max_iter).collect()
        days = regression._driver_days(spark, sf001).collect()
        X = np.array([[d[c] for c in regression.DAY_FEATURES] for d in days])
        y = np.array([d.total for d in days])
        w, prev, rows = np.full(5, 0.1), 0.0, []
        for i in range(1, max_iter + 1):
            r = y - X @ w
            cost = float(r @ r)
            rows.append((i, cost, *w))
            if abs(cost - prev) <= 0.01:
                break
            w = w - rate * (-(X.T @ r) / len(y))
            prev = cost
        assert len(got) == len(rows)
        for g, want in zip(got, rows):
            assert g.cost == pytest.approx(want[1], rel=1e-9)
            assert [g.w_hours, g.w_miles, g.w_rides, g.w_tolls, g.w_night_rides] == pytest.approx(want[2:], rel=1e-9)


def test_least_squares_is_the_optimum(spark, sf001):
    row = regression.fit_daily_total_least_squares(spark, sf001).first()
    days = regression._driver_days(spark, sf001).collect()
    X = np.array([[d[c] for c in regression.DAY_FEATURES] for d in days])
    y = np.array([d.total for d in days])
    w, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = [row.w_hours, row.w_miles, row.w_rides, row.w_tolls, row.w_night_rides]
    assert got == pytest.approx(list(w), rel=1e-8)
    assert row.cost == pytest.approx(float(np.sum((y - X @ w) ** 2)), rel=1e-9)


@pytest.fixture(scope="module")
def training(spark, sf001):
    return classifier.fit_training(spark, sf001, "test_training")


def _dense_points(training):
    rows = training.points.collect()
    ids = sorted({r.doc_id for r in rows})
    at = {d: i for i, d in enumerate(ids)}
    X = np.zeros((len(ids), training.size))
    y = np.zeros(len(ids))
    for r in rows:
        X[at[r.doc_id], r.pos] = r.tf
        y[at[r.doc_id]] = r.label
    return X, y


def test_gradient_pass_matches_dense(spark, training):
    X, y = _dense_points(training)
    loss = classifier._loss(spark, training)
    b = np.random.default_rng(7).normal(0, 2, training.size)
    cost, grad = loss(b)
    theta = X @ b
    assert cost == pytest.approx(float(np.sum(np.logaddexp(0, theta) - y * theta)), rel=1e-10)
    assert grad == pytest.approx(X.T @ (1 / (1 + np.exp(-theta)) - y), rel=1e-9, abs=1e-12)
    loss.release()


def test_descent_variants_match_dense(spark, training):
    X, y = _dense_points(training)
    loss = classifier._loss(spark, training)

    def nll(b):
        t = X @ b
        return float(np.sum(np.logaddexp(0, t) - y * t)), X.T @ (1 / (1 + np.exp(-t)) - y)

    b, trace = G.descend_norm_penalty(loss, 0.01, 0.1, 5, 0.0)
    want = np.zeros(training.size)
    for _ in range(5):
        c, g = nll(want)
        want = want - 0.01 * (g + 0.1 * np.linalg.norm(want))
    assert b == pytest.approx(want, rel=1e-8, abs=1e-12)

    b, trace = G.descend_l2(loss, max_iter=4, tol=0.0)
    want, rate = np.full(training.size, 0.01), 1e-4
    for _ in range(4):
        c, g = nll(want)
        want = want - rate * (g / len(y) + 0.02 * want)
        rate *= 1.05
    assert b == pytest.approx(want, rel=1e-9)
    assert [t[2] for t in trace] == pytest.approx([1e-4 * 1.05**i for i in range(4)])
    loss.release()


def test_l2_optimum_has_zero_gradient(spark, training):
    loss = classifier._loss(spark, training)
    b = G.minimize_l2(loss, 0.01)
    nll, grad = loss(b)
    full = grad / loss.n + 0.02 * b
    # J is 0.02-strongly convex: ||b - b*|| <= ||grad J|| / 0.02.
    assert np.linalg.norm(full) / 0.02 < 1e-6
    loss.release()


def test_prediction_scores(spark, sf001):
    preds = classifier.logistic_predictions(spark, sf001)
    counts = classifier.confusion_counts(spark, sf001).first()
    assert counts.tp + counts.fp + counts.fn + counts.tn == preds.count()
    assert preds.filter((F.col("score") > 0) != (F.col("prediction") == 1)).count() == 0


def test_threshold_report_counts(spark):
    cut = {t: math.log(t / (1 - t)) for t in classifier.THRESHOLDS}
    scores = [-800.0, -3.0, -1.0, 0.0, 0.0, 1e-12, 0.5, cut[0.7], 2.0, 800.0] + [cut[0.2], cut[0.9] + 1e-9]
    labels = [0, 1, 0, 1, 0, 1, 1, 0, 1, 1, 1, 0]
    rows = [(f"d{i}", s, int(s > 0), y) for i, (s, y) in enumerate(zip(scores, labels))]
    preds = spark.createDataFrame(rows, "doc_id string, score double, prediction int, label int")
    got = {r.level: r for r in G.threshold_report(preds, G.probability_cuts(classifier.THRESHOLDS)).collect()}
    assert sorted(got) == classifier.THRESHOLDS
    for t in classifier.THRESHOLDS:
        tp = sum(1 for s, y in zip(scores, labels) if s > cut[t] and y == 1)
        fp = sum(1 for s, y in zip(scores, labels) if s > cut[t] and y == 0)
        fn = sum(1 for s, y in zip(scores, labels) if s <= cut[t] and y == 1)
        r = got[t]
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        p = tp / (tp + fp) if tp + fp else None
        q = tp / (tp + fn) if tp + fn else None
        assert r.precision == pytest.approx(p) and r.recall == pytest.approx(q)
    default = got[0.5]
    conf = G.confusion_counts(preds).first()
    assert (default.tp, default.fp, default.fn) == (conf.tp, conf.fp, conf.fn)


def test_top_share_cuts_flag_the_top(spark):
    rows = [(f"d{i}", float(i), 0, i % 3 == 0) for i in range(1000)]
    preds = spark.createDataFrame(rows, "doc_id string, score double, prediction int, label boolean")
    preds = preds.withColumn("label", F.col("label").cast("int"))
    report = G.threshold_report(preds, G.top_share_cuts(preds, [0.01, 0.1, 0.5])).collect()
    flagged = {r.level: r.tp + r.fp for r in report}
    assert flagged == pytest.approx({0.01: 10, 0.1: 100, 0.5: 500}, abs=2)
    assert all(r.rule == "top_share" for r in report)


def _descended(X, y, rate, steps, mean):
    b = np.zeros(X.shape[1])
    for _ in range(steps):
        b = b - rate * (X.T @ (1 / (1 + np.exp(-X @ b)) - y)) / (len(y) if mean else 1)
    return b


def _weights(model):
    return np.array([r.coef for r in model.orderBy("pos").collect()])


def test_plain_and_intercept_fits_match_dense(spark, sf001, training):
    X, y = _dense_points(training)
    plain = classifier.fit_logistic_plain(spark, sf001, max_iter=4, tol=0.0)
    assert _weights(plain) == pytest.approx(_descended(X, y, 0.001, 4, False), rel=1e-8, abs=1e-14)
    model = classifier.fit_logistic_intercept(spark, sf001, max_iter=4, tol=0.0)
    want = _descended(np.c_[X, np.ones(len(y))], y, 0.8, 4, True)
    assert _weights(model) == pytest.approx(want, rel=1e-8, abs=1e-14)
    assert [r.pos for r in model.filter("word IS NULL").collect()] == [training.size]


def test_l2_evaluation_matches_dense(spark, sf001, training, tmp_path):
    X, y = _dense_points(training)
    b, rate = np.full(training.size, 0.01), 1e-4
    for _ in range(200):
        step = rate * (X.T @ (1 / (1 + np.exp(-X @ b)) - y) / len(y) + 0.02 * b)
        b, rate = b - step, rate * 1.05
        if np.linalg.norm(step) < 1e-5:
            break
    scores = {}
    for r in classifier.held_out(spark, sf001, training).collect():
        scores[r.doc_id] = scores.get(r.doc_id, 0.0) + r.tf * b[r.pos]
    called = {d for d, s in scores.items() if s > 0}
    cases = {d for d in scores if d.startswith("AU")}
    got = classifier.evaluate_logistic_l2(spark, sf001, out=str(tmp_path / "l2")).first()
    assert (got.tp, got.fp, got.fn) == (len(called & cases), len(called - cases), len(cases - called))
    samples = classifier.false_positive_samples(spark, sf001).orderBy("rank").collect()
    assert [r.doc_id for r in samples] == sorted(called - cases, reverse=True)[:3] and all(r.text for r in samples)
    best = classifier.top_coefficient_words(spark, sf001).orderBy("rank").collect()
    assert [r.coef for r in best] == pytest.approx(sorted(b, reverse=True)[:5], rel=1e-9)


def test_unfinished_optimum_is_reported(spark, training):
    loss = classifier._loss(spark, training)
    with pytest.warns(RuntimeWarning, match="not converged"):
        G.minimize_l2(loss, 0.01, max_iter=1)
    loss.release()
