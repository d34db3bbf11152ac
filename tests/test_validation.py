"""Cross-validated training against Newton's method on dense matrices; all documents are made up for the tests."""

import numpy as np
import pytest

from tallyho.operators import logistic as G
from tallyho.operators import validation as V
from tallyho.plans.validation import suspect_labels, tune_logistic_penalty
from tests.builders import tagged, write_lines


def newton(x: np.ndarray, y: np.ndarray, l2: float) -> np.ndarray:
    b = np.zeros(x.shape[1])
    for _ in range(60):
        s = 1 / (1 + np.exp(-(x @ b)))
        hessian = (x.T * (s * (1 - s))) @ x / len(y) + 2 * l2 * np.eye(len(b))
        b = b - np.linalg.solve(hessian, x.T @ (s - y) / len(y) + 2 * l2 * b)
    return b


def corpus(n=43):
    pick = np.random.default_rng(6)
    words = ["court", "appeal", "river", "game", "team", "judge", "sea"]
    docs = []
    for i in range(n):
        case = i % 3 == 0
        likely = [5, 4, 1, 1, 1, 3, 1] if case != (i == 9) else [1, 1, 5, 4, 3, 1, 3]
        docs.append(((f"AU{i:03}" if case else f"{i:03}"), pick.choice(words, 12, p=np.array(likely) / sum(likely)).tolist()))
    return words, docs


def dense(words, docs):
    docs = sorted(docs)
    x = np.array([[tokens.count(w) / len(tokens) for w in words] for _, tokens in docs])
    return x, np.array([float(i.startswith("AU")) for i, _ in docs]), np.arange(len(docs)) % 5, [i for i, _ in docs]


def held_out(x, y, fold, l2):
    theta = np.zeros(len(y))
    for f in range(5):
        theta[fold == f] = x[fold == f] @ newton(x[fold != f], y[fold != f], l2)
    return theta


@pytest.fixture
def folder(spark, tmp_path):
    _, docs = corpus()
    write_lines(spark, str(tmp_path), "train_lines", [tagged(i, " ".join(t)) for i, t in reversed(docs)] + ["junk"])
    return str(tmp_path)


def test_losses_and_final_model_equal_newtons(spark, folder):
    words, docs = corpus()
    x, y, fold, _ = dense(words, docs)
    rows = {r.penalty: r for r in tune_logistic_penalty(spark, folder, folder + "/out", [1e-2, 1e-3, 1e-5]).collect()}
    expected = {}
    for l2 in rows:
        theta = held_out(x, y, fold, l2)
        expected[l2] = (np.logaddexp(0, theta) - y * theta).mean()
        assert rows[l2].log_loss == pytest.approx(expected[l2], rel=0.005)
    best = min(expected, key=expected.get)
    assert [l2 for l2, r in rows.items() if r.chosen] == [best]
    model = {r.word: r.coef for r in spark.read.parquet(folder + "/out/model").collect()}
    assert [model[w] for w in words] == pytest.approx(newton(x, y, best).tolist(), rel=0.02, abs=0.02)


def test_suspects_are_scored_by_models_that_did_not_see_them(spark, folder):
    words, docs = corpus()
    x, y, fold, ids = dense(words, docs)
    theta = held_out(x, y, fold, 1e-3)
    expected = {i: (int(a), t) for i, a, t in zip(ids, y, theta, strict=True) if (t > 0) != (a == 1)}
    found = {r.doc_id: (r.label, r.score) for r in suspect_labels(spark, folder, folder + "/out", l2=1e-3).collect()}
    assert "AU009" in found  # a court case written with the words of a page
    assert found.keys() == expected.keys()
    assert all(found[i] == (label, pytest.approx(t, rel=0.01, abs=0.01)) for i, (label, t) in expected.items())
    review = spark.read.parquet(folder + "/out/review").collect()
    assert {r.doc_id: r.texts for r in review} == {i: [" ".join(t)] for i, t in docs if i in expected}


def test_points_are_numbered_in_id_order_over_many_partitions(spark, tmp_path):
    ids = [f"{i * 7919 % 1000:03}" for i in range(200)]
    rows = spark.createDataFrame([(i, 0, [0], [1.0]) for i in ids], "doc_id string, label int, idx array<int>, val array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folds = V.with_folds(spark, rows.repartition(9), 5, str(tmp_path / "sorted"))
        assert {r.doc_id: r.fold for r in folds.collect()} == {i: n % 5 for n, i in enumerate(sorted(ids))}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_fewer_documents_than_folds_give_no_rows(spark, tmp_path):
    write_lines(spark, str(tmp_path), "train_lines", [tagged("AU1", "court"), tagged("2", "game")])
    assert tune_logistic_penalty(spark, str(tmp_path)).collect() == []
    assert suspect_labels(spark, str(tmp_path)).collect() == []


def uneven_points(spark):
    """Points in lists, and the same as a dense matrix with labels and folds; one point is larger than a block of 900 entries."""
    rng, size = np.random.default_rng(5), 70_000
    rows = []
    for i, n in enumerate([1, 1500, *rng.integers(1, 60, 98)]):
        idx = np.sort(rng.choice(size, n, replace=False))
        rows.append((i % 2, i % 3, idx.tolist(), (rng.integers(1, 9, n) / n).tolist()))
    x = np.zeros((len(rows), size))
    for line, (_, _, idx, val) in zip(x, rows, strict=True):
        line[idx] = val
    points = spark.createDataFrame(rows, "label int, fold int, idx array<int>, val array<double>").coalesce(1)
    return points, x, np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_a_gradient_pass_reads_blocks_of_points(spark, monkeypatch):
    monkeypatch.setattr(G, "BLOCK_ENTRIES", 900)
    points, x, y, _ = uneven_points(spark)
    w = np.random.default_rng(1).normal(size=x.shape[1])
    whole = G.GradientPass(spark, points, len(w))
    assert whole.n == len(y) and 3 <= whole.points.count() <= 10  # not a row for each point
    cost, gradient = whole(w)
    whole.release()
    theta = x @ w
    assert cost == pytest.approx((np.logaddexp(0, theta) - y * theta).sum())
    assert np.allclose(gradient, x.T @ (1 / (1 + np.exp(-theta)) - y))


def test_a_pass_over_blocks_serves_models_with_and_without_a_fold(spark, monkeypatch):
    monkeypatch.setattr(G, "BLOCK_ENTRIES", 900)
    points, x, y, fold = uneven_points(spark)
    w = np.random.default_rng(1).normal(size=(x.shape[1], 2))
    theta, y, sees = x @ w, y[:, None], fold[:, None] != np.array([2, V.ALL])
    loss = np.logaddexp(0, theta) - y * theta
    seen, held_out, gradient = V.matrix_pass(spark, G.packed(points), w, [V.Model(0.1, 2), V.Model(0.1)])
    assert np.allclose(seen, (loss * sees).sum(axis=0)) and np.allclose(held_out, (loss * ~sees).sum(axis=0))
    assert np.allclose(gradient, x.T @ ((1 / (1 + np.exp(-theta)) - y) * sees))
