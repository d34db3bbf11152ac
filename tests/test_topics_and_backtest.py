"""Page topics and the regression backtest against NumPy."""

import numpy as np
import pytest

from tallyho.plans import regression, topics, trips
from tallyho.plans.regression import DAY_FEATURES


def squared_distances(points, means):
    return (points**2).sum(axis=1)[:, None] - 2 * points @ means.T + (means**2).sum(axis=1)


def test_topics_are_tight_and_close_to_plain_k_means(spark, sf001, tmp_path):
    found = {r.doc_id: r.cluster for r in topics.cluster_pages(spark, sf001, out=str(tmp_path)).collect()}
    vectors = spark.read.parquet(str(tmp_path / "vectors")).toPandas()
    ids = sorted(vectors[vectors.weight > 0].doc_id.unique())
    assert sorted(found) == ids
    row = {doc: i for i, doc in enumerate(ids)}
    points = np.zeros((len(ids), vectors.pos.max() + 1))
    vectors = vectors[vectors.doc_id.isin(row)]
    points[vectors.doc_id.map(row), vectors.pos] = vectors.weight
    points /= np.linalg.norm(points, axis=1)[:, None]

    def means(label, before):
        return np.stack([points[label == c].mean(axis=0) if (label == c).any() else before[c] for c in range(20)])

    label = np.array([found[doc] for doc in ids])
    away = squared_distances(points, means(label, np.full((20, points.shape[1]), 9.0)))
    own = away[np.arange(len(ids)), label]
    assert (away.min(axis=1) < own - 1e-12).sum() <= max(2, len(ids) // 100)
    plain = points[:20]
    for _ in range(20):
        plain = means(squared_distances(points, plain).argmin(axis=1), plain)
    nearest = squared_distances(points, plain).argmin(axis=1)
    plain_sum = ((points - means(nearest, plain)[nearest]) ** 2).sum()
    whole = ((points - points.mean(axis=0)) ** 2).sum()
    assert whole - own.sum() >= 0.8 * (whole - plain_sum)
    named = spark.read.parquet(str(tmp_path / "topics")).collect()
    assert sum(r.documents for r in named) == len(ids) and all(1 <= len(r.words) <= 10 for r in named)


def test_backtest_trains_on_earlier_days_only(spark, sf001):
    days = trips.driver_day_features(spark, sf001).toPandas()
    dates = sorted(days.day.unique())
    late = days.day.isin(dates[len(dates) - len(dates) // 5 :])
    train, test = days[~late], days[late]
    weights = np.linalg.lstsq(train[DAY_FEATURES].to_numpy(float), train.total.to_numpy(), rcond=None)[0]
    guesses = {"least_squares": test[DAY_FEATURES].to_numpy(float) @ weights, "mean": np.full(len(test), train.total.mean())}
    got = {r.model: r for r in regression.backtest_daily_total(spark, sf001).collect()}
    assert set(got) == {"least_squares", "descent", "mean"}
    for name, guess in guesses.items():
        miss = test.total.to_numpy() - guess
        assert (got[name].n_train, got[name].n_test) == (len(train), len(test))
        assert got[name].rmse == pytest.approx(np.sqrt((miss**2).mean())) and got[name].mae == pytest.approx(np.abs(miss).mean())
