"""Linear regression: closed-form OLS and batch gradient descent.

Every variant needs only the cross-product moments X'X, X'y and y'y, so the
data is scanned once by one Spark aggregation (partial sums per task, merged
by Spark) and all descent steps run on those few numbers on the driver:

    cost(w) = sum (y - x.w)^2 = y'y - 2 w'X'y + w'X'X w
    grad(w) = -sum x (y - x.w) / n = (X'X w - X'y) / n
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: int
    xtx: np.ndarray  # k x k
    xty: np.ndarray  # k
    yty: float


def moments(points: DataFrame, label: str, features: list[str]) -> Moments:
    """X'X, X'y, y'y and n of the points in one aggregation pass."""
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label) * F.col(label)).alias("yy")]
    for i in range(k):
        aggs.append(F.sum(F.col(features[i]) * F.col(label)).alias(f"xy_{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.col(features[i]) * F.col(features[j])).alias(f"xx_{i}_{j}"))
    row = points.agg(*aggs).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return Moments(int(row["n"]), xtx, xty, float(row["yy"] or 0.0))


def regression_moments(points: DataFrame, x: str, y: str) -> DataFrame:
    """n and the sums of x, y, xy, x^2, y^2 in one row."""
    return points.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.sum(F.col(x) * F.col(y)).alias("sum_xy"),
        F.sum(F.col(x) * F.col(x)).alias("sum_xx"),
        F.sum(F.col(y) * F.col(y)).alias("sum_yy"),
    )


def simple_ols(points: DataFrame, x: str, y: str) -> DataFrame:
    """Slope and intercept of y on x with an intercept, in closed form.
    Both are null when x has no spread or there are no points."""
    return points.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    )


def _cost(m: Moments, w: np.ndarray) -> float:
    return float(m.yty - 2.0 * w @ m.xty + w @ m.xtx @ w)


def _cost_change(m: Moments, w_new: np.ndarray, w_old: np.ndarray) -> float:
    # cost(w_new) - cost(w_old) without the large y'y term, which cancels.
    d = w_new - w_old
    return float(-2.0 * d @ m.xty + d @ m.xtx @ (w_new + w_old))


def _gradient(m: Moments, w: np.ndarray) -> np.ndarray:
    return (m.xtx @ w - m.xty) / m.n


def descend_after_step(m: Moments, start: float, rate: float, max_iter: int, tol: float):
    """One-weight descent that reports the weight after each step and tests
    the cost change after stepping: rows (iteration, cost, weight)."""
    w = np.full(len(m.xty), start, dtype=float)
    rows = []
    prev_cost, prev_w = 0.0, None
    for i in range(1, max_iter + 1):
        cost = _cost(m, w)
        delta = cost - prev_cost if prev_w is None else _cost_change(m, w, prev_w)
        stepped = w - rate * _gradient(m, w)
        rows.append((i, cost, *stepped.tolist()))
        if abs(delta) <= tol:
            break
        prev_cost, prev_w = cost, w
        w = stepped
    return rows


def descend_before_step(m: Moments, start: float, rate: float, max_iter: int, tol: float,
                        bold_driver: tuple[float, float] | None = None):
    """Descent that reports the weights at which each cost was evaluated and
    stops before stepping once the cost change is within ``tol``.

    ``bold_driver=(grow, shrink)`` adapts the rate before each step after the
    first: times ``grow`` when the cost fell, times ``shrink`` when it rose.
    Rows: (iteration, cost, rate, *weights).
    """
    w = np.full(len(m.xty), start, dtype=float)
    rows = []
    prev_cost, prev_w = 0.0, None
    for i in range(1, max_iter + 1):
        cost = _cost(m, w)
        delta = cost - prev_cost if prev_w is None else _cost_change(m, w, prev_w)
        if bold_driver is not None and prev_w is not None:
            if delta < 0:
                rate *= bold_driver[0]
            elif delta > 0:
                rate *= bold_driver[1]
        rows.append((i, cost, rate, *w.tolist()))
        if abs(delta) <= tol:
            break
        prev_cost, prev_w = cost, w
        w = w - rate * _gradient(m, w)
    return rows


def least_squares(m: Moments) -> tuple[np.ndarray | None, float]:
    """Exact minimiser of sum (y - x.w)^2 without intercept, and the minimum.
    When X'X is singular the weights are not unique and None is returned."""
    k = len(m.xty)
    if m.n == 0:
        return None, 0.0
    if np.linalg.matrix_rank(m.xtx) < k:
        w = np.linalg.pinv(m.xtx) @ m.xty
        return None, _cost(m, w)
    w = np.linalg.solve(m.xtx, m.xty)
    return w, _cost(m, w)


def residual_cost(points: DataFrame, label: str, features: list[str], w: np.ndarray) -> float:
    """sum (y - x.w)^2 computed row by row, for an exact reported minimum."""
    fit = sum(F.col(c) * F.lit(float(v)) for c, v in zip(features, w))
    r = F.col(label) - fit
    return float(points.agg(F.sum(r * r)).first()[0] or 0.0)


def trace_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)
