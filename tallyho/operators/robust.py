"""A regression line that odd values do not bend.

The line minimises Huber's loss: residuals count squared up to 1.345 scales and
linearly beyond. The scale is the median of the absolute residuals over 0.6745,
which equals the standard deviation of normally distributed errors. Line and
scale are renewed in turn until neither changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEND = 1.345  # residuals, in scales, up to which the loss is a square
NORMAL = 0.6745  # median of the absolute values of a standard normal distribution
STEADY = 1e-11  # relative change at which line and scale have settled
ROUNDS = 500
BINS = 4096
PAIRS = 64  # lines tried as one that over half of all points lie on


@dataclass(frozen=True)
class RobustLine:
    n: int
    slope: float | None
    intercept: float | None
    scale: float | None


def value_at(values: DataFrame, rank: int) -> float:
    """The value at ``rank`` (from 0) of ``value``, each of which stands ``n`` times.

    Every pass counts the values in BINS equal parts of the range that holds the
    rank and goes on with one of them, so no sorted or collected column is needed.
    """
    ends = values.agg(F.min("value"), F.max("value")).first()
    low, high = ends[0], ends[1]
    while low < high:
        width = (high - low) / BINS
        if width == 0:
            return low
        inside = values.filter(F.col("value").between(low, high))
        place = F.least(F.floor((F.col("value") - low) / width), F.lit(BINS - 1)).alias("bin")
        counted = inside.groupBy(place).agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for part in sorted(counted.collect()):  # at most BINS rows
            if rank < part["n"]:
                low, high = part["low"], part["high"]
                break
            rank -= part["n"]
    return low


def median(values: DataFrame, n: int) -> float:
    """The middle one of ``n`` values, or the mean of the middle two."""
    upper = value_at(values, n // 2)
    if n % 2:
        return upper
    below = values.filter(F.col("value") < upper).agg(F.sum("n"), F.max("value")).first()
    return (below[1] + upper) / 2 if below[0] == n // 2 else upper


def weighted_line(points: DataFrame, weight: Column, x0: float, y0: float) -> tuple[float, float]:
    """Slope and intercept of least squares with weights; sums are taken around (x0, y0)."""
    x, y = F.col("x") - x0, F.col("y") - y0
    terms = [weight, weight * x, weight * y, weight * x * x, weight * x * y]
    w, wx, wy, wxx, wxy = points.agg(*(F.sum(t) for t in terms)).first()
    slope = (wxy - wx * wy / w) / (wxx - wx * wx / w)
    return slope, y0 + (wy - slope * wx) / w - slope * x0


def shared_line(points: DataFrame, n: int) -> tuple[float, float] | None:
    """The line that over half of all points lie on, if there is one.

    Two points drawn at random both lie on it with a chance of a quarter, so one
    of PAIRS lines through such pairs is it, but for a chance of 1 in 10^8.
    """
    # The smallest of these keys are a random draw in which a point counts n times.
    draw = -F.ln((F.pmod(F.xxhash64("x", "y"), F.lit(1 << 40)) + 0.5) / float(1 << 40)) / F.col("n")
    drawn = [(r["x"], r["y"]) for r in points.orderBy(draw, "x", "y").limit(2 * PAIRS).collect()]
    pairs = [(a, b) for i, a in enumerate(drawn) for b in (drawn[(i + 1) % len(drawn)],) if a[0] != b[0]]
    if not pairs:
        return None
    on_line = []
    for (x1, y1), (x2, y2) in pairs:
        slope = (y2 - y1) / (x2 - x1)
        off = F.abs(F.col("y") - y1 - slope * (F.col("x") - x1))
        on_line.append(F.sum(F.when(off <= 1e-9 * (F.abs("y") + abs(y1) + F.abs(slope * (F.col("x") - x1))), F.col("n")).otherwise(0)))
    counts = points.agg(F.array(*on_line).alias("n")).first()["n"]
    most = max(range(len(pairs)), key=counts.__getitem__)
    if 2 * counts[most] <= n:
        return None
    (x1, y1), (x2, y2) = pairs[most]
    slope = (y2 - y1) / (x2 - x1)
    return slope, y1 - slope * x1


def fit_robust_line(points: DataFrame) -> RobustLine:
    """Fits ``y`` on ``x`` over distinct points that each stand for ``n`` equal ones.

    Slope, intercept and scale are null without points or where all ``x`` are
    equal. Where over half of the points lie on one line, that is the result, with
    scale 0.
    """
    n, low, high, x0, y0 = points.agg(
        F.sum("n"), F.min("x"), F.max("x"), F.sum(F.col("x") * F.col("n")) / F.sum("n"), F.sum(F.col("y") * F.col("n")) / F.sum("n")
    ).first()
    if not n or low == high:
        return RobustLine(n or 0, None, None, None)
    shared = shared_line(points, n)
    if shared:
        return RobustLine(n, *shared, 0.0)
    slope, intercept = weighted_line(points, F.col("n"), x0, y0)
    scale = 0.0
    for _ in range(ROUNDS):
        off = F.col("y") - slope * F.col("x") - intercept
        renewed = median(points.select(F.abs(off).alias("value"), "n"), n) / NORMAL
        weight = F.col("n") * F.least(F.lit(1.0), BEND * renewed / F.abs(off))
        weight = F.when(off == 0, F.col("n")).otherwise(weight)
        before = slope, intercept, scale
        (slope, intercept), scale = weighted_line(points, weight, x0, y0), renewed
        steady = STEADY * (abs(slope) + abs(intercept) + scale)
        if max(abs(a - b) for a, b in zip(before, (slope, intercept, scale), strict=True)) <= steady:
            break
    return RobustLine(n, slope, intercept, scale)
