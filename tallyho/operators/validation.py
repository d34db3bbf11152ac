"""Cross-validation of the logistic classifier, all models in shared passes.

A model is one column of a weight matrix: a penalty and the fold that it does
not see. One Spark pass over the training points gives the loss and gradient of
every column at once; each task multiplies its sparse points with one column
after the other. A column takes quasi-Newton steps of its own, tells the next point it
wants to see, and leaves the matrix when it has converged.
"""

from __future__ import annotations

import sys
from collections.abc import Generator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.logistic import _sigmoid, _softplus, point_runs, unpacked
from tallyho.session import ship_with_tasks
from tallyho.sources.sinks import materialize

ALL = -1  # a model that sees every fold
COLUMNS = 10  # gradient columns are summed in multiples of this number
PLACE_BITS = 33  # monotonically_increasing_id counts within a partition in this many bits
SEEN, HELD_OUT = -1, -2  # rows of a partial result that carry losses


@dataclass(frozen=True)
class Model:
    l2: float
    left_out: int = ALL


def with_folds(spark: SparkSession, rows: DataFrame, folds: int, path: str) -> DataFrame:
    """``rows`` in the order of ``doc_id``, numbered from 0, with ``fold`` = number mod ``folds``.

    The sorted rows are written with their place in their partition; only the
    size of each partition is collected to number them.
    """
    placed = rows.orderBy("doc_id").withColumn("_place", F.monotonically_increasing_id())
    placed = materialize(spark, placed, path)
    part = F.shiftright("_place", PLACE_BITS).alias("_part")
    sizes, before, starts = placed.groupBy(part).count().collect(), 0, []
    for row in sorted(sizes):
        starts.append((row["_part"], before % folds))
        before += row["count"]
    offsets = F.broadcast(spark.createDataFrame(starts, "_part long, _start long"))  # one row a partition
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (
        placed.withColumn("_part", part)
        .join(offsets, "_part")
        .select(*rows.columns, ((place + F.col("_start")) % folds).cast("int").alias("fold"))
    )


def _losses(weights, left_out: np.ndarray):
    """A ``mapInArrow`` function: a task's gradient rows and, per model, the losses of seen and held-out points."""

    def run(batches):
        w = np.ascontiguousarray(weights.value.T)
        gradient = np.zeros_like(w)
        losses = np.zeros((2, len(w)))
        for block in unpacked(batches):
            idx, val, sizes, y = block["idx"], block["val"], block["size"], block["label"]
            starts = np.cumsum(sizes) - sizes
            theta = np.array([np.add.reduceat(val * column[idx], starts) for column in w])
            seen = block["fold"] != left_out[:, None]
            loss = _softplus(theta) - y * theta
            losses += [(loss * seen).sum(axis=1), (loss * ~seen).sum(axis=1)]
            for column, residual in zip(gradient, (_sigmoid(theta) - y) * seen, strict=True):
                column += np.bincount(idx, np.repeat(residual, sizes) * val, len(column))
        gradient = gradient.T
        used = np.flatnonzero(gradient.any(axis=1))
        values = np.vstack([gradient[used], losses])
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(w)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[used, SEEN, HELD_OUT].astype(np.int32)), lists], ["pos", "g"])

    return run


def matrix_pass(spark: SparkSession, blocks: DataFrame, w: np.ndarray, models: list[Model]):
    """(losses of seen points, losses of held-out points, gradients): one Spark pass for all columns of ``w``.

    ``blocks`` are packed points. Every task sends one row per vocabulary
    position, so there should be no more partitions than cores.
    """
    shared = spark.sparkContext.broadcast(w)
    try:
        parts = blocks.mapInArrow(_losses(shared, np.array([m.left_out for m in models])), "pos int, g array<double>")
        width = -(-len(models) // COLUMNS) * COLUMNS  # few different plans to compile while models leave
        sums = parts.groupBy("pos").agg(*(F.sum(F.get("g", F.lit(i))).alias(f"g{i}") for i in range(width))).toArrow()
    finally:
        shared.destroy()
    pos = sums.column("pos").to_numpy()
    values = np.column_stack([sums.column(i + 1).to_numpy() for i in range(len(models))]) if len(pos) else np.zeros((0, len(models)))
    gradient = np.zeros_like(w)
    gradient[pos[pos >= 0]] = values[pos >= 0]
    return values[pos == SEEN].sum(axis=0), values[pos == HELD_OUT].sum(axis=0), gradient


def quasi_newton(size: int, tolerance: float, max_steps: int, history: int = 20) -> Generator:
    """Minimises a function of which it asks one point at a time: ``(value, gradient) = yield point``.

    Starts at zero and ends with the best point when the expected gain of a step
    is below ``tolerance`` times the value.
    """
    x = np.zeros(size)
    value, gradient = yield x
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_steps):
        direction, weights = -gradient, []
        for s, y in reversed(pairs):
            weights.append((s @ direction) / (s @ y))
            direction = direction - weights[-1] * y
        if pairs:
            s, y = pairs[-1]
            direction = direction * ((s @ y) / (y @ y))
        for (s, y), a in zip(pairs, reversed(weights), strict=True):
            direction = direction + s * (a - (y @ direction) / (s @ y))
        slope = gradient @ direction
        if -slope <= tolerance * value:
            return x
        step = 1.0
        while True:
            there = x + step * direction
            found, slopes = yield there
            if found <= value + 1e-4 * step * slope:
                break
            step /= 2
            if step < 1e-9:  # rounding hides any further gain
                return x
        s, y = there - x, slopes - gradient
        if s @ y > 0:
            pairs = [*pairs[1 - history :], (s, y)]
        x, value, gradient = there, found, slopes
    return x


def fit_models(
    spark: SparkSession, points: DataFrame, blocks: DataFrame, size: int, models: list[Model], tolerance: float = 1e-7,
    max_steps: int = 1000,
) -> np.ndarray:
    """The weights (``size`` x models) that minimise each model's mean loss over
    the points it sees, plus its penalty times the squared norm.

    ``points`` has ``label, idx, val, fold``; ``blocks`` are the same points,
    packed. They are read once a pass and should be cached.
    """
    counts = {r["fold"]: r["count"] for r in points.groupBy("fold").count().collect()}
    seen = [max(sum(n for fold, n in counts.items() if fold != m.left_out), 1) for m in models]
    searches = [quasi_newton(size, tolerance, max_steps) for _ in models]
    asked = {i: next(search) for i, search in enumerate(searches)}
    weights = np.zeros((size, len(models)))
    while asked:
        columns = list(asked)
        w = np.column_stack([asked[i] for i in columns])
        loss, _, gradient = matrix_pass(spark, blocks, w, [models[i] for i in columns])
        for place, i in enumerate(columns):
            x, l2 = w[:, place], models[i].l2
            try:
                asked[i] = searches[i].send((loss[place] / seen[i] + l2 * (x @ x), gradient[:, place] / seen[i] + 2 * l2 * x))
            except StopIteration as end:
                weights[:, i] = end.value
                del asked[i]
    return weights


def held_out_scores(spark: SparkSession, points: DataFrame, weights: np.ndarray, models: list[Model]) -> DataFrame:
    """``doc_id, label, score``: each point scored by the model that did not see its fold."""
    shared = spark.sparkContext.broadcast((weights, {m.left_out: i for i, m in enumerate(models)}))

    def run(batches):
        w, column = shared.value
        for idx, val, sizes, rows in point_runs(batches):
            own = np.array([column[f] for f in rows.column("fold").to_pylist()])
            scores = np.add.reduceat(val * w[idx, np.repeat(own, sizes)], np.cumsum(sizes) - sizes)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.array(scores)], ["doc_id", "label", "score"])

    return points.mapInArrow(run, "doc_id string, label int, score double")


ship_with_tasks(sys.modules[__name__])
