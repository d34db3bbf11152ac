"""Logistic text classification on sparse term-frequency points.

Training points are stored one row per document (``label``, ``idx`` and
``val`` arrays) and written to shared storage once. Every descent step is a
single Spark pass: the current weights (one double per vocabulary position,
so bounded by the vocabulary size) are broadcast, each task computes the
margins, cost and gradient of its documents with NumPy over packed blocks,
and the per-task partial gradients are summed by position in Spark. Only the
summed gradient, one value per position, reaches the driver, where the
weight update runs.

With theta = x.b and s the logistic function:
    NLL(b) = sum( ln(1 + e^theta) - y theta )
    G(b)   = sum( x (s(theta) - y) )
"""

from __future__ import annotations

import math
import sys
import warnings
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.session import ship_with_tasks

PARTIAL_SCHEMA = "pos int, g double"
COST_POS = -1  # the row of a partial result that carries the cost
BLOCK_ENTRIES = 1 << 16  # point entries in a packed block, about


def labelled_by_prefix(doc_id, prefix: str = "AU"):
    """1 when the id starts with ``prefix`` (case-sensitive), else 0."""
    return doc_id.startswith(prefix).cast("int")


def point_rows(tf: DataFrame) -> DataFrame:
    """``doc_id, label, idx, val`` from long-form ``doc_id, label, pos, tf``.
    Each document holds at most one entry per vocabulary position."""
    grouped = tf.groupBy("doc_id", "label").agg(F.sort_array(F.collect_list(F.struct("pos", "tf"))).alias("_e"))
    return grouped.select("doc_id", "label", F.col("_e.pos").alias("idx"), F.col("_e.tf").alias("val"))


def point_runs(batches):
    """Runs of whole points with about ``BLOCK_ENTRIES`` entries: entry positions, values, each point's size, and its row."""
    for batch in batches:
        sizes = batch.column("idx").value_lengths().to_numpy(zero_copy_only=False)
        idx = batch.column("idx").flatten().to_numpy(zero_copy_only=False)
        val = batch.column("val").flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(ends):
            start = ends[first] - sizes[first]
            last = max(int(np.searchsorted(ends, start + BLOCK_ENTRIES, side="right")), first + 1)
            held = slice(start, ends[last - 1])
            yield idx[held], val[held], sizes[first:last], batch.slice(first, last - first)
            first = last


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """Numbers from 0 on in the smallest unsigned type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def packed(points: DataFrame) -> DataFrame:
    """Points that are read in many passes, as blocks of many points, dealt evenly to all cores.

    A block has the bytes of one NumPy array per column: ``label``, ``fold`` if
    the points have one, ``size`` (entries of each point), ``idx``, ``values``
    (the different ones, ascending) and ``val`` (the place of each entry's value
    among them). Spark hands lists to Python number by number, but bytes as they
    are, and a pass takes little longer than moving them: hence the small types."""
    marks = [name for name in ("label", "fold") if name in points.columns]
    names = [*marks, "size", "idx", "values", "val"]

    def run(batches):
        for idx, val, sizes, rows in point_runs(batches):
            values, places = np.unique(val, return_inverse=True)
            whole = [*(rows.column(name).to_numpy(zero_copy_only=False) for name in marks), sizes]
            arrays = [*(a.astype(np.int32) for a in whole), _narrow(idx), values, _narrow(places)]
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=names)

    blocks = points.select(*marks, "idx", "val").mapInArrow(run, ", ".join(f"{name} binary" for name in names))
    return blocks.repartition(points.sparkSession.sparkContext.defaultParallelism)


def unpacked(batches):
    """The NumPy arrays of each packed block, by column name: ``label``, ``fold``, ``size``, ``idx`` and ``val``."""
    for batch in batches:
        for row in range(batch.num_rows):
            held = {name: batch.column(name)[row].as_buffer() for name in batch.schema.names}
            block = {name: np.frombuffer(held[name], np.int32) for name in ("label", "fold", "size") if name in held}
            entries = max(int(block["size"].sum()), 1)
            idx, val = (np.frombuffer(held[name], f"u{max(held[name].size // entries, 1)}") for name in ("idx", "val"))
            yield block | {"idx": idx.astype(np.intp), "val": np.frombuffer(held["values"], float)[val]}


def _softplus(theta: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, theta)


def _sigmoid(theta: np.ndarray) -> np.ndarray:
    e = np.exp(-np.abs(theta))
    return np.where(theta >= 0, 1.0 / (1.0 + e), e / (1.0 + e))


def _partials(weights, size: int, bias: bool):
    """A ``mapInArrow`` function: per task, the summed gradient entries and the
    cost of its documents. ``weights`` is a broadcast variable; with ``bias``
    its last entry is an intercept applied to every document."""

    def run(batches):
        w = weights.value
        grad = np.zeros(len(w))
        cost = 0.0
        for block in unpacked(batches):
            n = len(block["label"])
            flat_idx, flat_val, y = block["idx"], block["val"], block["label"].astype(float)
            doc_of = np.repeat(np.arange(n), block["size"])
            theta = np.bincount(doc_of, weights=flat_val * w[flat_idx], minlength=n)
            if bias:
                theta = theta + w[size]
            r = _sigmoid(theta) - y
            grad[: size] += np.bincount(flat_idx, weights=flat_val * r[doc_of], minlength=size)
            if bias:
                grad[size] += r.sum()
            cost += float(np.sum(_softplus(theta) - y * theta))
        nz = np.flatnonzero(grad)
        pos = np.concatenate([nz, [COST_POS]]).astype(np.int32)
        g = np.concatenate([grad[nz], [cost]])
        yield pa.RecordBatch.from_arrays([pa.array(pos), pa.array(g)], names=["pos", "g"])

    return run


@dataclass
class GradientPass:
    """Cost and gradient of the logistic loss over persisted training points."""

    spark: SparkSession
    points: DataFrame
    size: int
    bias: bool = False
    n: int = field(init=False)
    passes: int = field(init=False, default=0)

    def __post_init__(self):
        self.n = self.points.count()
        self.points = packed(self.points.select("label", "idx", "val")).persist(StorageLevel.MEMORY_AND_DISK)

    def __call__(self, w: np.ndarray) -> tuple[float, np.ndarray]:
        sc = self.spark.sparkContext
        bc = sc.broadcast(np.asarray(w, dtype=float))
        try:
            partial = self.points.mapInArrow(_partials(bc, self.size, self.bias), PARTIAL_SCHEMA)
            summed = partial.groupBy("pos").agg(F.sum("g").alias("g")).toArrow()
        finally:
            bc.destroy()
        self.passes += 1
        pos = summed.column("pos").to_numpy()
        g = summed.column("g").to_numpy()
        grad = np.zeros(len(w))
        entries = pos != COST_POS
        grad[pos[entries]] = g[entries]
        cost = float(g[~entries].sum())
        return cost, grad

    def release(self):
        self.points.unpersist()


def descend_plain(loss: GradientPass, rate: float, max_iter: int, tol: float, start: float = 0.0,
                  mean: bool = False, strict: bool = False):
    """b <- b - rate * G (or G / n when ``mean``), cost taken before the step;
    stop once |cost - previous cost| <= tol (< tol when ``strict``), the
    previous cost starting at 0. Returns (weights, [(iteration, cost)])."""
    dim = loss.size + (1 if loss.bias else 0)
    b = np.full(dim, start, dtype=float)
    prev = 0.0
    trace = []
    for i in range(1, max_iter + 1):
        cost, grad = loss(b)
        b = b - rate * (grad / loss.n if mean else grad)
        trace.append((i, cost))
        change = abs(cost - prev)
        if (change < tol) if strict else (change <= tol):
            break
        prev = cost
    return b, trace


def descend_norm_penalty(loss: GradientPass, rate: float, penalty: float, max_iter: int, tol: float):
    """b <- b - rate * (G + penalty * ||b||), the scalar norm added to every
    component; cost is the plain NLL; stop on |cost change| <= tol."""
    b = np.zeros(loss.size, dtype=float)
    prev = 0.0
    trace = []
    for i in range(1, max_iter + 1):
        cost, grad = loss(b)
        b = b - rate * (grad + penalty * np.linalg.norm(b))
        trace.append((i, cost))
        if abs(cost - prev) <= tol:
            break
        prev = cost
    return b, trace


def descend_l2(loss: GradientPass, rate: float = 1e-4, l2: float = 0.01, start: float = 0.01,
               grow: float = 1.05, max_iter: int = 200, tol: float = 1e-5, schedule: str = "grow"):
    """Mean-gradient descent with a true L2 penalty:
    cost = NLL + l2 ||b||^2, g = G / n + 2 l2 b, b' = b - rate g; stop when
    ||b' - b|| < tol. With ``schedule='grow'`` the rate is multiplied by
    ``grow`` after every step; ``'bold_driver'`` grows it after a cost fall and
    halves it after a rise. Trace rows: (iteration, cost, rate, step norm)."""
    b = np.full(loss.size, start, dtype=float)
    trace = []
    prev = None
    for i in range(1, max_iter + 1):
        nll, grad = loss(b)
        cost = nll + l2 * float(b @ b)
        if schedule == "bold_driver" and prev is not None:
            rate = rate * grow if cost < prev else rate * 0.5 if cost > prev else rate
        new_b = b - rate * (grad / loss.n + 2.0 * l2 * b)
        step = float(np.linalg.norm(new_b - b))
        trace.append((i, cost, rate, step))
        b = new_b
        if schedule == "grow":
            rate *= grow
        prev = cost
        if step < tol:
            break
    return b, trace


def minimize_l2(loss: GradientPass, l2: float = 0.01, history: int = 10, max_iter: int = 500,
                gtol: float = 1e-10):
    """Minimiser of J(b) = NLL / n + l2 ||b||^2 by L-BFGS with a backtracking
    line search. J is 2*l2-strongly convex, so ||b - b*|| <= ||grad J|| / (2 l2)
    and the stop on the gradient norm bounds the error of every weight. Warns if
    that bound is still above 1e-6 when no step helps or the steps run out."""

    def fg(b):
        nll, grad = loss(b)
        return nll / loss.n + l2 * float(b @ b), grad / loss.n + 2.0 * l2 * b

    x = np.zeros(loss.size)
    f, g = fg(x)
    s_hist, y_hist = [], []
    for _ in range(max_iter):
        if np.linalg.norm(g) <= gtol:
            break
        q = g.copy()
        alphas = []
        for s, y in reversed(list(zip(s_hist, y_hist))):
            rho = 1.0 / float(y @ s)
            a = rho * float(s @ q)
            q -= a * y
            alphas.append((rho, a))
        gamma = float(s_hist[-1] @ y_hist[-1]) / float(y_hist[-1] @ y_hist[-1]) if s_hist else 1.0
        r = gamma * q
        for (s, y), (rho, a) in zip(zip(s_hist, y_hist), reversed(alphas)):
            r += s * (a - rho * float(y @ r))
        d = -r
        slope = float(g @ d)
        if slope >= 0:
            d, slope = -g, -float(g @ g)
            s_hist, y_hist = [], []
        t = 1.0
        while True:
            xn = x + t * d
            fn, gn = fg(xn)
            if fn <= f + 1e-4 * t * slope or t < 1e-12:
                break
            t *= 0.5
        if fn > f:  # no step lowers the cost any more
            break
        s, y = xn - x, gn - g
        if float(y @ s) > 1e-16:
            s_hist.append(s)
            y_hist.append(y)
            if len(s_hist) > history:
                s_hist.pop(0)
                y_hist.pop(0)
        x, f, g = xn, fn, gn
    error = float(np.linalg.norm(g)) / (2.0 * l2)
    if error > 1e-6:
        warnings.warn(f"the fit has not converged: its weights may be off by {error:.1e}", RuntimeWarning, stacklevel=2)
    return x


def model_frame(spark: SparkSession, weights: np.ndarray, vocab: DataFrame) -> DataFrame:
    """``pos, word, coef`` for every weight; positions past the vocabulary
    (an intercept) have a null word."""
    coef = spark.createDataFrame([(i, float(v)) for i, v in enumerate(weights)], "pos int, coef double")
    return coef.join(F.broadcast(vocab.select("pos", "word")), "pos", "left").select("pos", "word", "coef")


def top_weights(model: DataFrame, k: int = 5) -> DataFrame:
    from tallyho.operators.ranking import top_k

    return top_k(model.filter(F.col("word").isNotNull()), k, [F.desc("coef"), F.asc("pos")]).select(
        "rank", "word", "pos", "coef"
    )


def score_documents(tf: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id, score, prediction, label``: score = x.b, prediction 1 when
    score > 0 strictly. The model has one row per vocabulary position and is
    broadcast."""
    coef = F.broadcast(model.select("pos", "coef"))
    scored = tf.join(coef, "pos").groupBy("doc_id", "label").agg(F.sum(F.col("tf") * F.col("coef")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") > 0).cast("int").alias("prediction"), "label")


def confusion_counts(predictions: DataFrame) -> DataFrame:
    p, y = F.col("prediction"), F.col("label")
    return predictions.agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
    )


def precision_recall_f1(counts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """precision, recall and their harmonic mean; null where undefined.
    ``keep`` names columns of ``counts`` carried in front."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.try_divide(tp.cast("double"), tp + fp)
    recall = F.try_divide(tp.cast("double"), tp + fn)
    return counts.select(
        *(keep or []), "tp", "fp", "fn",
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def probability_cuts(thresholds: list[float]) -> list[tuple[str, float, float]]:
    """(rule, level, score cut): probability s(score) > t is score > ln(t / (1 - t))."""
    return [("probability", float(t), math.log(t / (1.0 - t))) for t in thresholds]


def top_share_cuts(predictions: DataFrame, shares: list[float], accuracy: int = 10000) -> list[tuple[str, float, float]]:
    """(rule, level, score cut) flagging about the top ``share`` of documents
    by score: the cut is the approximate (1 - share) quantile of the scores,
    from Spark's mergeable quantile sketch (a handful of numbers reach the
    driver). Counts at each cut are exact."""
    probs = [1.0 - s for s in shares]
    row = predictions.agg(F.percentile_approx("score", probs, accuracy).alias("q")).first()
    if row.q is None:
        return []
    return [("top_share", float(s), float(q)) for s, q in zip(shares, row.q)]


def threshold_report(predictions: DataFrame, cuts: list[tuple[str, float, float]]) -> DataFrame:
    """``rule, level, score_cut, tp, fp, fn, precision, recall, f1`` with a
    document flagged positive when its score exceeds each cut. All cuts are
    counted in one aggregation (partial per task), then stacked one row each."""
    p, y = F.col("score"), F.col("label")
    counts = []
    for i, (_, _, cut) in enumerate(cuts):
        c = F.lit(float(cut))
        counts += [
            F.count_if((p > c) & (y == 1)).alias(f"tp{i}"),
            F.count_if((p > c) & (y == 0)).alias(f"fp{i}"),
            F.count_if((p <= c) & (y == 1)).alias(f"fn{i}"),
        ]
    row = predictions.agg(*counts)
    rows = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(float(level)).alias("level"), F.lit(float(cut)).alias("score_cut"),
                 F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
        for i, (rule, level, cut) in enumerate(cuts)
    ])
    stacked = row.select(F.explode(rows).alias("_r")).select("_r.*")
    return precision_recall_f1(stacked, keep=["rule", "level", "score_cut"])


ship_with_tasks(sys.modules[__name__])
