"""Labelled-corpus jobs: training points, logistic training variants,
held-out scoring and evaluation.

A court case is a document whose id starts with 'AU'; that prefix is the
positive label. The vocabulary is fitted on the training corpus only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import logistic as G
from tallyho.operators import text as X
from tallyho.operators.ranking import top_k
from tallyho.session import output_dir
from tallyho.sources.sinks import materialize
from tallyho.sources.tables import Tables, read_table, spread
from tallyho.sources.tagged import parse_tagged_lines

PROBE_WORDS = ["applicant", "and", "attack", "protein", "car"]


@dataclass
class Training:
    folder: str
    vocabulary: DataFrame  # word, pos, count
    points: DataFrame      # doc_id, label, pos, tf
    size: int


def _parsed(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    return parse_tagged_lines(spread(read_table(spark, tables, name), spark))


def _labelled(tf: DataFrame) -> DataFrame:
    return tf.select("doc_id", G.labelled_by_prefix(F.col("doc_id")).alias("label"), "pos", "tf")


def fit_training(spark: SparkSession, tables: Tables, job: str, out: str | None = None) -> Training:
    """Vocabulary and labelled TF points of the training corpus, written under the job folder."""
    folder = output_dir(spark, job, out)
    index = X.fit_index(spark, _parsed(spark, tables, "train_lines"), 0, folder, with_idf=False)
    points = materialize(spark, _labelled(index.tf), folder + "/points")
    return Training(folder, index.vocabulary, points, index.vocabulary.count())


def held_out(spark: SparkSession, tables: Tables, training: Training) -> DataFrame:
    """TF of the test corpus under the training vocabulary, labelled."""
    tf = X.vectorize(_parsed(spark, tables, "test_lines"), training.vocabulary)
    return _labelled(tf)


def _loss(spark: SparkSession, training: Training, bias: bool = False) -> G.GradientPass:
    rows = materialize(spark, G.point_rows(training.points), training.folder + "/point_rows")
    return G.GradientPass(spark, rows, training.size, bias)


def _save_trace(spark: SparkSession, rows, schema: str, path: str) -> DataFrame:
    return materialize(spark, spark.createDataFrame(rows, schema), path)


def training_points(spark: SparkSession, tables: Tables) -> DataFrame:
    return fit_training(spark, tables, "training_points").points


def probe_word_positions(spark: SparkSession, tables: Tables, out: str | None = None,
                         words: list[str] | None = None) -> DataFrame:
    """Vocabulary positions of probe words (null when absent); the training
    vocabulary is written to ``<out>/vocabulary``."""
    folder = output_dir(spark, "probe_word_positions", out)
    _, vocab = X.fit_vocabulary(spark, _parsed(spark, tables, "train_lines"), folder)
    probes = spark.createDataFrame([(w,) for w in (words or PROBE_WORDS)], "word string")
    return probes.join(F.broadcast(vocab.select("word", "pos")), "word", "left")


def held_out_term_frequency(spark: SparkSession, tables: Tables) -> DataFrame:
    return held_out(spark, tables, fit_training(spark, tables, "held_out_term_frequency"))


def fit_logistic_plain(spark: SparkSession, tables: Tables, out: str | None = None,
                       rate: float = 0.001, max_iter: int = 100, tol: float = 0.01) -> DataFrame:
    """Unregularised descent from 0; the cost trace goes to ``<out>/trace``."""
    training = fit_training(spark, tables, "fit_logistic_plain", out)
    loss = _loss(spark, training)
    b, trace = G.descend_plain(loss, rate, max_iter, tol)
    loss.release()
    _save_trace(spark, trace, "iteration int, cost double", training.folder + "/trace")
    return materialize(spark, G.model_frame(spark, b, training.vocabulary), training.folder + "/model")


def _norm_penalty(spark: SparkSession, tables: Tables, job: str, out: str | None,
                  rate: float, penalty: float, max_iter: int, tol: float):
    training = fit_training(spark, tables, job, out)
    loss = _loss(spark, training)
    b, trace = G.descend_norm_penalty(loss, rate, penalty, max_iter, tol)
    loss.release()
    trace_df = _save_trace(spark, trace, "iteration int, cost double", training.folder + "/trace")
    model = materialize(spark, G.model_frame(spark, b, training.vocabulary), training.folder + "/model")
    return model, trace_df


def fit_logistic_norm_penalty(spark: SparkSession, tables: Tables, out: str | None = None, rate: float = 0.01,
                              penalty: float = 0.1, max_iter: int = 200, tol: float = 0.5) -> DataFrame:
    """Descent with the scalar penalty ``penalty * ||b||`` added to every
    gradient component; returns the five highest-weighted words."""
    model, _ = _norm_penalty(spark, tables, "fit_logistic_norm_penalty", out, rate, penalty, max_iter, tol)
    return G.top_weights(model, 5)


def logistic_norm_penalty_trace(spark: SparkSession, tables: Tables, out: str | None = None, rate: float = 0.01,
                                penalty: float = 0.1, max_iter: int = 200, tol: float = 0.5) -> DataFrame:
    _, trace = _norm_penalty(spark, tables, "logistic_norm_penalty_trace", out, rate, penalty, max_iter, tol)
    return trace


def fit_logistic_intercept(spark: SparkSession, tables: Tables, out: str | None = None,
                           rate: float = 0.8, max_iter: int = 100, tol: float = 0.01) -> DataFrame:
    """Mean-gradient descent with a bias weight at position V (word null)."""
    training = fit_training(spark, tables, "fit_logistic_intercept", out)
    loss = _loss(spark, training, bias=True)
    b, trace = G.descend_plain(loss, rate, max_iter, tol, mean=True, strict=True)
    loss.release()
    _save_trace(spark, trace, "iteration int, cost double", training.folder + "/trace")
    return materialize(spark, G.model_frame(spark, b, training.vocabulary), training.folder + "/model")


@dataclass
class L2Model:
    training: Training
    model: DataFrame   # pos, word, coef
    trace: DataFrame   # iteration, cost, learning_rate, step_norm


def train_l2(spark: SparkSession, tables: Tables, job: str, out: str | None = None, **settings) -> L2Model:
    """L2-regularised descent with a growing rate (see ``descend_l2``); model
    and trace are written under the job folder."""
    training = fit_training(spark, tables, job, out)
    loss = _loss(spark, training)
    b, trace = G.descend_l2(loss, **settings)
    loss.release()
    trace_df = _save_trace(spark, trace, "iteration int, cost double, learning_rate double, step_norm double",
                           training.folder + "/trace")
    model = materialize(spark, G.model_frame(spark, b, training.vocabulary), training.folder + "/model")
    return L2Model(training, model, trace_df)


def logistic_l2_trace(spark: SparkSession, tables: Tables) -> DataFrame:
    return train_l2(spark, tables, "logistic_l2_trace").trace


def top_coefficient_words(spark: SparkSession, tables: Tables, k: int = 5) -> DataFrame:
    return G.top_weights(train_l2(spark, tables, "top_coefficient_words").model, k)


def _predictions(spark: SparkSession, tables: Tables, fitted: L2Model) -> DataFrame:
    return G.score_documents(held_out(spark, tables, fitted.training), fitted.model)


def logistic_predictions(spark: SparkSession, tables: Tables) -> DataFrame:
    return _predictions(spark, tables, train_l2(spark, tables, "logistic_predictions"))


def confusion_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    return G.confusion_counts(logistic_predictions(spark, tables))


def _false_positives(spark: SparkSession, tables: Tables, predictions: DataFrame, k: int) -> DataFrame:
    fp = predictions.filter((F.col("prediction") == 1) & (F.col("label") == 0)).select("doc_id")
    best = top_k(fp, k, [F.desc("doc_id")])
    texts = _parsed(spark, tables, "test_lines").join(F.broadcast(best.select("doc_id")), "doc_id", "left_semi")
    first = texts.groupBy("doc_id").agg(F.min_by("text", "line_id").alias("text"))
    return best.join(first, "doc_id").select("rank", "doc_id", "text")


def false_positive_samples(spark: SparkSession, tables: Tables, k: int = 3) -> DataFrame:
    fitted = train_l2(spark, tables, "false_positive_samples")
    return _false_positives(spark, tables, _predictions(spark, tables, fitted), k)


def evaluate_logistic_l2(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Train, classify the test corpus and report precision, recall and F1.
    Writes ``<out>/trace`` (cost NLL + 0.01 ||b||^2 per step), ``<out>/model``,
    ``<out>/predictions`` and ``<out>/false_positives`` (three, with text)."""
    fitted = train_l2(spark, tables, "evaluate_logistic_l2", out)
    folder = fitted.training.folder
    predictions = materialize(spark, _predictions(spark, tables, fitted), folder + "/predictions")
    _false_positives(spark, tables, predictions, 3).write.mode("overwrite").parquet(folder + "/false_positives")
    return G.precision_recall_f1(G.confusion_counts(predictions))


THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
TOP_SHARES = [0.01, 0.02, 0.05, 0.1, 0.2, 0.5]


def logistic_threshold_report(spark: SparkSession, tables: Tables, out: str | None = None,
                              thresholds: list[float] | None = None,
                              shares: list[float] | None = None) -> DataFrame:
    """Precision, recall and F1 of the optimal L2 classifier (as in
    predict_l2_optimum) on the held-out corpus at several operating points:
    probability thresholds (0.5 is the default rule, score > 0) and score
    cuts flagging the top 1% to 50% of documents, which stay informative
    when a strong penalty packs the probabilities near the class prior.
    Predictions are written to ``<out>/predictions``."""
    folder = output_dir(spark, "logistic_threshold_report", out)
    predictions = materialize(spark, predict_l2_optimum(spark, tables, folder), folder + "/predictions")
    cuts = G.probability_cuts(thresholds or THRESHOLDS) + G.top_share_cuts(predictions, shares or TOP_SHARES)
    return G.threshold_report(predictions, cuts)


def fit_logistic_l2_optimum(spark: SparkSession, tables: Tables, out: str | None = None,
                            l2: float = 0.01) -> DataFrame:
    """Exact minimiser of NLL / n + l2 ||b||^2 (L-BFGS); saved to ``<out>/model``."""
    training = fit_training(spark, tables, "fit_logistic_l2_optimum", out)
    loss = _loss(spark, training)
    b = G.minimize_l2(loss, l2)
    loss.release()
    return materialize(spark, G.model_frame(spark, b, training.vocabulary), training.folder + "/model")


def predict_l2_optimum(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    folder = output_dir(spark, "predict_l2_optimum", out)
    model = fit_logistic_l2_optimum(spark, tables, folder)
    training = Training(folder, spark.read.parquet(folder + "/vocabulary"), spark.read.parquet(folder + "/points"), 0)
    return G.score_documents(held_out(spark, tables, training), model)
