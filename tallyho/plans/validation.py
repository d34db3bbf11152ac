"""Cross-validated jobs on the labelled corpus: choosing the classifier's penalty, and finding wrong labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import logistic as G
from tallyho.operators.validation import ALL, Model, fit_models, held_out_scores, matrix_pass, with_folds
from tallyho.plans.classifier import Training, fit_training
from tallyho.sources.sinks import materialize
from tallyho.sources.tables import Tables, read_table
from tallyho.sources.tagged import parse_tagged_lines

PENALTIES = [1e-2, 1e-4, 1e-6, 1e-7, 1e-8]


def _folded_points(spark: SparkSession, tables: Tables, job: str, out: str | None, folds: int) -> tuple[Training, DataFrame, DataFrame]:
    """The training corpus, its numbered points, and the same points packed and cached."""
    training = fit_training(spark, tables, job, out)
    rows = with_folds(spark, G.point_rows(training.points), folds, training.folder + "/sorted_points")
    return training, rows, G.packed(rows).persist()


def tune_logistic_penalty(
    spark: SparkSession, tables: Tables, out: str | None = None, penalties: list[float] | None = None, folds: int = 5
) -> DataFrame:
    """``penalty, log_loss, chosen``: the mean loss of documents scored by models
    that did not see them, for each L2 penalty.

    The final models of all penalties are trained in the same passes as the
    folds; that of the chosen penalty is written to ``<out>/model``. Corpora with
    fewer documents than folds give no rows and no model.
    """
    penalties = penalties or PENALTIES
    training, points, blocks = _folded_points(spark, tables, "tune_logistic_penalty", out, folds)
    n, rows = points.count(), []
    if n >= folds:
        models = [Model(l2, fold) for l2 in penalties for fold in (*range(folds), ALL)]
        weights = fit_models(spark, points, blocks, training.size, models)
        _, held_out, _ = matrix_pass(spark, blocks, weights, models)
        loss = held_out.reshape(len(penalties), folds + 1).sum(axis=1) / n
        best = int(loss.argmin())
        rows = [(float(l2), float(loss[i]), i == best) for i, l2 in enumerate(penalties)]
        final = weights[:, best * (folds + 1) + folds]
        G.model_frame(spark, final, training.vocabulary).write.mode("overwrite").parquet(training.folder + "/model")
    blocks.unpersist()
    return materialize(spark, spark.createDataFrame(rows, "penalty double, log_loss double, chosen boolean"), training.folder + "/losses")


def suspect_labels(spark: SparkSession, tables: Tables, out: str | None = None, l2: float = 1e-6, folds: int = 5) -> DataFrame:
    """``doc_id, label, score`` of the documents whose label differs from what a
    classifier says that was trained without them.

    Their texts (all lines of the document, in order) are written to
    ``<out>/review``. Corpora with fewer documents than folds give no rows.
    """
    training, points, blocks = _folded_points(spark, tables, "suspect_labels", out, folds)
    models = [Model(l2, fold) for fold in range(folds)]
    if points.count() >= folds:
        scores = held_out_scores(spark, points, fit_models(spark, points, blocks, training.size, models, tolerance=1e-10), models)
    else:
        scores = points.select("doc_id", "label", F.lit(0.0).alias("score")).limit(0)
    suspects = materialize(spark, scores.filter((F.col("score") > 0).cast("int") != F.col("label")), training.folder + "/suspects")
    blocks.unpersist()
    texts = parse_tagged_lines(read_table(spark, tables, "train_lines")).join(suspects, "doc_id")
    lines = texts.groupBy("doc_id", "label", "score").agg(F.sort_array(F.collect_list(F.struct("line_id", "text"))).alias("lines"))
    lines.select("doc_id", "label", "score", F.col("lines.text").alias("texts")).write.mode("overwrite").parquet(training.folder + "/review")
    return suspects
