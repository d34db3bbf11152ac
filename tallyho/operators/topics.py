"""Topics of documents by k-means over unit-length sparse vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``doc_id, pos, weight`` scaled to length 1; documents of zero length are left out."""
    lengths = vectors.groupBy("doc_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return vectors.join(lengths.filter("length > 0"), "doc_id").select("doc_id", "pos", (F.col("weight") / F.col("length")).alias("weight"))


def assign_topics(units: DataFrame, size: int, k: int, rounds: int = 200, seed: int = 7) -> DataFrame:
    """``doc_id, cluster`` (0 to k - 1) of unit vectors with positions below ``size``.

    A row per document is read in every round; the ``k`` means, ``size``
    numbers each, are all that is sent to every task.
    """

    @F.udf(VectorUDT())
    def sparse(entries):
        return Vectors.sparse(size, [(e.pos, e.weight) for e in entries])

    points = units.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "weight"))).alias("entries"))
    points = points.select("doc_id", sparse("entries").alias("features")).persist()
    if points.isEmpty():
        return units.select("doc_id", F.lit(0).alias("cluster"))
    model = KMeans(k=k, maxIter=rounds, tol=1e-9, seed=seed, predictionCol="cluster").fit(points)
    return model.transform(points).select("doc_id", "cluster")


def topic_means(units: DataFrame, topics: DataFrame) -> DataFrame:
    """``cluster, documents, pos, weight``: the means of the topics' members, without zeros."""
    sizes = topics.groupBy("cluster").agg(F.count("*").alias("documents"))
    sums = units.join(topics, "doc_id").groupBy("cluster", "pos").agg(F.sum("weight").alias("total"))
    return sums.join(F.broadcast(sizes), "cluster").select(
        "cluster", "documents", "pos", (F.col("total") / F.col("documents")).alias("weight")
    )
