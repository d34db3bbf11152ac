"""k-means with incremental products against a plain NumPy version."""

import hashlib

import numpy as np
import pytest

from tallyho.llm import centroids, jobs


def plain_kmeans(vectors: np.ndarray, seeds: np.ndarray, rounds: int):
    centers = seeds.copy()
    for step in range(rounds + 1):
        distance = ((vectors[:, None, :] - centers[None]) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < rounds:
            for i in set(nearest.tolist()):
                centers[i] = vectors[nearest == i].sum(axis=0) // (nearest == i).sum()
    return nearest, distance[np.arange(len(vectors)), nearest], centers


@pytest.mark.parametrize("scale", [5, centroids.LARGEST])
def test_clusters_equal_plain_kmeans(spark, scale):
    pick = np.random.default_rng(1)
    vectors = pick.integers(-scale, scale + 1, (60, 7))
    vectors[40:50] = vectors[0]  # repeated vectors
    seeds = np.vstack([vectors[:5], vectors[:1]])  # a tie: the last centroid never gets a member
    rows = [(i // 2, v.tolist()) for i, v in enumerate(vectors)]
    found = centroids.cluster(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(7), seeds.tolist(), 3)
    nearest, distance, centers = plain_kmeans(vectors, seeds, 3)
    assert (found.centroids == centers).all()
    expected = sorted(zip([r[0] for r in rows], nearest.tolist(), distance.tolist(), strict=True))
    assert sorted(map(tuple, found.members.collect())) == expected


def test_only_changed_components_are_multiplied(monkeypatch):
    widths = []
    plain = centroids.times
    monkeypatch.setattr(centroids, "times", lambda v, c: widths.append(len(c)) or plain(v, c))
    vectors = np.arange(12).reshape(3, 4)
    before = np.array([[1, 2, 3, 4], [5, 6, 7, 8]])
    after = np.array([[1, 2, 3, 4], [5, 0, 7, 9]])
    assert (centroids.update_products(vectors, vectors @ before.T, before, after) == vectors @ after.T).all()
    assert widths == [2]


def embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_the_job_keeps_whole_vectors_and_reports_sums(spark, tmp_path):
    pick = np.random.default_rng(2)
    values = pick.normal(0, 0.3, (40, 64)).astype(np.float32)
    rows = [(i, v.tolist(), 9) for i, v in enumerate(values)]
    bad = [None, [], [1.0] * 63, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64]
    rows += [(100 + i, v, None) for i, v in enumerate(bad)]
    got = jobs.embedding_clusters(spark, embeddings(spark, tmp_path, rows)).toPandas().sort_values("vec_id")
    steps = np.floor(values.astype(float) * 64).astype(int)
    order = sorted(range(40), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    nearest, distance, centers = plain_kmeans(steps, steps[order[:16]], 3)
    assert got["vec_id"].tolist() == list(range(40))
    assert got["cluster"].tolist() == nearest.tolist()
    assert got["distance"].tolist() == distance.tolist()
    assert set(got["inertia"]) == {distance.sum()}
    assert got["cluster_inertia"].tolist() == [distance[nearest == c].sum() for c in nearest]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers.tolist()]
    assert got["centroid_sha256"].tolist() == [digests[c] for c in nearest]


def test_an_empty_table_has_no_clusters(spark, tmp_path):
    assert jobs.embedding_clusters(spark, embeddings(spark, tmp_path, [])).collect() == []
