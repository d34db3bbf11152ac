"""k-means on integer vectors with an incremental distance matrix.

Each vector keeps its exact dot products with all centroids. When centroids
move, only the components that changed are multiplied and added to the stored
products; distances then follow from |v|^2 - 2 v.c + |c|^2 without touching the
other components. All sums are integers, so results do not depend on how rows
are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import saved

LARGEST = 1 << 26  # components up to this size keep all distances within 64 bits (up to 256 components)
EXACT = 1 << 53  # integers up to this size are exact as floating-point numbers


@dataclass
class Clusters:
    members: DataFrame  # the key, cluster, distance (squared)
    centroids: np.ndarray  # one row per cluster, int64


def times(vectors: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Exact dot products of all rows with one vector; in floating point where that cannot round."""
    most = int(np.abs(vectors).max(initial=0)) * int(np.abs(change).max(initial=0)) * len(change)
    if most < EXACT:
        return (vectors.astype(np.float64) @ change.astype(np.float64)).astype(np.int64)
    return vectors @ change


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64, copy=False)


def update_products(vectors: np.ndarray, products: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``products`` (vectors x centroids) after the centroids moved from ``before`` to ``after``."""
    products = products.copy()
    for i, change in enumerate(after - before):
        changed = np.flatnonzero(change)
        if len(changed):
            products[:, i] += times(vectors[:, changed], change[changed])
    return products


def assigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The rows with updated products, their nearest centroid (ties: smaller number) and its squared distance."""
    k, width = after.shape
    names = state.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width)
            products = update_products(vectors, matrix(batch.column(2), k), before, after)
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + (after * after).sum(axis=1)
            nearest = distances.argmin(axis=1)
            offsets = pa.array(np.arange(len(vectors) + 1) * k, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.ListArray.from_arrays(offsets, pa.array(products.ravel())),
                    pa.array(nearest.astype(np.int32)),
                    pa.array(distances[np.arange(len(vectors)), nearest]),
                ],
                [*names[:3], "cluster", "distance"],
            )

    kind = state.schema[0].dataType.simpleString()
    return state.select(*names[:3]).mapInArrow(
        rows, f"`{names[0]}` {kind}, vector array<bigint>, products array<bigint>, cluster int, distance long"
    )


def moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the exact floor of its members' mean; one without members stays."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            np.add.at(total, batch.column(0).to_numpy(), np.insert(matrix(batch.column(1), width), width, 1, axis=1))
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["cluster", "place", "total"])

    parts = state.select("cluster", "vector").mapInArrow(sums, "cluster long, place long, total long")
    total = np.zeros((len(centroids), width + 1), np.int64)
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        total[r["cluster"], r["place"]] = r["total"]
    filled = total[:, width] > 0
    after = centroids.copy()
    after[filled] = total[filled, :width] // total[filled, width:]
    return after


def cluster(vectors: DataFrame, seeds: list[list[int]], rounds: int, key: str = "vec_id", vector: str = "vector") -> Clusters:
    """Assigns every row of ``vectors`` to the nearest of ``seeds``, moves the
    centroids ``rounds`` times, and assigns once more.

    All vectors have as many components as the seeds, none null and none beyond
    ``LARGEST``. Repeated rows count each time. Without seeds there are no
    members. Products are written to shared storage after each round, so a lost
    executor repeats at most one round.
    """
    if not seeds:
        nothing = vectors.limit(0).select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clusters(nothing, np.zeros((0, 0), np.int64))
    after = np.array(seeds, np.int64)
    before = np.zeros_like(after)  # all products start at zero, as with centroids at the origin
    start = F.array_repeat(F.lit(0).cast("long"), len(seeds))
    state = vectors.select(key, F.col(vector).cast("array<bigint>").alias("vector"), start.alias("products"))
    for _ in range(rounds):
        state = saved(assigned(state, before, after), "centroid-products")
        before, after = after, moved(state, after)
    state = saved(assigned(state, before, after), "centroid-products")
    return Clusters(state.select(key, "cluster", "distance"), after)
