"""Exact highest inner products by MaxScore over blocks of vectors.

Each dimension is a query term and a block of stored vectors is a shard that
keeps, per dimension, the highest and lowest value it holds. These bound what a
dimension can add to a query's score. Per query, dimensions are sorted by their
bound; the strongest are *essential* and are added up for every vector of the
shard. The weaker ones together cannot lift a vector over the query's current
k-th best score by themselves, so they are looked at only for the vectors that
are still competitive. Shards report their best k per query, and the overall
best k are merged from these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.common import saved

SHARD = 1 << 13  # vectors in a shard
QUERIES = 1 << 11  # queries in a block
ESSENTIAL = 0.75  # share of the summed bounds that the essential dimensions make up
EXACT = 1 << 53  # doubles hold all integers up to here


def best_in_shard(
    queries: np.ndarray, vectors: np.ndarray, order: np.ndarray, skip: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query, vector, score) of each query's k highest products; ties go to the lower ``order``.

    ``skip`` holds, per query, the position of a vector to leave out, or -1.
    """
    high, low = vectors.max(axis=0), vectors.min(axis=0)
    bounds = np.maximum(queries * high, queries * low)  # what each dimension adds at most
    weight = np.abs(queries) * (high - low)
    rank = np.argsort(-weight, axis=1, kind="stable")
    reached = np.cumsum(np.take_along_axis(weight, rank, axis=1), axis=1)
    early = np.r_["1", np.zeros((len(queries), 1), reached.dtype), reached[:, :-1]] < ESSENTIAL * reached[:, -1:]
    essential = np.zeros(queries.shape, bool)
    np.put_along_axis(essential, rank, early, axis=1)
    rest = np.where(essential, 0, bounds).sum(axis=1)
    partial = np.where(essential, queries, 0) @ vectors.T
    own = np.flatnonzero(skip >= 0)
    allowed = np.ones(partial.shape, bool)
    allowed[own, skip[own]] = False
    found = []
    for q in range(len(queries)):
        scores, weak = partial[q], np.flatnonzero(~essential[q])
        candidates = np.flatnonzero(allowed[q])
        if len(candidates) > k:
            # whole scores of the most promising vectors give the score to beat
            first = candidates[np.argpartition(-scores[candidates], k - 1)[:k]]
            beat = (scores[first] + vectors[first][:, weak] @ queries[q, weak]).min()
            candidates = candidates[scores[candidates] + rest[q] >= beat]
        whole = scores[candidates] + vectors[candidates][:, weak] @ queries[q, weak]
        top = np.lexsort((order[candidates], -whole))[:k]
        found.append((np.full(len(top), q), candidates[top], whole[top]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def packed_shards(vectors: DataFrame, width: int) -> DataFrame:
    """Rows (key, vector, query flag) as blocks of up to SHARD: ``shard, ids, data, wanted``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                ids, values, wanted = (c.slice(at, SHARD) for c in batch.columns)
                sizes = np.diff(values.offsets.to_numpy())
                data = np.zeros((len(values), width), "<i8")
                data[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
                packed = ids.to_numpy().astype("<i8"), data, wanted.to_numpy(zero_copy_only=False)
                columns = [pa.array([shard], pa.int64()), *(pa.array([x.tobytes()], pa.binary()) for x in packed)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "ids", "data", "wanted"])
                shard += 1

    return vectors.mapInArrow(blocks, "shard long, ids binary, data binary, wanted binary")


def query_blocks(shards: DataFrame, width: int) -> DataFrame:
    """The shards' query rows in blocks of up to QUERIES: ``q_ids, q_shards, q_places, q_data``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ids, data, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place = np.flatnonzero(np.frombuffer(wanted, bool))
                found = np.frombuffer(data, "<i8").reshape(-1, width)[place]
                columns = [np.frombuffer(ids, "<i8")[place], np.full(len(place), shard), place]
                columns = [*map(pa.array, columns), pa.array([row.tobytes() for row in found], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shard", "place", "data"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES):
                part = batch.slice(at, QUERIES)
                packed = [c.to_numpy().astype("<i8").tobytes() for c in part.columns[:3]]
                packed.append(b"".join(part.column(3).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.binary()) for x in packed], ["q_ids", "q_shards", "q_places", "q_data"]
                )

    found = saved(shards.mapInArrow(rows, "id long, shard long, place long, data binary"), "queries")
    return found.repartition(max(1, -(-found.count() // QUERIES))).mapInArrow(
        blocks, "q_ids binary, q_shards binary, q_places binary, q_data binary"
    )


def highest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row.

    ``vectors`` has a long key and an array of longs; the condition ``is_query``
    picks the queries. Every other row is a candidate, also one that repeats the
    query's key. Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller key. Vectors of different lengths are compared as if the shorter
    were filled up with zeros; scores must fit a long. Rows without a key or
    vector, or with null components, take no part. A repeated query row is
    answered each time. Fewer than ``k`` candidates are all returned.

    Blocks of queries meet blocks of vectors, so memory is bounded by two
    blocks, and only the best ``k`` of each pair of blocks are shuffled.
    """
    whole = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), is_query.alias("query")).dropna()
    whole = whole.filter(~F.exists("vector", lambda x: x.isNull()))
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    shape = whole.agg(F.max(F.size("vector")).alias("width"), F.max(largest).alias("top")).first()
    width, top = shape["width"] or 0, shape["top"] or 0
    number = np.float64 if width * top * top < EXACT else np.int64
    shards = saved(packed_shards(whole, width), "vector-shards")
    queries = saved(query_blocks(shards, width), "query-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                q_ids, q_shards, q_places = (np.frombuffer(row[c], "<i8") for c in ("q_ids", "q_shards", "q_places"))
                asked = np.frombuffer(row["q_data"], "<i8").reshape(-1, width).astype(number)
                stored = np.frombuffer(row["data"], "<i8").reshape(-1, width).astype(number)
                q, v, score = best_in_shard(asked, stored, ids, np.where(q_shards == row["shard"], q_places, -1), k)
                columns = [q_shards[q], q_places[q], q_ids[q], ids[v], score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns)], ["q_shard", "q_place", "query_id", "vec_id", "score"]
                )

    found = queries.crossJoin(shards.drop("wanted")).mapInArrow(
        search, "q_shard long, q_place long, query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("q_shard", "q_place").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
