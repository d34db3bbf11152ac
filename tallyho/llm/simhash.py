"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

A document's fingerprint has a bit set where over half of its shingle hashes
have it set. Fingerprints that differ in few bits are linked; the classes of
near duplicates are the connected components of these links.

The index finds all links without comparing all pairs:

* Upper nodes are shared masked bit patterns. The 64 bits are cut into
  ``max_distance + 4`` blocks; two fingerprints within ``max_distance`` bits
  agree on at least four of them, so each fingerprint goes under one node per
  choice of the agreeing blocks and no link is lost. At a distance of 2 a node
  fixes 42 bits or more: it can never hold more than 2^22 fingerprints,
  however many documents look alike.
* Below a node, fingerprints lie in Gray order, where neighbours share long
  patterns. Groups of 16 neighbours store the bits all members share; groups
  of groups take over what their members have in common. A search walks down
  from the node, adding up the differences in these shared bits, and drops a
  whole group as soon as they exceed the distance.

Each node reports its own classes as stars (every member linked to the
smallest), so the number of links grows with the fingerprints, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import saved
from tallyho.llm.components import connected_components

FAN = 16
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of one text's word shingles, as a signed 64-bit number."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    while some := [xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, 65536)]:
        ones += np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint`` (long) for every row of ``docs``.

    A-Z is lower-cased, words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; a null or blank text has the
    fingerprint 0.
    """
    kind = docs.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [key, "fingerprint"])

    return docs.select(key, F.col(text).cast("binary").alias("text")).mapInArrow(
        rows, f"`{key}` {kind}, fingerprint long"
    )


def block_masks(max_distance: int) -> list[int]:
    """Masks of the fixed blocks: one for each choice of the blocks that may differ."""
    blocks = max_distance + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    full = (1 << 64) - 1
    return [full - sum(bits[i] for i in free) for free in combinations(range(blocks), max_distance)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Positions of 64-bit words in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of every pair (a, b); a class's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def classes_below(node: np.ndarray, codes: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the position of the smallest one in its class.

    ``node`` numbers the upper nodes in ascending order; ``codes`` lie in Gray
    order within a node. Only fingerprints under the same node are compared.
    """
    n = len(codes)
    levels = [(codes, ~codes, node, None)]  # bits all members have set, bits none has set, node, first child
    while len(levels[-1][2]) > len(np.unique(node)):
        ones, zeros, of, _ = levels[-1]
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        place = np.arange(len(of)) - np.repeat(first, np.diff(np.r_[first, len(of)]))
        start = np.flatnonzero(place % FAN == 0)
        levels.append((np.bitwise_and.reduceat(ones, start), np.bitwise_and.reduceat(zeros, start), of[start], start))
    top_of_node = np.searchsorted(levels[-1][2], node)
    label, held = np.arange(n), []
    for low in range(0, n, 256):
        query = np.arange(low, min(low + 256, n))
        group = top_of_node[query]
        differing = np.bitwise_count(codes[query] & levels[-1][1][group]).astype(np.int16)
        differing += np.bitwise_count(~codes[query] & levels[-1][0][group])
        for depth in range(len(levels) - 1, 0, -1):
            ones, zeros, _, start = levels[depth]
            child_ones, child_zeros = levels[depth - 1][:2]
            count = np.diff(np.r_[start, len(child_ones)])[group]
            parent = np.repeat(group, count)
            child = np.repeat(start[group] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            query, differing = np.repeat(query, count), np.repeat(differing, count)
            code = codes[query]
            differing += np.bitwise_count(code & child_zeros[child] & ~zeros[parent])
            differing += np.bitwise_count(~code & child_ones[child] & ~ones[parent])
            near = differing <= max_distance
            query, group, differing = query[near], child[near], differing[near]
        later = group > query
        held.append((query[later], group[later]))
        if sum(len(a) for a, _ in held) > 1 << 20 or low + 256 >= n:
            label = merge_labels(label, *(np.concatenate(x) for x in zip(*held, strict=True)))
            held = []
    return label


def links_below_nodes(batches: Iterator[pa.RecordBatch], masks: list[int], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Stars of near fingerprints for rows (mask number, fingerprint) sorted by node."""
    table = np.array(masks, np.uint64)

    def stars(mask: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        pattern = codes & table[mask]
        starts = np.r_[True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])]
        node = np.cumsum(starts)
        shared = ~(starts & np.r_[starts[1:], True])  # alone under its node: nothing to link
        node, codes = node[shared], codes[shared]
        if not len(codes):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["a", "b"])
        order = np.lexsort((gray_rank(codes), node))
        node, codes = node[order], codes[order]
        label = classes_below(node, codes, max_distance)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays(
            [pa.array(codes[linked].view(np.int64)), pa.array(codes[label[linked]].view(np.int64))], ["a", "b"]
        )

    kept = (np.empty(0, np.int32), np.empty(0, np.uint64))
    for batch in batches:
        mask = np.r_[kept[0], batch.column(0).to_numpy()]
        codes = np.r_[kept[1], batch.column(1).to_numpy().view(np.uint64)]
        if not len(codes):
            continue
        pattern = codes & table[mask]
        last = int(np.flatnonzero((mask != mask[-1]) | (pattern != pattern[-1]))[-1:].sum() + 1)
        last = 0 if (mask[0], pattern[0]) == (mask[-1], pattern[-1]) else last  # its last node may go on
        if last:
            yield stars(mask[:last], codes[:last])
        kept = (mask[last:], codes[last:])
    if len(kept[0]):
        yield stars(*kept)


def near_links(codes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``codes`` (one distinct
    long column) within ``max_distance`` bits of each other."""
    masks = block_masks(max_distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    code = codes.columns[0]
    pattern = F.element_at(F.array(*map(F.lit, signed)), F.col("mask") + 1).bitwiseAND(F.col("code"))
    placed = codes.select(F.explode(F.array(*(F.lit(i) for i in range(len(masks))))).alias("mask"), F.col(code).alias("code"))
    return (
        placed.repartition(F.col("mask"), pattern)
        .sortWithinPartitions(F.col("mask"), pattern)
        .mapInArrow(lambda batches: links_below_nodes(batches, masks, max_distance), "a long, b long")
    )


def near_duplicate_classes(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's key, fingerprint and class: ``key, fingerprint, component_id``.

    ``component_id`` is the smallest key among all documents that can be
    reached over links of at most ``max_distance`` differing bits, the document
    itself included. Equal fingerprints are one node, so copies cost one row.
    Repeated keys keep one row each; null keys get a class but never name one
    (a class of null keys only has a null id). An empty table gives an empty
    result.
    """
    codes = saved(fingerprints(docs, shingle, key, text), "fingerprints")
    distinct = codes.groupBy("fingerprint").agg(F.min(key).alias("first"))
    parts = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    placed = distinct.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("part")
    )
    names = placed.groupBy("part").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "part").select("fingerprint", "component_id")
    return codes.join(named, "fingerprint").select(key, "fingerprint", "component_id")
