"""Packing tokenised documents into sequences of a fixed length, best fit first.

The plan is made from the histogram of piece lengths, not from the documents:
at most ``capacity`` counts reach the driver, whatever the corpus size. The
planner opens and fills whole groups of equal sequences at a time and notes
runs: "the pieces of this length with ranks a to b go to these sequences, at
this offset". Pieces then take their slots by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.common import saved, worker_state

END_OF_TEXT = 1
KNOWN_WORDS = 1 << 19  # words whose ids a Python worker remembers
LATIN_END = "ɐ"


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of white-space separated words.

    For tokenizers that never join tokens across a blank or line break, a
    text's ids are its words' ids in a row, so each word is encoded once. Words
    of Latin letters go straight to the tokenizer's merge model, and a final
    comma or full stop is a token run of its own; all others take the
    tokenizer's whole path.
    """

    def __init__(self, path: str, most: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.letters: dict[str, str] = {}

    def letter(self, char: str) -> str:
        if char not in self.letters:
            self.letters[char] = self.tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
        return self.letters[char]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        lower = word.lower()
        if lower.isalpha() and max(lower) < LATIN_END:
            ids = [t.id for t in self.tokenizer.model.tokenize("".join(map(self.letter, lower)))]
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            self[word] = found = self[word[:-1]] + self[word[-1]]
            return found
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str, text: str, with_ids: bool, known_words: int) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, [ids,] task, nth.

    ``nth`` counts the pieces of equal length within the task, from 0.
    """
    kind = docs.schema[key].dataType.simpleString()
    fields = [(key, kind), ("piece", "int"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")]
    fields += [("ids", "binary")] * with_ids + [("task", "long"), ("nth", "long")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_state(f"ids of {tokenizer}", lambda: WordIds(tokenizer, known_words))
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            source, piece, start, length, crc, parts, nth = [], [], [], [], [], [], []
            for i, t in enumerate(batch.column(1).to_pylist()):
                ids = b"".join(map(words.__getitem__, (t or "").replace("\n", " ").split(" "))) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    source.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(n)
                    crc.append(zlib.crc32(part))
                    nth.append(seen[n])
                    seen[n] += 1
                    if with_ids:
                        parts.append(part)
            columns = [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(c, pa.int64()) for c in (start, length, crc)]
            columns += [pa.array(parts, pa.binary())] * with_ids
            columns += [pa.array([task] * len(source), pa.int64()), pa.array(nth, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])

    return docs.select(key, F.col(text).alias("text")).mapInArrow(
        rows, ", ".join(f"`{name}` {kind}" for name, kind in fields)
    )


def plan_slots(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing over counts: rows (length, first rank, first sequence,
    sequences, offset), sorted by length and first rank.

    A run's rank r lies in sequence ``first + (r - first rank) % sequences``
    at ``offset + (r - first rank) // sequences * length``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    room: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), ascending
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(room, (length, -1, -1))
            if at < len(room):
                free, first, sequences = room.pop(at)
            else:
                free, first, sequences = capacity, opened, -(-left // (capacity // length))
                opened += sequences
            each = min(left, free // length)
            used = min(sequences, left // each)
            if used < sequences:
                insort(room, (free, first + used, sequences - used))
            runs.append((length, rank, first, used, capacity - free))
            rank += each * used
            left -= each * used
            if free > each * length:
                insort(room, (free - each * length, first, used))
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 4096,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """Every document's pieces and their places in sequences of ``capacity`` tokens.

    Returns ``key, piece, start, length, ids_crc32, sequence_id, offset`` and,
    with ``with_ids``, the token ids (``ids``, little-endian unsigned 32-bit).
    A document is its token ids and an end mark; only documents longer than a
    sequence are cut. Null and empty texts are a single end mark. Repeated rows
    are packed as often as they occur. ``tokenizer`` is a tokenizer file whose
    tokens never cross white space, by default ``word_bpe_49k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names; executors
    must find it under the same path. A worker remembers the ids of
    ``known_words`` words; fewer take less memory and more time.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(token_pieces(docs, tokenizer, capacity, key, text, with_ids, known_words), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.sparkContext.broadcast(plan_slots(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = runs.value
        width = np.int64(1) << 40
        run = plan[np.searchsorted(plan[:, 0] * width + plan[:, 1], length.to_numpy() * width + rank.to_numpy(), "right") - 1]
        height, place = np.divmod(rank.to_numpy() - run[:, 1], run[:, 3])
        return pd.DataFrame({"sequence_id": run[:, 2] + place, "offset": run[:, 4] + height * length.to_numpy()})

    ranked = pieces.join(ranks, ["length", "task"]).withColumn("slot", slot("length", F.col("base") + F.col("nth")))
    return ranked.select(key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "slot.*")
