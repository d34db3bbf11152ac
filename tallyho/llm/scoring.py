"""Language-model scores of documents, learned from a corpus.

Two models are learned from the same training documents:

* A byte model by prediction by partial matching: a trie of contexts up to
  three symbols long. A symbol seen after its context gets its share of the counts
  there; otherwise the model escapes to the shorter context, leaving out the
  symbols the longer one has already ruled out (symbol exclusion), and at last to
  a uniform choice. The 59 most frequent bytes are one symbol each, every other
  byte is two, predicted one after the other in the same way. All escape paths
  are worked out beforehand, so the trained model is one number per context and
  symbol: 2^24 in all, whatever the corpus.
* Word frequencies with add-one smoothing. Frequent words (a bounded number)
  are sent to every worker; the rest, seen or unseen, are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import saved

ORDER = 3  # symbols of context
SYMBOLS = 64
LEAD, STOP = 59, 63  # from LEAD to STOP: the first of a byte's two symbols; STOP: the mark around every text
END_WORD = b""  # the token at the end of every document; no word is empty
PIECE = 1 << 19  # bytes counted or scored at once
COMMON_WORDS = 200_000


def byte_counts(text: bytes) -> np.ndarray:
    total = np.zeros(256, np.int64)
    for at in range(0, len(text), PIECE):
        total += np.bincount(np.frombuffer(text, np.uint8, min(PIECE, len(text) - at), at), minlength=256)
    return total


def count_bytes(texts: DataFrame) -> np.ndarray:
    """How often each of the 256 bytes occurs in a binary column."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += byte_counts(text)
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], ["byte", "n"])

    found = texts.mapInArrow(counted, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(256, np.int64)
    counts[found["byte"]] = found["n"]
    return counts


def alphabet(counts: np.ndarray) -> np.ndarray:
    """Each byte's one or two symbols; SYMBOLS stands for no second one."""
    order = np.argsort(-counts, kind="stable")
    symbols = np.full((256, 2), SYMBOLS, np.uint32)
    symbols[order[:LEAD], 0] = np.arange(LEAD)
    rest = np.arange(256 - LEAD)
    symbols[order[LEAD:], 0], symbols[order[LEAD:], 1] = LEAD + rest // LEAD, rest % LEAD
    return symbols


def encode(text: bytes, symbols: np.ndarray) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    codes = symbols[:, 0][data]
    if (codes < LEAD).all():
        return codes
    both = symbols[data].reshape(-1)
    return both[both < SYMBOLS]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that few texts are Python objects at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def context_keys(texts: list[bytes], symbols: np.ndarray) -> Iterator[tuple[np.ndarray, list[int], list[int]]]:
    """For groups of texts: a key (three symbols of context, then the next one) for
    each symbol and stop mark, with the text numbers and where each text's keys begin."""
    parts, size = [], 0
    mark = np.full(ORDER, STOP, np.uint32)

    def joined():
        codes = np.concatenate([p for _, p in parts])
        keys = codes[:-3] << 18 | codes[1:-2] << 12 | codes[2:-1] << 6 | codes[3:]
        begin = np.cumsum([0] + [len(p) for _, p in parts])[:-1]
        keep = np.ones(len(keys), bool)
        for i in range(1, ORDER + 1):
            keep[begin[1:] - i] = False  # these reach into the next part
        return keys[keep], [i for i, _ in parts], (begin - ORDER * np.arange(len(begin))).tolist()

    for i, text in enumerate(texts):
        before = mark
        for at in range(0, len(text) + 1, PIECE):
            codes = np.concatenate((before, encode(text[at : at + PIECE], symbols)))
            if at + PIECE > len(text):
                codes = np.append(codes, mark[:1])
            before = codes[-ORDER:]
            parts.append((i, codes))
            size += len(codes)
            if size >= PIECE:
                yield joined()
                parts, size = [], 0
    if parts:
        yield joined()


def count_contexts(texts: DataFrame, symbols: np.ndarray) -> np.ndarray:
    """How often each symbol follows each context, for a binary column."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in in_slices(batches):
            for keys, _, _ in context_keys(batch.column(0).to_pylist(), symbols):
                total.update(dict(zip(*(x.tolist() for x in np.unique(keys, return_counts=True)), strict=True)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total.keys()), pa.int32()), pa.array(list(total.values()), pa.int64())], ["key", "n"]
        )

    rows = texts.mapInArrow(counted, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # at most 2^24 rows
    counts = np.zeros(SYMBOLS**4, np.int64)
    counts[found["key"]] = found["n"]
    return counts.reshape([SYMBOLS] * 4)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """log10 P(symbol | the three before) for every context, escapes included.

    An escape weighs as many occurrences as its context has different symbols.
    """
    table = np.empty(counts.shape, np.float32)
    two = counts.sum(axis=0)
    one = two.sum(axis=0)
    none = one.sum(axis=0)
    for last in range(SYMBOLS):
        levels = (counts[:, :, last], two[None, :, last], one[None, None, last], none[None, None])
        left = np.ones([SYMBOLS] * 3, bool)  # next symbols not ruled out yet, per context
        if LEAD <= last < STOP:
            left[:, :, min(LEAD, 256 - LEAD - LEAD * (last - LEAD)):] = False  # no byte has these two symbols
        result = np.zeros(left.shape)
        reach = np.ones((SYMBOLS, SYMBOLS, 1))  # probability of having escaped so far
        for seen in levels:
            here = seen * left
            left &= here == 0
            kinds = (here > 0).sum(axis=2, keepdims=True) * left.any(axis=2, keepdims=True)  # no escape to nothing
            weight = here.sum(axis=2, keepdims=True) + kinds
            result += reach * here / np.maximum(weight, 1)
            reach = np.where(weight > 0, reach * kinds / np.maximum(weight, 1), reach)
        result += reach * left / np.maximum(left.sum(axis=2, keepdims=True), 1)
        table[:, :, last] = np.log10(np.maximum(result, 1e-300))
    return table.reshape(-1)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (binary), ``n`` over a binary column; every text also ends in an END_WORD."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4000):
            total = Counter({END_WORD: batch.num_rows})
            for text in batch.column(0).to_pylist():
                total.update(text.lower().split())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total.keys()), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"]
            )

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """All words above a frequency that at most ``most`` words reach."""
    level = F.floor(4 * F.log2("n"))
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # some hundred levels
    held, lowest = 0, None
    for size in sizes:
        held += size["count"]
        if held > most:
            break
        lowest = size["level"]
    if lowest is None:
        return {}
    found = counts.filter(level >= lowest).toPandas()
    return dict(zip(map(bytes, found["word"]), found["n"].tolist(), strict=True))


def score(docs: DataFrame, training, key: str = "doc_id", text: str = "text", most_common: int = COMMON_WORDS) -> DataFrame:
    """Scores every row of ``docs`` after learning from those where ``training`` is true.

    Returns ``key, training, n_tokens, n_known, train_tokens, base_score, score``:
    the words (and one end mark) of the document, how many of them occur in the
    training texts, the training texts' tokens, the log10 probability under the
    smoothed word frequencies, and the byte model's log10 probability of the
    text. Words are lower-cased (A-Z) and separated by ASCII white space. Null
    texts count as empty; repeated rows are scored, and learned from, each time.
    With nothing to learn from, all bytes and all words are equally likely.
    """
    whole = docs.select(
        F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"), training.alias("training")
    )
    learned = whole.filter("training").select("text")
    symbols = alphabet(count_bytes(learned))
    table = code_lengths(count_contexts(learned, symbols))
    counts = saved(word_counts(learned), "word-counts")
    size = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    tokens = size["tokens"] or 0
    log_total = float(np.log10(tokens + size["words"] + 1))
    shared = docs.sparkSession.sparkContext.broadcast((table, symbols, common_words(counts, most_common)))
    kind = docs.schema[key].dataType.simpleString()
    numbers = ["n_tokens", "n_known"]
    names = [key, "training", *numbers, "logs", "score", "others"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, symbols, known = shared.value
        for batch in in_slices(batches):
            texts = batch.column(1).to_pylist()
            sums = np.zeros(len(texts))
            for keys, rows, begin in context_keys(texts, symbols):
                np.add.at(sums, rows, np.add.reduceat(table[keys], begin, dtype=np.float64))
            n_tokens, n_known, logs, others = [], [], [], []
            for text in texts:
                words = text.lower().split()
                words.append(END_WORD)
                found = list(map(known.get, words))
                missing = [w for w, n in zip(words, found, strict=True) if n is None]
                hits = np.array([n for n in found if n] if missing else found, np.float64)
                n_tokens.append(len(words))
                n_known.append(len(hits))
                logs.append(float(np.log10(hits + 1).sum()))
                others.append(missing)
            columns = [batch.column(0), batch.column(2), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64())]
            columns += [pa.array(logs, pa.float64()), pa.array(sums), pa.array(others, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` {kind}, training boolean, n_tokens long, n_known long, logs double, score double, others array<binary>"
    rows = saved(whole.mapInArrow(scored, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = rows.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    looked_up = (
        rare.join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    return rows.drop("others").join(looked_up, "row", "left").select(
        key,
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )
