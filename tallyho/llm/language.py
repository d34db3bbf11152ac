"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language, one pass over the labelled documents.
The log-probability matrix (n-gram buckets x languages) has a fixed number of
rows and is broadcast; texts are scored in batches with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
LONGEST = 3  # n-grams of 1 to 3 characters
PIECE = 1 << 18  # characters hashed at once, so that long texts need no more memory
UNKNOWN = "und"
HASHES = 1 << 48  # steps in which a share of the rows can be set


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # float32, one row per bucket and one column per language


def pieces(texts: list[str | None]) -> Iterator[tuple[int, str]]:
    """Lower-cased texts between blanks, in overlapping pieces of bounded length."""
    for i, text in enumerate(texts):
        padded = f" {(text or '').lower()}  "
        for start in range(0, len(padded) - 2, PIECE):
            yield i, padded[start : start + PIECE + 2]


def grouped(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """The pieces in groups of about ``PIECE`` characters."""
    rows, parts, size = [], [], 0
    for row, part in pieces(texts):
        rows.append(row)
        parts.append(part)
        size += len(part)
        if size >= PIECE:
            yield rows, parts
            rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def hashed(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 1-, 2- and 3-grams at each character, and each part's
    first and last position: the two characters after it only look ahead."""
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum([len(p) for p in parts])
    bounds = np.column_stack((np.r_[0, ends[:-1]], ends - 2)).ravel()
    grams = np.empty((LONGEST, len(codes)), np.uint32)
    value = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        value = value * np.uint32(0x01000193) + np.r_[codes[n:], codes[:n]] + np.uint32(n + 1)
        grams[n] = (value * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return grams, bounds


def count_grams(texts: list[str]) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    for _, parts in grouped(texts):
        grams, bounds = hashed(parts)
        keep = np.ones(grams.shape[1], bool)
        keep[bounds[1::2]] = keep[bounds[1::2] + 1] = False
        counts += np.bincount(grams[:, keep].ravel(), minlength=BUCKETS)
    return counts


def even_share(sizes: list[int], most: int) -> float:
    """How many documents a language may give if all together give ``most``;
    what small languages leave over goes to the others."""
    for i, size in enumerate(sorted(sizes)):
        share = most / (len(sizes) - i)
        if size > share:
            return share
        most -= size
    return float("inf")


def training_sample(docs: DataFrame, max_documents: int, text: str, lang: str, key: str) -> DataFrame:
    """``text, lang`` of about ``max_documents`` labelled rows: small languages in
    full, and even shares of the others.

    Rows are chosen by a hash of key and text, so that copies of a text are
    chosen one by one, and the same table always gives the same sample.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = even_share(list(sizes.values()), max_documents)
    limits = [F.lit(x) for name, size in sizes.items() if size > share for x in (name, int(share / size * HASHES))]
    if limits:
        place = F.pmod(F.xxhash64("key", "text"), F.lit(HASHES))
        labelled = labelled.filter(place < F.coalesce(F.create_map(*limits)[F.col("lang")], F.lit(HASHES)))
    return labelled.select("text", "lang")


def train(
    docs: DataFrame, max_documents: int = 100_000, text: str = "text", lang: str = "lang", key: str = "doc_id"
) -> LanguageModel:
    """Learns from the rows of ``docs`` that have a text and a language.

    At most about ``max_documents`` of them are used, from all languages: more
    do not improve so small a model.
    """
    chosen = training_sample(docs, max_documents, text, lang, key)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_lang.setdefault(name, []).append(t)
            for name, texts in by_lang.items():
                total[name] = total.get(name, 0) + count_grams(texts)
        for name, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen])],
                ["lang", "bucket", "n"],
            )

    sums = chosen.mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = sums.toPandas()  # at most BUCKETS rows a language
    languages = sorted(found["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"], np.searchsorted(languages, found["lang"])] = found["n"]
    smoothed = counts + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    scores = np.zeros((len(texts), len(model.languages)))
    if model.languages:
        for rows, parts in grouped(texts):
            grams, bounds = hashed(parts)
            each = model.weights[grams[0]]
            for n in range(1, LONGEST):
                each += model.weights[grams[n]]
            np.add.at(scores, rows, np.add.reduceat(each, bounds, axis=0, dtype=np.float64)[::2])
    known = np.array([bool(model.languages) and t is not None and any(map(str.isalpha, t)) for t in texts], bool)
    best = np.zeros(len(texts), int)
    score = np.zeros(len(texts))
    if known.any():
        best = scores.argmax(axis=1)
        with np.errstate(under="ignore"):
            score = np.where(known, 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], score


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.

    ``lang_pred`` is ``und`` with score 0 for a null text, a text without
    letters, or a model that saw no labelled text. Ties go to the first
    language in alphabetical order. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights))

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for texts in batches:
            names, score = predict(texts.tolist(), model)
            yield pd.DataFrame({"lang_pred": names, "score": score})

    others = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, guess(F.col(text)).alias("guess")).select(*(c for c in docs.columns if c not in ("lang_pred", "score")), "guess.*")
