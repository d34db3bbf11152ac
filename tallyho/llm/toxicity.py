"""Toxic texts, told by which of two zstandard dictionaries compresses their words better.

One dictionary is made of words that are common in ordinary text, the other of
words that are typical of toxic text. Every word of a text is a window: it is
compressed with both dictionaries, and the two lengths together say how likely
a text that holds such a word is toxic. A text is as toxic as its worst window.
Spellings near a known word still share most of it with the dictionary.

What each pair of lengths means is calibrated on labelled texts that the
dictionaries were not made from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import saved, worker_state

WINDOW = re.compile(r"\w{1,64}")
LENGTHS = 64  # longer compressed windows count as this long
DICTIONARY = 1 << 13  # bytes
TYPICAL = 4  # times as frequent in toxic texts as in ordinary ones
TOXIC_WINDOWS = 100
ORDINARY_WINDOWS = 1000
KNOWN_WINDOWS = 1 << 18  # windows whose score a worker remembers


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    scores: np.ndarray  # for each pair of compressed lengths
    without_words: float

    @property
    def name(self) -> str:
        return sha256(self.ordinary + b"|" + self.toxic + self.scores.tobytes()).hexdigest()


def windows(text: str | None) -> set[str]:
    return set(WINDOW.findall((text or "").lower()))


def encoded(window: str) -> bytes:
    """Two bytes a character: two equal characters are already worth a reference to the dictionary."""
    return f" {window} ".encode("utf-16-le", "surrogatepass")


def dictionary(ranked: list[str]) -> bytes:
    """The windows, best first, as dictionary content; the best ones go last, where references are shortest."""
    return b" " * 8 + b"".join(map(encoded, reversed(ranked)))[-DICTIONARY:]


def length_pairs(ordinary: bytes, toxic: bytes):
    """A function that gives each window the number of its pair of compressed lengths."""
    import zstandard

    settings = zstandard.ZstdCompressionParameters.from_level(
        12, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
    )
    compress = [
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=settings,
        ).compress
        for content in (ordinary, toxic)
    ]

    def pair(window: str) -> int:
        a, b = (min(len(f(encoded(window))), LENGTHS - 1) for f in compress)
        return a * LENGTHS + b

    return pair


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, key: str, text: str, label: str) -> DataFrame:
    """``text, toxic, part`` of about ``most`` labelled rows, chosen by a hash of the key.

    A key with several labels is toxic if one of them says so. Only the chosen
    labels are joined, so their number is bounded and texts are not shuffled.
    """
    known = labels.dropna(subset=[key, label]).groupBy(F.col(key).alias("label_key")).agg(F.max((F.col(label) == 1).cast("int")).alias("toxic"))
    place = F.pmod(F.xxhash64("label_key"), F.lit(1 << 32))
    chosen = known.filter(place < F.lit(int(min(1.0, most / max(known.count(), 1)) * (1 << 32))))
    return (
        docs.select(F.col(key).alias("label_key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "label_key")
        .select("text", "toxic", (F.pmod(F.xxhash64("label_key", F.lit("part")), F.lit(3))).alias("part"))
    )


def window_counts(sample: DataFrame) -> DataFrame:
    """``window, toxic, ordinary``: in how many texts of either kind each window occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            parts = [[w for w, _ in seen], [n * t for (_, t), n in seen.items()], [n * (1 - t) for (_, t), n in seen.items()]]
            types = [pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(p, t) for p, t in zip(parts, types, strict=True)], ["window", "toxic", "ordinary"])

        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                seen.update((w, toxic) for w in windows(text))
                if len(seen) > KNOWN_WINDOWS:
                    yield rows()
                    seen.clear()
        yield rows()

    found = sample.select("text", "toxic").mapInArrow(counted, "window string, toxic long, ordinary long")
    return found.groupBy("window").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def rising(place: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Shares of toxic texts that never fall with ``place``: neighbours that would fall are pooled."""
    order = np.argsort(place, kind="stable")
    blocks: list[list[float]] = []
    for i in order:
        blocks.append([toxic[i], total[i], 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    share = np.empty(len(place))
    share[order] = np.repeat([t / n for t, n, _ in blocks], [int(b[2]) for b in blocks])
    return share


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learns from about ``max_documents`` of the rows that ``labels`` marks with 1 (toxic) or another value.

    Two thirds of them give the dictionaries, the rest what pairs of lengths
    mean. Without toxic examples every score is 0.
    """
    sample = saved(labelled_sample(docs, labels, max_documents, key, text, label), "labelled-sample")
    base, rest = sample.filter("part <> 0"), sample.filter("part = 0")
    size = {r["toxic"]: r["count"] for r in base.groupBy("toxic").count().collect()}
    counts = saved(window_counts(base), "window-counts")
    ratio = (F.col("toxic") + 0.5) / (F.col("ordinary") + 0.5) * ((size.get(0, 0) + 1) / (size.get(1, 0) + 1))
    typical = counts.filter((F.col("toxic") >= 3) & (ratio >= TYPICAL)).withColumn("gain", F.col("toxic") * F.log(ratio))
    best = [r["window"] for r in typical.orderBy(F.desc("gain"), "window").limit(TOXIC_WINDOWS).collect()]
    common = [r["window"] for r in counts.filter("ordinary > 0").orderBy(F.desc("ordinary"), "window").limit(ORDINARY_WINDOWS).collect()]
    ordinary, toxic = dictionary(common), dictionary(best)

    @F.pandas_udf("array<int>")
    def pairs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pair = length_pairs(ordinary, toxic)
        for texts in batches:
            yield pd.Series([sorted(set(map(pair, windows(t)))) for t in texts])

    seen = saved(rest.select("toxic", pairs("text").alias("pairs")), "length-pairs")
    texts, toxics = seen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = toxics / max(texts, 1)
    held = np.zeros((2, LENGTHS * LENGTHS))
    for r in seen.select("toxic", F.explode("pairs").alias("pair")).groupBy("toxic", "pair").count().collect():
        held[r["toxic"], r["pair"]] = r["count"]
    chance = (held[1] + 4 * rate) / (held.sum(axis=0) + 4)  # a pair that few texts have says little
    by_pair = F.array(*map(F.lit, chance.tolist()))
    worst = F.array_max(F.transform("pairs", lambda p: F.get(by_pair, p)))
    levels = seen.groupBy(worst.alias("level")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas()
    levels = levels.fillna({"level": 0.0}).sort_values("level")
    if not toxics or not best:
        return ToxicityModel(ordinary, toxic, np.zeros(LENGTHS * LENGTHS), 0.0)
    share = rising(levels["level"].to_numpy(), levels["toxic"].to_numpy(float), levels["n"].to_numpy(float))
    scores = np.interp(chance, levels["level"], share)
    return ToxicityModel(ordinary, toxic, scores, float(share[0]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the column ``into`` (0 to 1): how likely each text is toxic.

    Only the text is looked at. Null texts and texts without words get the
    share of toxic ones among the least suspect texts. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.ordinary, model.toxic, model.scores, model.without_words))

    @F.pandas_udf("double")
    def worst(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ToxicityModel(*shared.value)
        pair = length_pairs(model.ordinary, model.toxic)
        known: dict[str, float] = worker_state(f"toxicity-{model.name}", dict)
        for texts in batches:
            found = []
            for text in texts:
                highest = model.without_words
                for w in windows(text):
                    s = known.get(w)
                    if s is None:
                        if len(known) >= KNOWN_WINDOWS:
                            known.clear()
                        s = known[w] = float(model.scores[pair(w)])
                    if s > highest:
                        highest = s
                found.append(highest)
            yield pd.Series(found, dtype="float64")

    return docs.withColumn(into, worst(F.col(text)))
