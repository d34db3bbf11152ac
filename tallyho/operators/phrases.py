"""Two-word phrases whose words stand together more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_COUNT = 5
ONE_IN_A_THOUSAND = 10.83  # chi-squared with one degree of freedom


def pair_counts(tokenized: DataFrame) -> DataFrame:
    """``first_word, second_word, count`` of all neighbouring words of ``tokens``."""
    others = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.arrays_zip(
        F.slice("tokens", 1, others).alias("first_word"), F.slice("tokens", 2, others).alias("second_word")
    )
    return tokenized.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count("*").alias("count"))


def log_likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the log-likelihood gained by not taking two words for independent.

    ``both`` counts the pairs of the two, ``first`` and ``second`` those that
    start or end with the one or the other, ``total`` all pairs."""
    cells = [
        (both, first * second / total),
        (first - both, first * (total - second) / total),
        (second - both, (total - first) * second / total),
        (total - first - second + both, (total - first) * (total - second) / total),
    ]
    return 2 * sum(F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0) for seen, expected in cells)


def characteristic_phrases(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The pairs of ``pair_counts`` that are not chance, without stop words.

    Rare pairs, most of all in any corpus, leave before the joins with their
    words' counts; they still count in those."""
    doubles = {"r": "first_word", "s": "second_word"}
    starting, ending = (
        counts.groupBy(word).agg(F.sum("count").cast("double").alias(name)) for name, word in doubles.items()
    )
    total = counts.agg(F.sum("count").cast("double").alias("total"))  # one row
    frequent = counts.filter(F.col("count") >= LEAST_COUNT)
    for word in doubles.values():
        frequent = frequent.join(stop_words.select(F.col("word").alias(word)), word, "left_anti")
    k = F.col("count").cast("double")
    score = log_likelihood_ratio(k, F.col("r"), F.col("s"), F.col("total"))
    return (
        frequent.join(starting, "first_word")
        .join(ending, "second_word")
        .crossJoin(F.broadcast(total))
        .filter(k > F.col("r") * F.col("s") / F.col("total"))
        .select("first_word", "second_word", "count", score.alias("score"))
        .filter(F.col("score") >= ONE_IN_A_THOUSAND)
    )
